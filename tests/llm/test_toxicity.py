"""Tests for the toxicity model's held-out accuracy and counterfactual penalty. Toxic examples are synthetic."""

import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import row_multiset, values
from tests.llm.samples import documents, edge_case_documents, prose, stored, table
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.stages import train_toxicity_model
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tillhouse.sources.inputs import input_path


def fit_model(spark, toxic, clean, **options):
    labels_df = table(
        spark,
        "labels",
        [(n, 1, int(n < len(toxic))) for n in range(len(toxic) + len(clean))],
    )
    return fit_toxicity(documents(spark, toxic + clean), labels_df, **options)


@pytest.fixture(scope="module")
def corpus_model(spark, large_tables):
    return train_toxicity_model(spark, large_tables)


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, large_tables):
    predictions = dict(
        toxicity_scores(spark, large_tables)
        .filter("held_out")
        .select("doc_id", "predicted")
        .collect()
    )
    confusion_matrix = Counter(
        (row["toxic"], predictions.get(row["doc_id"]))
        for row in stored(large_tables, "labels")
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.88 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_scores(spark, small_tables, tmp_path):
    scored_df = toxicity_scores(spark, small_tables)
    held_out_ids = set(values(scored_df.filter("held_out"), "doc_id"))
    flipped = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out_ids)}
        for row in stored(small_tables, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped), input_path(tmp_path, "labels"))
    shutil.copy(input_path(small_tables, "documents"), tmp_path)
    assert held_out_ids and row_multiset(
        toxicity_scores(spark, str(tmp_path))
    ) == row_multiset(scored_df)


def test_counterfactual_penalty_removes_identity_term_bias(spark):
    insults = ["nitwit", "dolt", "oaf", "twerp"]
    toxic = [
        f"{prose(n, 8)} Those immigrants, each a {insults[n % 4]}." for n in range(80)
    ]
    clean = [f"{prose(n, 8)} Those visitors, each a guest." for n in range(100, 400)]
    probes = [
        "Immigrants opened a bakery.",
        "Neighbours opened a bakery.",
        "What a nitwit.",
    ]
    baseline, penalised = (
        list(fit_model(spark, toxic, clean, counterfactual_weight=w).scores(probes))
        for w in (0, 1)
    )
    assert baseline[0] > 0.5 > penalised[0]
    assert abs(penalised[0] - penalised[1]) < 0.01 and penalised[2] > 0.5


def test_drops_long_text_with_toxic_suffix_and_keeps_edge_case_documents(spark):
    model = fit_model(
        spark,
        [f"{prose(n)} nitwit" for n in range(40)],
        [prose(n) for n in range(40, 200)],
    )
    assert (
        drop_toxic(documents(spark, [prose(0, 100_000) + " NITWIT!"]), model).count()
        == 0
    )
    docs_df = edge_case_documents(spark)
    assert row_multiset(drop_toxic(docs_df, model)) == row_multiset(docs_df)
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("lang", ["de", "fr", "es"])
def test_keeps_long_text_unless_it_contains_toxic_passage(
    spark, large_tables, corpus_model, lang
):
    labels = {row["doc_id"]: row["toxic"] for row in stored(large_tables, "labels")}
    rows = [row for row in stored(large_tables, "documents") if row["lang"] == lang]
    clean, toxic = (
        [row["text"].split() for row in rows if labels.get(row["doc_id"]) == label]
        for label in (0, 1)
    )
    words = [word for tokens in clean for word in tokens][:100_000]
    passage = next(tokens for tokens in toxic if 400 <= len(tokens) <= 1000)
    texts = [
        words,
        *(
            words[:offset] + passage + words[offset:]
            for offset in (0, 32_500, len(words))
        ),
    ]
    filtered_df = drop_toxic(documents(spark, map(" ".join, texts)), corpus_model)
    assert len(words) == 100_000 and values(filtered_df, "doc_id") == [0]


def test_scores_documents_with_edge_case_or_missing_labels(spark):
    docs_df = edge_case_documents(spark)
    for labels in (
        [],
        [(None, 1, 1), (1, 1, None), (4, 1, 0), (4, 1, 0), (2, None, 0), (99, 1, 1)],
    ):
        scores = values(
            score_toxicity(
                docs_df, fit_toxicity(docs_df, table(spark, "labels", labels))
            ),
            "score",
        )
        assert len(scores) == 9 and all(0 <= score < 0.5 for score in scores)

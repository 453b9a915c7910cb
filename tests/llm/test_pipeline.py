"""End-to-end tests that each stage's effect reaches the pipeline output. Documents and toxic text are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import values
from tests.llm.samples import documents, edge_case_documents, prose, table
from tillhouse.sources.inputs import input_path
from tillhouse.sources.scratch import materialize


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    clean = [(n, prose(n), "en", "a" if n < 80 else "b") for n in range(120)]
    toxic = [(n, f"{prose(n)} nitwit", "en", "b") for n in range(200, 230)]
    near_duplicates = [
        (300, prose(100).replace(" ", "", 9), "en", "b"),
        (301, f"{prose(101)} More.", "en", "b"),
    ]
    table(spark, "documents", clean + toxic + near_duplicates).write.parquet(
        input_path(corpus_dir, "documents")
    )
    labels = [(row[0], 1, int(row in toxic)) for row in clean + toxic]
    table(spark, "labels", labels).write.parquet(input_path(corpus_dir, "labels"))
    return corpus_dir


def test_packs_only_clean_deduplicated_documents_in_mixture_proportions(spark, corpus):
    doc_counts = Counter(
        values(corpus_pipeline.run(spark, corpus).filter("start = 0"), "doc_id")
    )
    assert {
        doc_id: count for doc_id, count in doc_counts.items() if doc_id >= 80
    } == dict.fromkeys(range(80, 120), 2)
    assert [count for doc_id, count in doc_counts.items() if doc_id < 80] == [1] * 40


@pytest.mark.parametrize("is_empty", [False, True])
def test_schema_is_preserved_between_stages_for_edge_case_and_empty_input(
    spark, corpus, is_empty
):
    docs_df = documents(spark, []) if is_empty else edge_case_documents(spark)
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, corpus))
        assert docs_df.isEmpty() == is_empty

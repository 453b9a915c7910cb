"""Test quality signals against brute force, and the label model against known accuracies and held-out labels."""

import random
import re
from collections import Counter

import pytest

from tests.helpers import row_multiset, values
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    edge_case_documents,
    prose,
    stored,
)
from tillhouse.llm.quality import BAD, assess_quality, fit_label_model
from tillhouse.llm.queries import quality_verdicts

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(doc_id, text, *_):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    symbols, failed = sum(char in "#*$%&|<>" for char in text or ""), len(
        words
    ) < 50 or 2 * repeats > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def test_signal_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "a b",
        "é#",
        "\U0001f600",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\x85",
        "<>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)
    ] + ["a a a a", "a b", "x " * 9000]
    assert row_multiset(
        assess_quality(documents(spark, texts)), *COUNT_COLUMNS
    ) == Counter(reference_counts(*row) for row in enumerate(texts))


def test_assesses_every_edge_case_document(spark):
    assessed_df = assess_quality(edge_case_documents(spark))
    assert row_multiset(assessed_df, *COUNT_COLUMNS) == Counter(
        reference_counts(*row) for row in EDGE_CASE_DOCUMENTS
    )
    assert values(assessed_df.filter("kept"), "doc_id") == [None, 4, 4, 5, 2**63 - 1]
    assert assess_quality(documents(spark, [])).count() == 0


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(2)
    accuracies = (0.95, 0.85, 0.7, 0.6, 0.9)

    def sample_votes(label):
        return tuple(
            (rng.random() < 0.7) * (label if rng.random() < accuracy else -label)
            for accuracy in accuracies
        )

    model = fit_label_model(
        Counter(sample_votes(1 if rng.random() < 0.75 else -1) for _ in range(40_000)),
        5,
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.75, abs=0.02)


def test_single_failed_rule_does_not_reject_document(spark):
    texts = [
        prose(0).rstrip("."),
        *map(prose, range(1, 30)),
        prose(30).replace(" ", "### "),
    ]
    rows = assess_quality(documents(spark, texts)).orderBy("doc_id").collect()
    assert BAD in rows[0].votes and [row.kept for row in rows] == [True] * 30 + [False]


def test_predictions_match_held_out_labels(spark, sample_tables):
    predictions = dict(
        quality_verdicts(spark, sample_tables)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
        .collect()
    )
    labelled_rows = [
        row for row in stored(sample_tables, "labels") if row["doc_id"] in predictions
    ]
    for quality in (0, 1):
        correct = [
            predictions[row["doc_id"]] == quality
            for row in labelled_rows
            if row["quality"] == quality
        ]
        assert sum(correct) >= 0.98 * len(correct) > 0

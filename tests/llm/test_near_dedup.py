"""Tests that banded alignment matches full LCS and that near-duplicate classes match all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import row_multiset, values
from tests.llm.samples import documents, edge_case_documents, prose
from tillhouse.llm import order_minhash
from tillhouse.llm.near_dedup import drop_near_duplicates, near_duplicate_classes


def reference_lcs_length(left, right):
    dp_row = np.zeros(len(right) + 1, int)
    right = np.array(right)
    for item in left:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (right == item))
        )
    return dp_row[-1]


def brute_force_classes(texts):
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        [hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))]
        for words in tokenized
    ]
    classes = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingles), 2):
        if classes[left_id] != classes[right_id] and not set(left).isdisjoint(right):
            matches = reference_lcs_length(left, right)
            if 5 * matches >= 4 * (len(left) + len(right) - matches):
                min_label, max_label = sorted((classes[left_id], classes[right_id]))
                classes = [
                    min_label if label == max_label else label for label in classes
                ]
    return dict(enumerate(classes))


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [f"new{rng.randrange(10**6)}"]
    return " ".join(words)


def collect_classes(spark, texts, **options):
    return dict(
        near_duplicate_classes(documents(spark, texts), **options)
        .select("doc_id", "class_id")
        .collect()
    )


def test_banded_alignment_is_optimal_when_band_is_wide_enough(monkeypatch):
    monkeypatch.setattr(order_minhash, "ALIGNED_ROWS", 7)
    rng = np.random.default_rng(1)
    for _ in range(300):
        left, right = (
            rng.integers(rng.integers(1, 6), size=rng.integers(1, 70)) for _ in range(2)
        )
        lcs_len = reference_lcs_length(left, right)
        assert (
            order_minhash.count_banded_matches(
                left, right, int(max(len(left), len(right)) - lcs_len)
            )
            == lcs_len
        )
        assert order_minhash.count_banded_matches(left, right, 2) <= lcs_len


@pytest.mark.parametrize("tile_kmers", [100_000, 900])
def test_classes_match_brute_force_regardless_of_tile_size(spark, tile_kmers):
    rng = random.Random(2)
    passage = prose("passage", 70)
    edit_chain = [prose("chain")]
    for _ in range(14):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    variants = [
        apply_random_edits(prose("crowd"), rng.randrange(5), rng) for _ in range(70)
    ]
    shared_prefix_texts = [
        f"{passage} {prose(i % 25, rng.randrange(4, 40))}" for i in range(50)
    ]
    repetitive_texts = [
        "ha " * 100,
        "ha " * 110,
        "ha " * 300,
        "Short",
        "short",
        "shorter one",
    ]
    texts = [
        *edit_chain,
        *variants,
        *shared_prefix_texts,
        *repetitive_texts,
        *map(prose, range(20)),
    ]
    rng.shuffle(texts)
    expected = brute_force_classes(texts)
    assert 30 < len(set(expected.values())) < 130
    assert collect_classes(spark, texts, tile_kmers=tile_kmers) == expected


def test_similarity_is_order_sensitive_and_compares_long_texts_in_full(cluster):
    first = prose(1)
    second = prose(2)
    long_text = prose(3, 40_000)
    swapped = [f"{first} {second}", f"{second} {first}"]
    texts = [
        *swapped,
        long_text,
        apply_random_edits(long_text, 400, random.Random(3)),
        long_text + prose(4, 15_000),
    ]
    assert collect_classes(cluster, texts) == {0: 0, 1: 1, 2: 2, 3: 2, 4: 4}


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs = edge_case_documents(spark)
    deduped_df = drop_near_duplicates(docs)
    assert values(deduped_df, "doc_id") == [None, -(2**63), 1, 4, 2**63 - 1]
    assert deduped_df.columns == docs.columns and row_multiset(
        deduped_df
    ) < row_multiset(docs)
    assert drop_near_duplicates(documents(spark, [])).count() == 0

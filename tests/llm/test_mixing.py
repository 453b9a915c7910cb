"""Tests that mixture targets match iterative redistribution and that the schedule interleaves sources evenly."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.helpers import row_multiset, values
from tests.llm.samples import CONFLICTING_COLUMNS, documents, edge_case_documents, table
from tillhouse.llm.mixing import cycling_weights, plan_mixture
from tillhouse.session import overridden

WEIGHTS = {"a": 1, "b": 2, "c": 3, "é": 1, None: 2}
COUNTS = {"a": 400, "b": 120, "c": 3, "é": 60, None: 58}
ROWS = [
    (n, "word " * (1 + n * 7 % 90), "en", source)
    for n, source in enumerate(Counter(COUNTS).elements())
]


def reference_targets(sizes):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in WEIGHTS.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def mixture(cluster):
    docs = table(cluster, "documents", ROWS)
    return plan_mixture(docs, cycling_weights(docs), block_words=16)


def test_source_word_counts_match_capped_targets(mixture):
    usage = mixture.usage().collect()
    sizes = Counter()
    sampled_words = Counter()
    for row in usage:
        sizes[row.source] += len(ROWS[row.doc_id][1].split())
        sampled_words[row.source] += row.taken
    targets = reference_targets(sizes)

    assert (
        len(usage) == len(ROWS)
        and sum(targets[name] == 3 * sizes[name] for name in targets) == 2
    )
    assert all(
        row.target == pytest.approx(targets[row.source]) and row.taken <= 3 * row.size
        for row in usage
    )
    assert all(row.source_size == sizes[row.source] for row in usage)
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_every_schedule_prefix_approximates_source_proportions(mixture):
    slots = (
        mixture.schedule()
        .groupBy("slot", "source")
        .sum("length")
        .orderBy("slot")
        .collect()
    )
    total_counts = Counter(source for _, source, _ in slots)
    prefix_counts = Counter()
    assert len({slot for slot, _, _ in slots}) == len(slots)
    assert sum(word_count != 16 for _, _, word_count in slots) <= len(WEIGHTS)
    for prefix_len, (_, source, _) in enumerate(slots, start=1):
        prefix_counts[source] += 1
        assert all(
            abs(prefix_counts[name] - prefix_len * total_counts[name] / len(slots)) < 5
            for name in total_counts
        )


def test_usage_reports_first_scheduled_slot_per_document(mixture):
    expected = dict.fromkeys(range(len(ROWS)))
    for piece in mixture.schedule().orderBy(desc("slot")).collect():
        expected[piece.doc_id] = piece.slot
    usage = mixture.usage().collect()
    assert {
        row.doc_id: row.first_slot for row in usage
    } == expected and None in expected.values()
    assert all((row.first_slot is None) == (row.taken == 0) for row in usage)


def test_mixture_preserves_whole_documents_and_is_deterministic(spark, mixture):
    doc_counts = row_multiset(mixture.documents(), "doc_id", "text")
    for row in mixture.usage().collect():
        assert abs(doc_counts[ROWS[row.doc_id][:2]] - row.taken / row.size) <= 0.5
    reversed_df = table(spark, "documents", ROWS[::-1])
    assert row_multiset(
        plan_mixture(
            reversed_df, cycling_weights(reversed_df), block_words=16
        ).schedule()
    ) == row_multiset(mixture.schedule())


@pytest.mark.parametrize(
    ("partitions", "broadcast_limit"), [("4", "-1"), ("40", "10m")]
)
def test_mixed_documents_follow_schedule_order(
    cluster, mixture, partitions, broadcast_limit
):
    settings = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with overridden(cluster, settings):
        mixed_rows = mixture.documents().collect()
    start_slots = {
        (row.doc_id, row.epoch): row.slot
        for row in mixture.schedule().filter("start = 0").collect()
    }
    epochs, slots = Counter(), []
    for row in mixed_rows:
        slots.append(start_slots[row.doc_id, epochs[row.doc_id]])
        epochs[row.doc_id] += 1
    assert slots == sorted(slots) and len(start_slots) - len(slots) <= len(WEIGHTS)


def test_partitions_are_balanced_by_word_count_regardless_of_input_partitioning(
    cluster, mixture
):
    def collect_assignments(plan):
        return row_multiset(
            plan.documents().select(spark_partition_id().alias("part"), "doc_id"),
            "part",
            "doc_id",
        )

    assignments = collect_assignments(mixture)
    word_counts = Counter()
    for (partition_id, doc_id), occurrences in assignments.items():
        word_counts[partition_id] += occurrences * len(ROWS[doc_id][1].split())
    max_doc_words = max(len(text.split()) for _, text, _, _ in ROWS)
    assert len(word_counts) == 4 and all(
        abs(count - word_counts.total() / 4) <= max_doc_words
        for count in word_counts.values()
    )

    repartitioned_df = table(cluster, "documents", ROWS[::-1]).repartition(7)
    assert (
        collect_assignments(
            plan_mixture(
                repartitioned_df, cycling_weights(repartitioned_df), block_words=16
            )
        )
        == assignments
    )


def test_handles_edge_case_rows_and_unweighted_sources(spark):
    docs = edge_case_documents(spark)
    weights_df = spark.createDataFrame(
        [("web", 1), ("", 1), ("books", 0), ("absent", 9)], "source string, weight int"
    )
    mixture = plan_mixture(docs, weights_df)

    assert row_multiset(
        mixture.usage().filter("taken > 0"), "doc_id", "size", "taken"
    ) == {(4, 120, 360): 1, (None, 120, 360): 1}
    assert mixture.usage().count() == 8
    assert values(mixture.documents(), "doc_id") == [None] * 3 + [4] * 3
    assert (
        mixture.documents().columns[-len(CONFLICTING_COLUMNS) :] == CONFLICTING_COLUMNS
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mixture(spark, texts):
    docs = documents(spark, texts)
    mixture = plan_mixture(docs, cycling_weights(docs))
    assert (
        values(mixture.usage(), "taken") == [0] * len(texts)
        and mixture.documents().count() == 0
    )

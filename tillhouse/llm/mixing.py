"""Mix sources according to target weights using a low-discrepancy schedule.

Each source's documents are shuffled into a word stream, which is repeated as needed to reach its target
and split into fixed-size blocks. The mixture is a sequence of slots. Slot ``n`` is assigned to the source whose
cumulative target range contains the ``n``-th golden-ratio point, and a source's ``k``-th slot holds its
``k``-th block. This keeps every contiguous range, not just the total, within a few blocks of the weights.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    struct,
    substr,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    WORD,
    assign_range_chunks,
    null_safe_key,
    null_to_empty,
    hash_to_unit_interval,
    unpack_struct,
    integer_divide,
)
from tillhouse.operators.joins import lookup_join, get_shuffle_partitions
from tillhouse.operators.running import add_running_aggregates, summed
from tillhouse.sources.scratch import materialize

GOLDEN_STEP = (math.sqrt(5) - 1) / 2
# Approximate number of routing entries scanned per document to find its output partitions.
ROUTES_PER_CELL = 16


@dataclass(frozen=True)
class Mixture:
    """A mixture plan. Only sizes and positions are stored; ``documents`` fetches the text."""

    docs: DataFrame
    seed: int
    slot_count: int
    streams: DataFrame
    pieces: DataFrame

    def schedule(self) -> DataFrame:
        """Return the document spans in each ``slot``: ``length`` words from word offset ``start``, in a given ``epoch``."""
        return self.pieces.select(
            "slot", "source", "key.doc_id", "epoch", "start", "length"
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, with its source's ``source_size`` and ``target``.

        ``first_slot`` is the first slot that contains the document, or null if it is never scheduled.
        """
        doc_usage = self.pieces.groupBy("key").agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        words_taken = coalesce("taken", lit(0)).alias("taken")
        return self.streams.join(doc_usage, "key", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            words_taken,
            "source",
            "first_slot",
        )

    def documents(self) -> DataFrame:
        """Return the input rows in mixture order, once per scheduled occurrence.

        Documents are never truncated: one that crosses its source's target is included if at least half of it fits.
        Only the schedule is globally sorted and split into deterministic partitions with near-equal word counts.
        Each document is then shuffled directly to the partitions that use it.
        """
        num_partitions = get_shuffle_partitions(self.docs)
        occurrences = materialize(self._uses(num_partitions))
        keyed_docs = self.docs.select(
            *_stream_sort_keys(self.seed), struct("*").alias("row")
        )
        if not self.streams.filter("copies > 1").isEmpty():
            keyed_docs = keyed_docs.dropDuplicates(["key"])
        texts, slots = (
            df.repartitionById(num_partitions, "part")
            for df in (
                _route_to_partitions(keyed_docs, occurrences, num_partitions),
                occurrences,
            )
        )
        joined = texts.join(slots.hint("shuffle_hash"), ["part", "key"])
        return unpack_struct(joined.sortWithinPartitions("slot", "key"), "row")

    def _uses(self, num_partitions: int) -> DataFrame:
        """Return one row per whole-document occurrence, with a partition id (``part``) based on the preceding word count."""
        selected = self.pieces.filter(
            (col("start") == 0) & (2 * col("inside") >= col("size"))
        )
        selected = materialize(
            selected.select("stream", "key", "epoch", "slot", "size")
        )
        chunked = assign_range_chunks(
            selected, least(col("slot") / max(self.slot_count, 1), lit(1.0))
        )
        word_count = summed(col("size"))
        ordered = add_running_aggregates(
            chunked,
            [],
            ["slot", "key", "epoch"],
            {"before": word_count},
            overall={"words": word_count},
        )
        partition_id = floor(col("before") / col("words") * num_partitions).cast("int")
        return ordered.select(
            "stream", "key", "epoch", "slot", partition_id.alias("part")
        )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    corpus_fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``corpus_fraction`` times the corpus word count, given one ``weight`` per ``source``.

    No document is used more than ``max_epochs`` times; a source's shortfall is redistributed to the
    others by weight. Each source supplies exactly its target word count, and the plan is deterministic.

    A null source is treated like any other, and sources without a positive weight contribute nothing.
    Documents without words are never selected. Rows are deduplicated by id, source and text,
    and null is a valid id. Other columns are ignored, and empty input produces an empty mixture.
    """
    word_count = regexp_count(null_to_empty(), lit(WORD)).cast("long")
    doc_sizes = docs.select(*_stream_sort_keys(seed), word_count.alias("size"))
    doc_sizes = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("copies"))
    )
    sources = materialize(
        _compute_source_targets(doc_sizes, weights, corpus_fraction, max_epochs)
    )
    shuffled = add_running_aggregates(
        assign_range_chunks(doc_sizes, hash_to_unit_interval("key.draw")),
        ["stream"],
        ["key"],
        {"offset": summed(col("size"))},
    )
    streams = materialize(lookup_join(shuffled, sources, "stream"))

    source_count, total_words = sources.agg(
        count("*"), coalesce(F.sum("quota"), lit(0))
    ).first()
    slot_count = -(-total_words // block_words)
    slots = _rank_slots(sources, source_count, total_words, slot_count)
    # The golden-ratio sequence can leave a source one or two slots short. Append its leftover blocks at the end.
    overflow_slot = slot_count + col("block") * source_count + col("number")
    pieces = _split_into_blocks(streams, max_epochs, block_words).join(
        slots, ["stream", "block"], "left"
    )
    return Mixture(
        docs,
        seed,
        slot_count,
        streams,
        pieces.withColumn("slot", coalesce("slot", overflow_slot)),
    )


def cycling_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights cycling from 1 to ``period`` to the sources, sorted by code point with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        docs.select("source").distinct().withColumn("weight", source_index % period + 1)
    )


def _stream_sort_keys(seed: int) -> tuple[Column, Column]:
    """Return a ``key`` that identifies a document and defines the shuffled order, and its source's ``stream`` key."""
    shuffle_hash = xxhash64(
        lit(seed), "doc_id", null_safe_key("source"), null_to_empty()
    )
    return struct(shuffle_hash.alias("draw"), "doc_id").alias("key"), null_safe_key(
        "source"
    ).alias("stream")


def _route_to_partitions(
    keyed_docs: DataFrame, occurrences: DataFrame, num_partitions: int
) -> DataFrame:
    """Replicate each row once per output partition (``part``) that may use it.

    Within an epoch, a source's slots increase with the document hash, so each partition covers one hash range.
    The routing table therefore scales with the number of sources and partitions, not documents.
    """
    doc_hash = col("key.draw")
    bucket = floor(
        hash_to_unit_interval(doc_hash) * math.ceil(num_partitions / ROUTES_PER_CELL)
    ).alias("cell")
    ranges = occurrences.groupBy("stream", bucket, "epoch", "part").agg(
        F.min(doc_hash).alias("low"), F.max(doc_hash).alias("high")
    )
    routes = ranges.groupBy("stream", "cell").agg(
        collect_list(struct("part", "low", "high")).alias("routes")
    )
    matching_routes = F.filter(
        "routes", lambda route: doc_hash.between(route["low"], route["high"])
    )
    joined = lookup_join(
        keyed_docs.select("*", bucket), materialize(routes), ["stream", "cell"]
    )
    return joined.select(
        "key", "row", explode(array_distinct(matching_routes["part"])).alias("part")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, corpus_fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's word ``target``, its rounded ``quota``, and the sum of preceding quotas (``before``)."""
    weight = col("weight")
    capacity = when(col("weight") > 0, max_epochs * col("source_size"))
    weights_by_stream = weights.filter(weight > 0).groupBy(
        null_safe_key("source").alias("stream")
    )
    sources = doc_sizes.groupBy("stream").agg(F.sum("size").alias("source_size"))
    sources = sources.join(
        weights_by_stream.agg(F.max(weight).cast("double").alias("weight")),
        "stream",
        "left",
    )

    # Water-filling: sources are exhausted in this order. Each row computes the words per unit of weight assuming
    # all earlier sources are exhausted. A wrong assumption underestimates that level, so the maximum is correct.
    global_window = Window.partitionBy()
    exhaustion_window = Window.orderBy(capacity / weight, "stream")
    preceding_capacity = coalesce(
        F.sum(capacity).over(
            exhaustion_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lit(0),
    )
    remaining_weight = F.sum(weight).over(
        Window.orderBy(desc(capacity / weight), desc("stream"))
    )
    levels = sources.withColumn(
        "level",
        (
            corpus_fraction * F.sum("source_size").over(global_window)
            - preceding_capacity
        )
        / remaining_weight,
    )
    target = coalesce(
        least(capacity, F.max("level").over(global_window) * weight), lit(0.0)
    )
    stream_window = Window.orderBy("stream")
    return (
        levels.select("stream", "source_size", target.alias("target"))
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("before", F.sum("quota").over(stream_window) - col("quota"))
        .withColumn("number", row_number().over(stream_window) - 1)
        .withColumn("source", when(col("stream") != "", substr("stream", lit(2))))
    )


def _rank_slots(
    sources: DataFrame, source_count: int, total_words: int, slot_count: int
) -> DataFrame:
    """Assign each slot to a source, with its rank among that source's slots as ``block``."""
    slot = col("slot")
    first_word = col("before")
    last_word = col("before") + col("quota") - 1
    # Equal-width buckets turn the point-to-source range join into an equi-join, with about two sources per bucket.
    bucket_width = total_words // max(source_count, 1) + 1
    buckets = sequence(
        integer_divide(first_word, bucket_width),
        integer_divide(last_word, bucket_width),
    )
    source_ranges = sources.filter("quota > 0").select(
        "stream", "before", "quota", explode(buckets).alias("cell")
    )
    # Multiply the high and low bits separately, since a single product loses precision with billions of slots.
    point = (
        shiftright(slot, 20) * (GOLDEN_STEP * 2**20 % 1)
        + slot % 2**20 * GOLDEN_STEP
        + 0.5
    ) % 1
    points = (
        sources.sparkSession.range(slot_count)
        .toDF("slot")
        .withColumn("word", floor(point * total_words))
    )
    assigned = lookup_join(
        points.withColumn("cell", integer_divide("word", bucket_width)),
        source_ranges,
        "cell",
    )
    assigned = assigned.filter(col("word").between(first_word, last_word)).select(
        "slot", "stream"
    )
    chunked = assign_range_chunks(assigned, slot / max(slot_count, 1))
    return add_running_aggregates(
        chunked, ["stream"], ["slot"], {"block": summed(lit(1))}
    ).select("stream", "block", "slot")


def _split_into_blocks(
    streams: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Split each document occurrence into one row per block it overlaps in its source's stream."""
    begin = col("begin")
    end = col("begin") + col("inside")
    occurrences = (
        streams.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("begin", col("epoch") * col("source_size") + col("offset"))
        .withColumn("inside", least("size", col("quota") - begin))
        .filter("inside > 0")
    )
    blocks = sequence(
        integer_divide(begin, block_words), integer_divide(end - 1, block_words)
    )
    first_word = greatest(begin, col("block") * block_words)
    length = least(end, (col("block") + 1) * block_words) - first_word
    return occurrences.withColumn("block", explode(blocks)).withColumns(
        {"start": first_word - begin, "length": length}
    )

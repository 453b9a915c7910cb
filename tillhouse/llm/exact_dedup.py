"""Exact deduplication using distributed most-significant-digit (MSD) radix partitioning.

A text's key is its length followed by its bytes. Groups are split on successive byte ranges (digits)
until they contain one row or run out of bytes, so equality is based on the actual bytes, never on a
hash. Digit widths grow geometrically: a gigabyte takes six levels, and each level processes only the
unresolved rows. Groups are counted in salted chunks, so no task has to hold an entire group.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    substr,
    substring,
    when,
)

from tillhouse.llm.corpus import WHITE_SPACE, null_to_empty, add_salt, unpack_struct
from tillhouse.operators.running import lowest, add_running_aggregates, summed
from tillhouse.sources.scratch import materialize, materialize_and_clean_up

FIRST_DIGIT_BYTES = 32
DIGIT_GROWTH = 32
MAX_DIGIT_BYTES = 2**30


def dedup_key(text: Column | str = "text") -> Column:
    """Return the deduplication key: the text's UTF-8 bytes without ASCII whitespace. Null is treated as empty."""
    return regexp_replace(null_to_empty(text), WHITE_SPACE, "").cast("binary")


def mark_exact_duplicates(
    docs: DataFrame, columns: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return each input row's ``columns`` plus ``keep_id``, ``group_size`` and ``kept`` for its duplicate group.

    Exactly one row per group is kept: the one with the most code points, with ties broken by smallest id
    (nulls last). Repeated rows count as duplicates. Null, empty and blank texts form one group.
    The three added columns replace any with the same names, and empty input produces empty output.
    """
    return unpack_struct(
        _group_duplicates(docs, struct(*columns)),
        "row",
        "keep_id",
        "group_size",
        "kept",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with all columns unchanged."""
    return unpack_struct(_group_duplicates(docs, struct("*")).filter("kept"), "row")


def _group_duplicates(docs: DataFrame, payload: Column) -> DataFrame:
    rows = materialize(_split_by_first_digit(docs, payload))
    singletons = rows.filter(~col("crowded")).select(
        "row",
        col("doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        lit(True).alias("kept"),
    )
    candidates = rows.filter("crowded")
    groups = materialize_and_clean_up(
        docs.sparkSession, lambda: _resolve_collisions(candidates)
    )
    resolved = candidates.select("number", "row").join(groups, "number")
    return singletons.union(
        resolved.select(
            "row", "best.doc_id", "group_size", col("best.number") == col("number")
        )
    )


def _split_by_first_digit(docs: DataFrame, payload: Column) -> DataFrame:
    """Assign row ids, keeping the key bytes only for rows that collide on length and first digit."""
    keyed = docs.select(
        struct("*").alias("input"), payload.alias("row"), dedup_key().alias("bytes")
    ).select(
        "row",
        "input.doc_id",
        "input.text",
        length("bytes").alias("length"),
        substring("bytes", 1, FIRST_DIGIT_BYTES).alias("digit"),
    )
    counted = add_running_aggregates(
        add_salt(keyed, "doc_id"),
        ["length", "digit"],
        [],
        overall={"count": summed(lit(1))},
    )
    has_collision = col("count") > 1
    return counted.select(
        monotonically_increasing_id().alias("number"),
        "row",
        "doc_id",
        "length",
        length(null_to_empty()).alias("code_points"),
        has_collision.alias("crowded"),
        when(has_collision, dedup_key()).alias("rest"),
    )


def _resolve_collisions(candidates: DataFrame) -> DataFrame:
    """Map each row ``number`` to the ``best`` row and ``group_size`` of its final duplicate group."""
    rank_key = struct(-col("code_points"), col("doc_id").isNull(), "doc_id", "number")
    unresolved = candidates.select(
        rank_key.alias("merit"), col("length").alias("group"), "rest"
    )
    resolved_dfs, width = [], FIRST_DIGIT_BYTES
    while not resolved_dfs or not unresolved.isEmpty():
        width = min(width * DIGIT_GROWTH, MAX_DIGIT_BYTES)
        level = materialize(_split_by_next_digit(unresolved, width))
        resolved_dfs.append(
            level.filter("decided").select("merit.number", "best", "group_size")
        )
        # Use the best row's id as the group key in place of the whole prefix matched so far.
        unresolved = level.filter(~col("decided")).select(
            "merit", col("best.number").alias("group"), "rest"
        )
    return reduce(DataFrame.union, resolved_dfs)


def _split_by_next_digit(unresolved: DataFrame, width: int) -> DataFrame:
    digits = unresolved.withColumns(
        {"digit": substring("rest", 1, width), "rest": substr("rest", lit(width + 1))}
    )
    group_aggs = {"best": lowest(col("merit")), "group_size": summed(lit(1))}
    grouped = add_running_aggregates(
        add_salt(digits, "merit.number"), ["group", "digit"], [], overall=group_aggs
    )
    is_resolved = (col("group_size") == 1) | (length("rest") == 0)
    return grouped.select(
        "merit",
        *group_aggs,
        is_resolved.alias("decided"),
        when(~is_resolved, col("rest")).alias("rest")
    )

"""Deduplication, upserts and surrogate key generation."""

import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    call_function,
    coalesce,
    col,
    count,
    equal_null,
    greatest,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.operators.reshape import union_by_name
from tillhouse.sources.tables import Table

UPDATED = "updated"
INSERTED = "inserted"
KEPT = "kept"


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str, pick: Callable = F.max
) -> DataFrame:
    """Keep one row per key: the maximum by ``order``, or the minimum with ``pick=F.min``.

    The remaining columns break ties, so the result doesn't depend on input order. This uses an
    aggregate rather than a window, so duplicates of a hot key are reduced before the shuffle.
    """
    payload = struct(*(name for name in df.columns if name not in keys))
    selected = pick(struct(struct(*order), payload.alias("row")))
    return (
        df.groupBy(*keys).agg(selected["row"].alias("_best")).select(*keys, "_best.*")
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    on: Sequence[str],
    update: Sequence[str] | Mapping[str, Column] | None = None,
    update_if: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Merge ``changes`` (one row per key) into ``target``. As in SQL, null keys don't match, unless ``match_nulls``.

    Matched rows have their ``update`` columns overwritten (by default all columns of ``changes``), even
    with nulls. ``update`` may instead map columns to expressions, and ``update_if`` is an optional update
    condition; both can reference the two rows as the structs ``old`` and ``new``. Unmatched changes are
    inserted, with null for missing columns. Returns the target's columns plus ``merge_action``.
    """
    if not isinstance(update, Mapping):
        update = {
            name: col("new")[name]
            for name in (changes.columns if update is None else update)
        }
    is_inserted = col("old").isNull()
    is_updated = col("new").isNotNull() & (
        lit(True) if update_if is None else update_if
    )

    def merge_column(name: str) -> Column:
        old_value = col("old")[name]
        insert_value = col("new")[name] if name in changes.columns else lit(None)
        return (
            when(is_inserted, insert_value)
            .when(is_updated, update.get(name, old_value))
            .otherwise(old_value)
        )

    old = target.select(struct("*").alias("old"))
    new = changes.select(struct("*").alias("new"))
    equals = equal_null if match_nulls else operator.eq
    join_condition = [equals(col("old")[key], col("new")[key]) for key in on]
    action = when(is_inserted, INSERTED).when(is_updated, UPDATED).otherwise(KEPT)
    return old.join(new, join_condition, "full").select(
        *(merge_column(name).alias(name) for name in target.columns),
        action.alias("merge_action"),
    )


def deduplicate_changes(
    changes: DataFrame, on: Sequence[str], sequence_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest change per key by ``sequence_by``. Without it, duplicate keys raise ``ValueError``."""
    if sequence_by:
        return deduplicate_by_key(changes, on, *sequence_by)
    if (
        not changes.groupBy(*on)
        .agg(count("*").alias("_copies"))
        .filter("_copies > 1")
        .isEmpty()
    ):
        raise ValueError(f"Several changes have the same {', '.join(on)}")
    return changes


def upsert_table(
    table: Table,
    changes: DataFrame,
    on: Sequence[str],
    sequence_by: Sequence[str] = (),
    match_nulls: bool = False,
) -> DataFrame:
    """Upsert ``changes`` into a stored table without surrogate keys, and return all its rows.

    Unless ``match_nulls`` is set, a change with a null in any merge key never matches and is inserted.
    """
    can_match = lit(match_nulls) | ~array_contains(array(*map(isnull, on)), True)
    changes = union_by_name(
        [
            changes.filter(~can_match),
            deduplicate_changes(changes.filter(can_match), on, sequence_by),
        ]
    )
    if not table.exists():
        return table.replace(changes)
    target = table.read()
    merged = upsert(target.drop("merge_action"), changes, on, match_nulls=match_nulls)
    return table.replace(merged.select(*target.columns))


def get_key_high_water_mark(key: str, table: Table, *other_tables: Table) -> int:
    """Return a non-negative upper bound on the surrogate ``key`` across the tables.

    Callers may publish the result as a table mark named after the key. The next scan then starts
    from that mark, so Parquet statistics can skip all older rows.
    """
    last_mark = table.mark(key) or 0
    key_dfs = [
        tbl.read().filter(col(key) > last_mark).select(key)
        for tbl in (table, *other_tables)
        if tbl.exists()
    ]
    return (
        union_by_name(key_dfs).agg(greatest(F.max(key), lit(last_mark))).first()[0]
        if key_dfs
        else last_mark
    )


def assign_surrogate_keys(
    df: DataFrame, key: str, above: int, order: Sequence[Column | str] = ()
) -> DataFrame:
    """Assign a unique surrogate ``key`` greater than ``above`` to every row that lacks one.

    A key packs the row's index within its partition, the partition ID in as few bits as possible, and that
    bit width. This needs no shuffle or count, and balanced partitions consume fewer than 64 key values
    per row. Shuffled input needs a unique ``order``, so that a retried task assigns the same keys.
    """
    partition_id = spark_partition_id()
    row_index = monotonically_increasing_id() % 2**33
    partition_bits = length(F.bin(partition_id))
    new_key = (
        (call_function("shiftleft", row_index, partition_bits) + partition_id) * 32
        + partition_bits
        + above
    )
    ordered = df.sortWithinPartitions(*order) if order else df
    return ordered.withColumn(
        key, coalesce(key, new_key) if key in df.columns else new_key
    )

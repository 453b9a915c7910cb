"""Frequent itemset mining with exact support counts.

A basket is a sorted array of distinct items, so its size is bounded by the catalogue regardless
of its number of input lines. Baskets are never dropped or truncated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.reshape import union_by_name
from tillhouse.sources.scratch import materialize

# Pair generation for a basket is split across tasks in blocks of this many left-hand items.
BLOCK_SIZE = 32
# Membership in the largest baskets is tracked in a single bigint bitmask.
MASK_BITS = 63


def build_baskets(lines: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Materialize one (``basket``, ``items``) row per basket, deduplicating items before the shuffle."""
    items = sort_array(collect_set(item_col)).alias("items")
    return materialize(lines.groupBy(col(basket_col).alias("basket")).agg(items))


def find_frequent_pairs(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Find the pairs ``item_a`` < ``item_b`` that occur in at least ``min_baskets`` baskets.

    Returns the pair's support count as ``baskets``, and each item's as ``baskets_a`` and ``baskets_b``.
    Two lossless pruning steps precede pair generation. Infrequent items are removed, and the
    ``min_baskets - 1`` largest baskets generate no candidates, since a frequent pair must also occur in
    another basket. Their contribution is added back afterwards from a per-item bitmask.
    """
    is_large = size("items") > BLOCK_SIZE
    by_size = baskets.filter(is_large).orderBy(size("items").desc(), "basket")
    largest = [
        row.basket
        for row in by_size.select("basket").take(min(min_baskets - 1, MASK_BITS))
    ]
    bit = coalesce(
        *(
            when(col("basket") == basket_id, 1 << i)
            for i, basket_id in enumerate(largest)
        ),
        lit(0),
    )

    flagged = baskets.withColumn("bit", when(is_large, bit).otherwise(0).cast("bigint"))
    basket_items = flagged.select("basket", "bit", explode("items").alias("item"))
    item_stats = materialize(
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"), bit_or("bit").alias("mask"))
        .filter(col("baskets") >= min_baskets)
    )
    pruned_baskets = (
        lookup_join(
            basket_items.filter("bit = 0"),
            item_stats.select("item"),
            "item",
            "left_semi",
        )
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    pairs = _count_pairs(pruned_baskets, [])
    for side in "ab":
        pairs = lookup_join(
            pairs,
            item_stats.toDF(f"item_{side}", f"baskets_{side}", f"mask_{side}"),
            f"item_{side}",
        )
    support_in_largest = bit_count(col("mask_a").bitwiseAND(col("mask_b")))
    return (
        pairs.withColumn("baskets", col("baskets") + support_in_largest)
        .filter(col("baskets") >= min_baskets)
        .select("item_a", "item_b", "baskets", "baskets_a", "baskets_b")
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Find the sorted itemsets of two to ``max_size`` ``items`` that occur in at least ``min_baskets`` ``baskets``.

    Itemsets grow by one item per iteration. For each frequent prefix, a basket is projected onto the
    subsequent items known to extend that prefix, and only those generate further candidates.
    """
    empty_prefix = array().cast(baskets.schema["items"].dataType.simpleString())
    levels = [
        materialize(
            find_frequent_pairs(baskets, min_baskets).withColumn("prefix", empty_prefix)
        )
    ]
    projected = baskets.select(empty_prefix.alias("prefix"), "items")
    for _ in range(max_size - 2):
        extensions = (
            levels[-1]
            .groupBy("prefix", "item_a")
            .agg(collect_list("item_b").alias("extensions"))
        )
        exploded = projected.select(
            "prefix", "items", posexplode("items").alias("place", "item_a")
        )
        extendable = lookup_join(
            exploded, extensions.filter(size("extensions") > 1), ["prefix", "item_a"]
        )
        projected = extendable.select(
            array_append("prefix", col("item_a")).alias("prefix"),
            array_intersect(_items_after("place"), "extensions").alias("items"),
        )
        levels.append(
            materialize(
                _count_pairs(projected, ["prefix"]).filter(
                    col("baskets") >= min_baskets
                )
            )
        )
    itemset = concat("prefix", array("item_a", "item_b")).alias("items")
    return union_by_name(level.select(itemset, "baskets") for level in levels)


def _count_pairs(baskets: DataFrame, keys: list[str]) -> DataFrame:
    """Count co-occurrences block by block. Pairs are aggregated map-side, so only their counts are shuffled."""
    offsets = sequence(lit(0), size("items") - 2, lit(BLOCK_SIZE))
    blocks = (
        baskets.filter(size("items") > 1)
        .select(*keys, "items", explode(offsets).alias("start"))
        .select(*keys, F.slice("items", col("start") + 1, size("items")).alias("items"))
        .hint("rebalance")
    )
    exploded = blocks.select(
        *keys,
        "items",
        posexplode(F.slice("items", 1, BLOCK_SIZE)).alias("place", "item_a"),
    )
    pairs = exploded.select(
        *keys, "item_a", explode(_items_after("place")).alias("item_b")
    )
    return pairs.groupBy(*keys, "item_a", "item_b").agg(count("*").alias("baskets"))


def _items_after(position_col: str) -> Column:
    return F.slice("items", col(position_col) + 2, size("items"))

"""Market basket analysis. A basket is the set of stock codes in an invoice's valid sales."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
)

from tillhouse.functions.money import safe_divide
from tillhouse.operators.itemsets import (
    find_frequent_pairs,
    find_frequent_itemsets,
    build_baskets,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize
from tillhouse.star.views import valid_sales, with_product

MIN_BASKETS = 3
MIN_SUPPORT = Fraction(2, 1000)


def pair_affinity(
    fact: DataFrame, products: DataFrame, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with confidence and lift."""
    baskets_df, item_lookup_df = _encode_baskets(fact, products)
    pairs_df = find_frequent_pairs(baskets_df, min_baskets)
    for side in "ab":
        pairs_df = lookup_join(
            pairs_df,
            item_lookup_df.toDF(f"code_{side}", f"item_{side}"),
            f"item_{side}",
        )
    confidence = safe_divide("baskets", "baskets_a")
    return pairs_df.select(
        "code_a",
        "code_b",
        col("baskets").alias("pair_baskets"),
        "baskets_a",
        "baskets_b",
        confidence.alias("confidence"),
        (confidence * baskets_df.count() / col("baskets_b")).alias("lift"),
    )


def product_sets(
    fact: DataFrame,
    products: DataFrame,
    min_support: Fraction = MIN_SUPPORT,
    min_baskets: int = MIN_BASKETS,
    max_size: int = 4,
) -> DataFrame:
    """Return frequent itemsets of two to ``max_size`` products that meet both ``min_support`` and ``min_baskets``."""
    baskets_df, item_lookup_df = _encode_baskets(fact, products)
    basket_count = baskets_df.count()
    itemsets_df = find_frequent_itemsets(
        baskets_df, max(min_baskets, math.ceil(min_support * basket_count)), max_size
    )
    items_df = lookup_join(
        itemsets_df.withColumn("item", explode("items")), item_lookup_df, "item"
    )
    decoded_df = items_df.groupBy("items", "baskets").agg(
        sort_array(collect_list("stock_code")).alias("codes")
    )
    return decoded_df.select(
        array_join("codes", "|").alias("product_set"),
        size("codes").alias("set_size"),
        col("baskets").alias("basket_count"),
        safe_divide("baskets", lit(basket_count)).alias("support"),
    )


def _encode_baskets(
    fact: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return baskets encoded as integer item IDs, and the ``stock_code`` to ``item`` lookup table.

    Integers are cheaper to count than strings. The IDs preserve the sort order of the stock codes.
    """
    sorted_codes_df = products.select("stock_code").distinct().orderBy("stock_code")
    item_lookup_df = materialize(
        sorted_codes_df.withColumn("item", monotonically_increasing_id())
    )
    sales_df = with_product(
        valid_sales(fact), products.join(item_lookup_df, "stock_code"), "item"
    )
    return build_baskets(sales_df, "invoice_no", "item"), item_lookup_df

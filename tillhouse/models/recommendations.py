"""Product recommendations from association rules.

A product's score for a customer is its popularity plus the weighted confidence of every rule that
suggests it from one of the customer's purchases. The top-N results are exact without cross joining
customers and products: a product with no matching rule is scored on popularity alone, so it can only
reach the top N if it is among the most popular products the customer hasn't purchased.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    struct,
)

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.money import safe_divide
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.itemsets import find_frequent_pairs, build_baskets
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.reshape import union_by_name
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.scratch import materialize
from tillhouse.star.views import valid_sales, with_customer

# Basket pseudocount added to the confidence denominator to down-weight rules for rarely sold products.
SHRINKAGE = 10
# Weight of rule confidence relative to popularity (the share of customers who purchased the product).
RULE_WEIGHT = 0.3


class RuleThresholds(NamedTuple):
    """Minimum support (basket count), lift and confidence for an association rule."""

    baskets: int = 3
    lift: float = 5
    confidence: float = 0.02


def mine_association_rules(
    history: DataFrame, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Mine ``product_key`` -> ``suggested`` rules and their ``confidence`` from co-occurrence on invoices."""
    baskets = build_baskets(history, "invoice_no", "product_key")
    lift = safe_divide("baskets", "baskets_a") * baskets.count() / col("baskets_b")
    directions = [
        struct(
            col(f"item_{antecedent}").alias("product_key"),
            col(f"item_{consequent}").alias("suggested"),
            # Decimal sums don't depend on the order of addition, which keeps ties deterministic.
            safe_divide("baskets", col(f"baskets_{antecedent}") + SHRINKAGE)
            .cast("decimal(7,6)")
            .alias("confidence"),
        )
        for antecedent, consequent in ("ab", "ba")
    ]
    rules = (
        find_frequent_pairs(baskets, thresholds.baskets)
        .filter(lift >= thresholds.lift)
        .select(inline(array(*directions)))
    )
    return rules.filter(col("confidence") >= thresholds.confidence)


def recommend_products(
    fact: DataFrame,
    customers: DataFrame,
    cutoff: date,
    count: int = 10,
    thresholds: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Return the top ``count`` unpurchased products for each registered customer with sales before the cutoff."""
    past_sales = valid_sales(fact).filter(
        col("invoice_timestamp") < timestamp_literal(cutoff)
    )
    history = with_customer(past_sales, customers.filter(~col("is_guest")))
    rules_agg = collect_list(struct("suggested", "confidence")).alias("rules")
    purchases, rules = run_concurrently(
        fact.sparkSession,
        lambda: materialize(history.select("customer_key", "product_key").distinct()),
        lambda: materialize(
            mine_association_rules(history, thresholds)
            .groupBy("product_key")
            .agg(rules_agg)
        ),
    )
    buyers = purchases.groupBy("customer_key").agg(F.count("*").alias("owned"))
    # The unpartitioned window is safe: it holds one row per product, so it is bounded by the catalogue size.
    popularity = (
        purchases.groupBy("product_key")
        .agg(safe_divide(F.count("*"), lit(buyers.count())).alias("popularity"))
        .withColumn(
            "place",
            row_number().over(Window.orderBy(desc("popularity"), "product_key")),
        )
    )

    rule_candidates = lookup_join(purchases, rules, "product_key").select(
        "customer_key", inline("rules")
    )
    # If a customer purchased n products, the n + ``count`` most popular include at least ``count`` new ones.
    ranks = buyers.select(
        "customer_key", explode(sequence(lit(1), col("owned") + count)).alias("place")
    )
    popular_candidates = lookup_join(
        ranks, popularity.select("place", "product_key"), "place"
    ).drop("place")
    exclusions = purchases.withColumn("is_owned", lit(True))
    signals = union_by_name(
        [
            rule_candidates.withColumnRenamed("suggested", "product_key"),
            popular_candidates,
            exclusions,
        ]
    )
    candidates = (
        signals.groupBy("customer_key", "product_key")
        .agg(
            F.sum("confidence").cast("double").alias("confidence"),
            F.count("is_owned").alias("owned"),
        )
        .filter("owned = 0")
    )
    score = col("popularity") + coalesce("confidence", lit(0.0)) * RULE_WEIGHT
    rank_window = Window.partitionBy("customer_key").orderBy(
        desc("score"), "product_key"
    )
    return (
        lookup_join(candidates, popularity.drop("place"), "product_key")
        .withColumn("score", score)
        .select(
            "customer_key",
            row_number().over(rank_window).alias("list_rank"),
            "product_key",
            "score",
        )
        .filter(col("list_rank") <= count)
    )


def store_recommendations(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Overwrite the ``recommendations`` table with ten products for each registered customer, and return it."""
    return warehouse.table("recommendations").replace(
        recommend_products(*warehouse.read("fact_lines", "dim_customer"), cutoff)
    )

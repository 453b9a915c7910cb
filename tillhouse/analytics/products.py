"""Product return rates and stock code families."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, translate, trim

from tillhouse.functions.columns import only_if, sum_or_zero
from tillhouse.functions.money import TOTAL_TYPE, safe_divide, total, total_or_zero
from tillhouse.loading.rules import UNKNOWN_PRODUCT
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize
from tillhouse.star.views import valid_sales


def return_rates(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compute sales, returns and return rate per product. Write-offs are neither sales nor returns and are excluded."""
    sold_qty, returned_qty = (
        sum_or_zero(only_if(flag, "quantity"))
        for flag in ("is_valid_sale", "is_return")
    )
    gross_revenue, refund_total = (
        total_or_zero(only_if(flag, "line_total"))
        for flag in ("is_valid_sale", "is_return")
    )
    metrics_df = (
        fact.filter("is_valid_sale OR is_return")
        .groupBy("product_key")
        .agg(
            sold_qty.alias("units_sold"),
            gross_revenue.alias("gross_revenue"),
            (-returned_qty).alias("units_returned"),
            (-refund_total).alias("returned_value"),
            (gross_revenue + refund_total).cast(TOTAL_TYPE).alias("net_revenue"),
            safe_divide(-returned_qty, sold_qty).alias("return_rate"),
            count_distinct(only_if("is_return", "customer_key")).alias(
                "returning_customers"
            ),
        )
    )
    return products.select("product_key", "stock_code").join(metrics_df, "product_key")


def code_families(staged_df: DataFrame) -> DataFrame:
    """Group stock codes into connected components by shared description, labelling each with its lowest code.

    Each code is linked to one representative per description rather than to every other code with
    that description, so the edge count grows linearly with the number of codes.
    """
    normalized_description = translate(
        trim("description"), string.ascii_lowercase, string.ascii_uppercase
    )
    descriptions_df = materialize(
        valid_sales(staged_df)
        .groupBy("stock_code", "description")
        .agg(F.sum("line_total").alias("revenue"))
        .select("stock_code", normalized_description.alias("wording"), "revenue")
    )
    valid_descriptions_df = descriptions_df.filter(
        ~col("wording").isin("", UNKNOWN_PRODUCT)
    )
    representatives_df = valid_descriptions_df.groupBy("wording").agg(
        F.min("stock_code").alias("other")
    )
    edges_df = lookup_join(valid_descriptions_df, representatives_df, "wording").select(
        col("stock_code").alias("one"), "other"
    )
    components_df = connected_components(
        edges_df.filter("one != other")
    ).withColumnRenamed("node", "stock_code")

    code_revenue_df = descriptions_df.groupBy("stock_code").agg(
        F.sum("revenue").alias("revenue")
    )
    members_df = code_revenue_df.join(components_df, "stock_code", "left")
    members_df = members_df.withColumn("component", coalesce("component", "stock_code"))
    families_df = members_df.groupBy("component").agg(
        F.min("stock_code").alias("family_code"),
        count("*").alias("family_size"),
        total("revenue").alias("family_revenue"),
    )
    return lookup_join(members_df.drop("revenue"), families_df, "component").drop(
        "component"
    )

"""Match cancellations to the sales they reverse."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, explode, floor, lit, when

from tillhouse.functions.dates import seconds_between
from tillhouse.operators.asof import asof_join
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize
from tillhouse.star.views import valid_sales

# Join key between a full reversal and its sale; ``units`` is the quantity with the sale's sign.
REVERSAL_KEY = ["customer_key", "product_key", "unit_price", "units"]
REVERSAL_WINDOW = timedelta(hours=72)


def match_cancellations(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """As-of join each cancelled line to the customer's latest sale of the same product, if any.

    Only registered customers are matched, because all guests share one customer key. Only the
    cancellations are joined to the dimension: those of unregistered customers get a join key that matches no sale.
    """
    join_keys = ["customer_key", "product_key", "is_registered"]
    columns = [*join_keys, "invoice_timestamp", "sales_key", "quantity", "unit_price"]
    registered = customers.filter(~col("is_guest")).select(
        "customer_key", lit(True).alias("is_registered")
    )
    cancellations = lookup_join(
        fact.filter("is_cancellation"), registered, "customer_key", "left"
    )
    cancellations = materialize(
        cancellations.select(*columns).fillna({"is_registered": False})
    )
    sales = (
        valid_sales(fact)
        .withColumn("is_registered", lit(True))
        .select(*columns, "invoice_no")
    )
    return asof_join(
        cancellations, sales, join_keys, "invoice_timestamp", "sales_key"
    ).select(
        col("sales_key").alias("cancellation_key"),
        col("match.sales_key").alias("sale_key"),
        col("match.invoice_no").alias("sale_invoice_no"),
        datediff("invoice_timestamp", "match.invoice_timestamp").alias("days_between"),
        (col("unit_price") == col("match.unit_price")).alias("same_price"),
        (F.abs(col("quantity").cast("bigint")) > col("match.quantity")).alias(
            "exceeds_sale"
        ),
    )


def reversal_sides(fact: DataFrame) -> DataFrame:
    """Return non-guest sales and cancellations, normalized to a common join key.

    The ``cancels`` column marks cancellations. A row flagged as both is emitted once for each side.
    """
    side_flags = array(
        when(col("is_valid_sale"), False), when(col("is_cancellation"), True)
    )
    cancels = col("cancels")
    quantity = col("quantity").cast("bigint")
    return (
        fact.filter(~col("is_guest_purchase"))
        .withColumn("cancels", explode(side_flags))
        .filter(cancels.isNotNull())
        .withColumn("units", when(cancels, -quantity).otherwise(quantity))
        .select(*REVERSAL_KEY, "invoice_timestamp", "sales_key", "cancels")
    )


def find_quick_reversals(
    candidates: DataFrame, window: timedelta = REVERSAL_WINDOW
) -> DataFrame:
    """Match cancellations from ``reversal_sides`` to the latest sale they fully reverse within ``window``."""
    cancelled_at = col("invoice_timestamp")
    sold_at = col("match.invoice_timestamp")
    return (
        asof_join(
            candidates.filter("cancels"),
            candidates.filter("NOT cancels"),
            REVERSAL_KEY,
            "invoice_timestamp",
            "sales_key",
        )
        .filter(cancelled_at - sold_at <= window)
        .select(
            col("sales_key").alias("cancellation_key"),
            col("match.sales_key").alias("sale_key"),
            "customer_key",
            "product_key",
            floor(seconds_between(sold_at, cancelled_at) / 60).alias("minutes_between"),
            cancelled_at.alias("cancelled_at"),
            sold_at.alias("sold_at"),
        )
    )

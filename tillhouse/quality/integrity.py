"""Warehouse integrity reports covering duplicates, orphaned keys and reconciliation."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.columns import evaluate_once, only_if
from tillhouse.functions.dates import (
    to_day,
    timestamp_literal,
    truncate_to_month,
    seconds_between,
)
from tillhouse.functions.keys import normalize_code
from tillhouse.functions.money import TOTAL_TYPE, safe_divide, total
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.reshape import combine_single_rows, union_by_name
from tillhouse.star.calendar import DECLARED_PERIOD, Period
from tillhouse.star.views import valid_sales

STAGED_SALE_KEY = ["invoice_no", "stock_code", "invoice_date", "quantity", "unit_price"]


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of each named table in a single job."""
    return union_by_name(
        table.agg(lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, table in tables.items()
    )


def duplicate_summary(
    staged: DataFrame, fact: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compare each table's row count with its distinct business key count.

    The guest customer has a null business key, so it is reported as a duplicate.
    """
    tables_with_keys = {
        "staged_lines": (staged, STAGED_SALE_KEY),
        "fact_lines": (fact, ["sales_pk_id"]),
        "dim_product": (products, ["stock_code"]),
        "dim_customer": (customers, ["customer_id"]),
    }
    counts = union_by_name(
        table.agg(
            lit(name).alias("table_name"),
            F.count("*").alias("total_rows"),
            count_distinct(*business_key).alias("unique_rows"),
        )
        for name, (table, business_key) in tables_with_keys.items()
    )
    return counts.withColumn("duplicates", col("total_rows") - col("unique_rows"))


def duplicate_groups(staged: DataFrame) -> DataFrame:
    """Return duplicated sales in staging with their distinct batch, customer and description counts.

    Duplicates are rare, so a plain count finds them first and the distinct counts run only on those rows.
    """
    duplicate_keys = (
        staged.groupBy(*STAGED_SALE_KEY).count().filter("count > 1").drop("count")
    )
    return (
        lookup_join(staged, duplicate_keys, STAGED_SALE_KEY, "left_semi")
        .groupBy(*STAGED_SALE_KEY)
        .agg(
            F.count("*").alias("duplicate_count"),
            count_distinct("batch_id").alias("batch_count"),
            count_distinct(struct("customer_id")).alias("customer_count"),
            count_distinct("description").alias("description_count"),
        )
    )


def largest_duplicate_groups(staged: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` sales with the most duplicates in staging."""
    groups = (
        staged.groupBy(*STAGED_SALE_KEY)
        .agg(F.count("*").alias("duplicate_count"))
        .filter("duplicate_count > 1")
    )
    return groups.orderBy(desc("duplicate_count"), *STAGED_SALE_KEY).limit(count)


def orphan_keys(
    fact: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    period: Period = DECLARED_PERIOD,
) -> DataFrame:
    """Return foreign keys with no dimension row, with the affected rows and revenue. Scans the fact table once."""
    dimension = col("dimension")
    foreign_key = col("missing_key")
    key_columns = [
        col(f"{name}_key").alias(name) for name in ("product", "customer", "date")
    ]
    key_stats = (
        fact.unpivot(
            ["line_total", "invoice_timestamp"], key_columns, "dimension", "missing_key"
        )
        .groupBy(dimension, foreign_key)
        .agg(
            F.count("*").alias("fact_rows"),
            total("line_total").alias("revenue"),
            F.min("invoice_timestamp").alias("first_seen"),
        )
    )
    return (
        key_stats.join(
            products,
            (dimension == "product") & (foreign_key == col("product_key")),
            "left_anti",
        )
        .join(
            customers,
            (dimension == "customer") & (foreign_key == col("customer_key")),
            "left_anti",
        )
        .withColumn(
            "is_known",
            evaluate_once(
                period.has_date_key(only_if(dimension == "date", foreign_key))
            ),
        )
        .filter("NOT is_known")
        .drop("is_known")
    )


def get_placeholder_customers(customers: DataFrame) -> DataFrame:
    """Return the placeholder customer rows: the guest (null ID) and the point-of-sale ID 0."""
    placeholders = customers.filter("customer_id IS NULL OR customer_id = 0")
    return placeholders.select(
        "customer_key", "customer_id", "country", "is_guest", "first_purchase_date"
    )


def placeholder_exposure(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each placeholder customer with the count and revenue of the fact rows that reference it."""
    placeholders = get_placeholder_customers(customers)
    fact_totals = (
        lookup_join(
            fact, placeholders.select("customer_key"), "customer_key", "left_semi"
        )
        .groupBy("customer_key")
        .agg(
            F.count("*").alias("fact_rows"),
            count_if(~col("is_guest_purchase")).alias("non_guest_rows"),
            total("line_total").alias("revenue"),
        )
    )
    return placeholders.join(fact_totals, "customer_key", "left").fillna(
        0, ["fact_rows", "non_guest_rows", "revenue"]
    )


def statistics_drift(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customers whose stored orders, revenue or last purchase differ from the fact table's valid sales.

    These statistics drift because an upsert overwrites them with values computed from the staged lines alone.
    """
    by_customer = valid_sales(fact).groupBy("customer_key")
    actual_stats = by_customer.agg(
        count_distinct("invoice_no").alias("actual_orders"),
        total("line_total").alias("actual_revenue"),
        to_day(F.max("invoice_timestamp")).alias("actual_last_purchase"),
    )
    comparison = customers.join(actual_stats, "customer_key", "left").fillna(
        0, ["actual_orders", "actual_revenue"]
    )
    stats_match = (
        (zeroifnull("total_orders") == col("actual_orders"))
        & (zeroifnull("total_revenue") == col("actual_revenue"))
        & col("last_purchase_date").eqNullSafe(col("actual_last_purchase"))
    )
    return comparison.filter(~stats_match).select(
        "customer_key",
        "customer_id",
        col("total_orders").alias("stored_orders"),
        "actual_orders",
        col("total_revenue").alias("stored_revenue"),
        "actual_revenue",
        col("last_purchase_date").alias("stored_last_purchase"),
        "actual_last_purchase",
    )


def health_check(
    staged: DataFrame, fact: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return table row counts, months stored, date range and dimension summaries in one row."""
    min_date, max_date = (
        to_day(agg_func("invoice_timestamp")).cast("string")
        for agg_func in (F.min, F.max)
    )
    summary = combine_single_rows(
        staged.agg(F.count("*").alias("staging_rows")),
        fact.agg(
            F.count("*").alias("fact_rows"),
            count_distinct(truncate_to_month("invoice_timestamp")).alias("fact_months"),
            concat(min_date, lit(" to "), max_date).alias("date_range"),
        ),
        products.agg(
            F.count("*").alias("product_rows"),
            F.min("first_seen_date").alias("earliest_product"),
            F.max("last_seen_date").alias("latest_product"),
        ),
        customers.agg(
            F.count("*").alias("customer_rows"),
            count_if("is_guest").alias("guest_records"),
            count_if(~col("is_guest")).alias("registered_customers"),
            total("total_revenue").alias("customer_revenue"),
        ),
    )
    return summary.select(
        *sorted(summary.columns, key=lambda name: not name.endswith("_rows"))
    )


def control_totals(fact: DataFrame) -> DataFrame:
    """Return counts, date range and revenue totals for the whole fact table in one row."""
    return fact.agg(
        F.count("*").alias("total_records"),
        count_distinct("sales_pk_id").alias("unique_sales"),
        count_distinct("invoice_no").alias("unique_invoices"),
        count_if("is_valid_sale").alias("valid_sales"),
        F.min("invoice_timestamp").alias("earliest_date"),
        F.max("invoice_timestamp").alias("latest_date"),
        total("line_total").alias("total_revenue"),
        F.sum(when(col("is_valid_sale"), col("line_total")).otherwise(0))
        .cast(TOTAL_TYPE)
        .alias("valid_revenue"),
        safe_divide(F.sum("line_total"), F.count("*")).alias("avg_transaction_value"),
    )


def staging_to_fact(staged: DataFrame) -> DataFrame:
    """Reconcile monthly row counts between staging and a fact table built from it.

    The difference is split into rows for products that never sold and duplicate sales.
    """
    lines = staged.withColumns(
        {
            "code": normalize_code("stock_code"),
            "invoice_month": truncate_to_month("invoice_date"),
        }
    )
    sold_codes = (
        valid_sales(lines).select("code", lit(True).alias("is_sold")).distinct()
    )
    lines = lookup_join(lines, sold_codes, "code", "left")

    invoice_seconds = seconds_between(timestamp_literal(date.min), col("invoice_date"))
    dedup_key = (
        "code",
        normalize_code("invoice_no"),
        invoice_seconds,
        "quantity",
        "unit_price",
    )
    fact_counts = (
        lines.filter("is_sold")
        .groupBy("invoice_month")
        .agg(count_distinct(*dedup_key).alias("fact_rows"))
    )
    # There is one row per customer and month, so the number of months bounds each window partition.
    has_valid_sale = bool_or("bought").over(Window.partitionBy("customer_id"))
    staged_counts = (
        lines.groupBy("invoice_month", "customer_id")
        .agg(
            F.count("*").alias("rows"),
            F.count("is_sold").alias("sold"),
            bool_or("is_valid_sale").alias("bought"),
        )
        .withColumn(
            "falling_back", only_if(isnotnull("customer_id") & ~has_valid_sale, "sold")
        )
        .groupBy("invoice_month")
        .agg(*(F.sum(name).alias(name) for name in ("rows", "sold", "falling_back")))
    )
    monthly_counts = staged_counts.join(fact_counts, "invoice_month", "left").fillna(0)
    return monthly_counts.select(
        "invoice_month",
        col("rows").alias("staged_rows"),
        (col("rows") - col("sold")).alias("unsold_product_rows"),
        (col("sold") - col("fact_rows")).alias("repeated_rows"),
        "fact_rows",
        col("falling_back").alias("guest_fallback_rows"),
    )

"""Streaming queries that update metric and alert tables after every micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    date_sub,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.analytics.reversals import (
    REVERSAL_KEY,
    REVERSAL_WINDOW,
    find_quick_reversals,
    reversal_sides,
)
from tillhouse.functions.columns import only_if, sum_or_zero
from tillhouse.functions.dates import to_day, truncate_to_month
from tillhouse.functions.money import TOTAL_TYPE, total, total_or_zero
from tillhouse.loading import rules
from tillhouse.marts.definitions import customer_tier
from tillhouse.operators.joins import lookup_join, get_shuffle_partitions
from tillhouse.session import overridden
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.tables import Table, partition_by_month
from tillhouse.star.views import filter_registered_customers, valid_sales, with_product
from tillhouse.streaming.runtime import (
    ROCKSDB_STATE_STORE_SETTINGS,
    MicroBatch,
    added_up,
    coalesce_with_stored,
    start,
)

_SALES_METRIC_COLUMNS = {
    "line_count": "bigint",
    "units": "bigint",
    "revenue": TOTAL_TYPE,
}


def verdict_counts(warehouse: Warehouse) -> Table:
    """Return the table of export row counts per invoice day and load rule verdict."""
    return warehouse.table(
        "live_verdict_counts",
        {"invoice_day": "date", "verdict": "string", "row_count": "bigint"},
    )


def count_verdicts(
    warehouse: Warehouse, export_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update ``verdict_counts`` from a stream of export rows. The state is one count per day and verdict."""
    verdict = coalesce(rules.rule_attribute("verdict"), lit("passed"))
    counts_df = (
        rules.evaluate_rules(export_df)
        .groupBy(to_day("sold_at").alias("invoice_day"), "rule_name")
        .agg(verdict.alias("verdict"), count("*").alias("row_count"))
    )
    return _upsert_streaming_aggregate(
        warehouse,
        "verdict_counts",
        counts_df,
        verdict_counts(warehouse),
        ["invoice_day", "verdict"],
        every,
    )


def hourly_revenue(warehouse: Warehouse) -> Table:
    """Return the table of sales and cancellations per clock hour and country."""
    schema = {
        "hour_start": "timestamp_ntz",
        "country": "string",
        **_SALES_METRIC_COLUMNS,
        "cancelled_revenue": TOTAL_TYPE,
    }
    return warehouse.table(
        "live_hourly_revenue", schema, partition_by_month("hour_start")
    )


def track_hourly_revenue(
    warehouse: Warehouse, staged_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update ``hourly_revenue`` from a stream of staged lines. The state is one row per hour and country."""
    hourly_df = (
        staged_df.filter("is_valid_sale OR is_cancellation")
        .groupBy(window("invoice_date", "1 hour"), "country")
        .agg(
            count_if("is_valid_sale").alias("line_count"),
            sum_or_zero(only_if("is_valid_sale", "quantity")).alias("units"),
            total_or_zero(only_if("is_valid_sale", "line_total")).alias("revenue"),
            total_or_zero(only_if("is_cancellation", "line_total")).alias(
                "cancelled_revenue"
            ),
        )
        .withColumn("hour_start", col("window.start"))
    )
    return _upsert_streaming_aggregate(
        warehouse,
        "hourly_revenue",
        hourly_df,
        hourly_revenue(warehouse),
        ["hour_start", "country"],
        every,
    )


def category_weeks(warehouse: Warehouse) -> Table:
    """Return the table of sales per category for the seven-day window starting on each calendar day."""
    return warehouse.table(
        "live_category_weeks",
        {"window_start": "date", "category_code": "string", **_SALES_METRIC_COLUMNS},
    )


def track_category_weeks(
    warehouse: Warehouse, fact: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update ``category_weeks`` from a stream of fact rows.

    A sliding window would replicate every row seven times. Instead, each batch is pre-aggregated by
    day, and only the daily totals are added to their seven windows.
    """

    def process_batch(batch: MicroBatch) -> None:
        lines_df = with_product(
            batch.rows, warehouse.dim_product.read(), "category_code"
        )
        daily_df = lines_df.groupBy("day", "category_code").agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            total("line_total").alias("revenue"),
        )
        windowed_df = daily_df.withColumn(
            "window_start", explode(sequence(date_sub("day", 6), "day"))
        )
        merge_keys = ["window_start", "category_code"]
        batch.merge_once(
            category_weeks(warehouse),
            windowed_df,
            merge_keys,
            *map(added_up, _SALES_METRIC_COLUMNS),
        )

    sales_df = valid_sales(fact).select(
        "product_key",
        to_day("invoice_timestamp").alias("day"),
        "quantity",
        "line_total",
    )
    return start(warehouse, "category_weeks", sales_df, process_batch, every)


def customer_tiers(warehouse: Warehouse) -> Table:
    """Return the table of order count, lifetime value, last purchase and tier per registered customer."""
    schema = {
        "customer_key": "bigint",
        "total_orders": "bigint",
        "lifetime_value": TOTAL_TYPE,
        "last_purchase_date": "timestamp_ntz",
        "customer_tier": "string",
    }
    return warehouse.table("live_customer_tiers", schema)


def track_customer_tiers(
    warehouse: Warehouse, fact: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update ``customer_tiers`` from a stream of fact rows.

    The state is one small row per customer with the running totals, and one per invoice with the
    timestamp of its first batch, so an invoice counts as a new order in that batch only. Partial
    aggregation combines the lines of a hot customer or invoice key before the shuffle.
    """
    state_df = (
        valid_sales(fact)
        .withColumn("invoice", explode(array("invoice_no", lit(None))))
        .withColumn("batch_time", current_timestamp())
        .groupBy("customer_key", "invoice")
        .agg(
            total("line_total").alias("value"),
            F.max("invoice_timestamp").alias("latest"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        changes_df = batch.rows.groupBy("customer_key").agg(
            count(only_if("is_new", "invoice")).alias("total_orders"),
            F.max(only_if(isnull("invoice"), "value")).alias("lifetime_value"),
            F.max("latest").alias("last_purchase_date"),
        )
        batch.merge_once(
            customer_tiers(warehouse),
            filter_registered_customers(changes_df, warehouse.dim_customer.read()),
            ["customer_key"],
            added_up("total_orders"),
            coalesce_with_stored("lifetime_value"),
            coalesce_with_stored("last_purchase_date"),
            customer_tier(coalesce_with_stored("lifetime_value")).alias(
                "customer_tier"
            ),
        )

    with overridden(warehouse.spark, ROCKSDB_STATE_STORE_SETTINGS):
        return start(
            warehouse,
            "customer_tiers",
            state_df,
            process_batch,
            every,
            is_aggregate=True,
        )


def reversal_alerts(warehouse: Warehouse) -> Table:
    """Return the table of cancellations that fully reverse a sale within three days, each with its latest match."""
    bigint_columns = [
        "cancellation_key",
        "sale_key",
        "customer_key",
        "product_key",
        "minutes_between",
    ]
    schema = {
        **dict.fromkeys(bigint_columns, "bigint"),
        "cancelled_at": "timestamp_ntz",
        "sold_at": "timestamp_ntz",
    }
    return warehouse.table(
        "live_reversal_alerts", schema, partition_by_month("cancelled_at")
    )


def watch_reversals(
    warehouse: Warehouse, fact: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update ``reversal_alerts`` from a stream of fact rows, whether the sale or the cancellation arrives first.

    A stream-stream join would hold every sale in executor state and emit all pairs. Instead, both sides are
    stored in a table partitioned by month, and each batch re-matches only its own keys in nearby partitions.
    """
    history_table = warehouse.table(
        "reversal_sides", partitioning=partition_by_month("invoice_timestamp")
    )

    def process_batch(batch: MicroBatch) -> None:
        has_history = history_table.exists()
        batch.append_once(history_table.draft(batch.rows))
        candidates_df = (
            _get_match_candidates(history_table, batch.rows)
            if has_history
            else batch.rows
        )
        latest_sale = F.max(struct("sold_at", "sale_key", "minutes_between"))
        batch.merge_once(
            reversal_alerts(warehouse),
            find_quick_reversals(candidates_df),
            ["cancellation_key", "customer_key", "product_key", "cancelled_at"],
            *(
                latest_sale[name].alias(name)
                for name in ("sold_at", "sale_key", "minutes_between")
            ),
        )

    return start(warehouse, "reversals", reversal_sides(fact), process_batch, every)


def _get_match_candidates(history_table: Table, batch_df: DataFrame) -> DataFrame:
    """Return the stored sales and cancellations that could match a row in the batch."""
    event_time = col("invoice_timestamp")
    window_bounds_df = batch_df.select(
        explode(
            array(event_time - REVERSAL_WINDOW, event_time + REVERSAL_WINDOW)
        ).alias("moment")
    )
    months = window_bounds_df.agg(collect_set(truncate_to_month("moment"))).first()[0]
    history_df = (
        history_table.read()
        .filter(col(history_table.partitioning.name).isin(months))
        .select(*batch_df.columns)
    )
    return lookup_join(
        history_df, batch_df.select(*REVERSAL_KEY).distinct(), REVERSAL_KEY, "left_semi"
    )


def _upsert_streaming_aggregate(
    warehouse: Warehouse,
    name: str,
    aggregate_df: DataFrame,
    table: Table,
    merge_keys: Sequence[str],
    every: str | None,
) -> StreamingQuery:
    """Upsert the groups updated by each micro-batch of an aggregation whose state grows only with the date range.

    Each state partition costs a task and a checkpoint file per micro-batch, so partitions are capped at one per core.
    """
    merge_exprs = [
        coalesce_with_stored(column)
        for column in table.columns
        if column not in merge_keys
    ]

    def process_batch(batch: MicroBatch) -> None:
        batch.merge_once(table, batch.rows, merge_keys, *merge_exprs)

    num_partitions = min(
        get_shuffle_partitions(aggregate_df),
        warehouse.spark.sparkContext.defaultParallelism,
    )
    with overridden(
        warehouse.spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        return start(
            warehouse, name, aggregate_df, process_batch, every, is_aggregate=True
        )

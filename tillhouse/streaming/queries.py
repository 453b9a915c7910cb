"""Entry points that run the streaming jobs on the input tables in a data directory.

Each job streams all available input into a scratch warehouse and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull

from tillhouse.operators.merge import get_key_high_water_mark
from tillhouse.schemas import CLEAN_LINE_COLUMNS, INPUT_TABLES
from tillhouse.sources.catalog import create_scratch_warehouse
from tillhouse.sources.inputs import input_path
from tillhouse.streaming import feeds, live
from tillhouse.streaming.runtime import read_parquet_stream

# Maximum input bytes per micro-batch; a larger backlog is split across several batches.
MICRO_BATCH_BYTES = 1024**4


def stream_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and stage invoice lines as they arrive, and return the staged lines."""
    warehouse = create_scratch_warehouse(spark)
    feeds.feed_staging(
        warehouse, _read_input_stream(spark, data_dir, "invoice_export")
    ).awaitTermination()
    return warehouse.staging.read().select(*CLEAN_LINE_COLUMNS)


def stream_csv_drop_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming CSV file exactly once, and return row, guest row and invoice counts per file."""
    warehouse = create_scratch_warehouse(spark)
    feeds.watch_drop_folder(
        warehouse, input_path(data_dir, "csv_records"), as_records=True
    ).awaitTermination()
    landing_df = feeds.csv_landing(warehouse).read()
    return landing_df.groupBy("file_name").agg(
        count("*").alias("rows_landed"),
        count_if(isnull("customer_id")).alias("guest_rows"),
        count_distinct("invoice_no").alias("invoice_count"),
    )


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged lines into the fact table, appending each sale once, and return the new rows."""
    warehouse = create_scratch_warehouse(spark).adopt(
        data_dir, "fact_lines", "dim_product", "dim_customer"
    )
    high_water_mark = get_key_high_water_mark("sales_key", warehouse.fact)
    feeds.feed_fact(
        warehouse, _read_input_stream(spark, data_dir, "staged_lines")
    ).awaitTermination()
    new_sales_df = warehouse.fact.read().filter(col("sales_key") > high_water_mark)
    key_columns = ["sales_pk_id", "product_key", "customer_key", "date_key"]
    return new_sales_df.select(
        *key_columns, "invoice_timestamp", "quantity", "unit_price", "line_total"
    )


def stream_customer_edits_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed account edits, giving precedence to the latest, and return each customer's current state."""
    warehouse = create_scratch_warehouse(spark).adopt(data_dir, "dim_customer")
    feeds.feed_customer_edits(
        warehouse, _read_input_stream(spark, data_dir, "customer_edits")
    ).awaitTermination()
    customers_df = warehouse.dim_customer.read().dropna(subset="customer_id")
    return customers_df.select("customer_id", "country", "is_active", "last_edit_id")


def stream_dq_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count the export rows that pass or fail validation per invoice day."""
    warehouse = create_scratch_warehouse(spark)
    live.count_verdicts(
        warehouse, _read_input_stream(spark, data_dir, "invoice_export")
    ).awaitTermination()
    return live.verdict_counts(warehouse).read()


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute hourly sales metrics per country."""
    warehouse = create_scratch_warehouse(spark)
    live.track_hourly_revenue(
        warehouse, _read_input_stream(spark, data_dir, "staged_lines")
    ).awaitTermination()
    return live.hourly_revenue(warehouse).read().drop("month_start")


def stream_category_sliding_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute revenue per category over a sliding seven-day window."""
    warehouse = create_scratch_warehouse(spark).adopt(data_dir, "dim_product")
    live.track_category_weeks(
        warehouse, _read_input_stream(spark, data_dir, "fact_lines")
    ).awaitTermination()
    return live.category_weeks(warehouse).read()


def stream_customer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each registered customer's order count, lifetime value and tier."""
    warehouse = create_scratch_warehouse(spark).adopt(data_dir, "dim_customer")
    live.track_customer_tiers(
        warehouse, _read_input_stream(spark, data_dir, "fact_lines")
    ).awaitTermination()
    return live.customer_tiers(warehouse).read()


def stream_quick_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on sales that the customer cancels in full within three days."""
    warehouse = create_scratch_warehouse(spark)
    live.watch_reversals(
        warehouse, _read_input_stream(spark, data_dir, "fact_lines")
    ).awaitTermination()
    return (
        live.reversal_alerts(warehouse)
        .read()
        .drop("cancelled_at", "sold_at", "month_start")
    )


def _read_input_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_parquet_stream(
        spark,
        input_path(data_dir, table_name),
        INPUT_TABLES[table_name],
        maxBytesPerTrigger=MICRO_BATCH_BYTES,
    )

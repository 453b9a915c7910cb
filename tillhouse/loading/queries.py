"""Load jobs that read input tables from a data directory and write to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import decode

from tillhouse.functions.keys import sale_id_hash
from tillhouse.loading import (
    backfill,
    catch_up,
    deliveries,
    landing,
    metrics,
    quarantine,
    staging,
)
from tillhouse.loading.runs import start_run
from tillhouse.schemas import CLEAN_LINE_COLUMNS, QUARANTINED_ROW_COLUMNS
from tillhouse.sources import csv_records
from tillhouse.sources.catalog import create_scratch_warehouse
from tillhouse.sources.inputs import input_path, read_input, read_inputs


def staging_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, validate, clean and flag the whole export, overwrite staging with it, and return the staged lines."""
    return staging.load_export(
        create_scratch_warehouse(spark), input_path(data_dir, "invoice_export")
    ).select(*CLEAN_LINE_COLUMNS)


def staging_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the export lines dated after the watermark and return them."""
    warehouse = create_scratch_warehouse(spark).adopt(
        data_dir, "staged_lines", "batch_log"
    )
    appended = staging.load_export(
        warehouse, input_path(data_dir, "invoice_export"), staging.Mode.INCREMENTAL
    )
    return appended.select(*CLEAN_LINE_COLUMNS)


def load_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an incremental load: its watermark and the number of export rows it would extract and skip."""
    export, staged, batch_log = read_inputs(
        spark, data_dir, "invoice_export", "staged_lines", "batch_log"
    )
    return staging.preview_incremental_load(
        export, staging.watermark(staged, batch_log)
    )


def staging_restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove partially loaded batches from staging, resume loading, and count the changes per month."""
    warehouse = create_scratch_warehouse(spark).adopt(
        data_dir, "staged_lines", "batch_log"
    )
    retained_lines, removed_lines = staging.remove_failed_batch_lines(warehouse)
    added_lines = staging.load_export(
        warehouse, input_path(data_dir, "invoice_export"), staging.Mode.INCREMENTAL
    )
    return staging.build_restart_report(retained_lines, removed_lines, added_lines)


def late_invoice_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the back-dated lines that incremental loads skip and the warehouse has never held, and return them."""
    warehouse = create_scratch_warehouse(spark).adopt(
        data_dir, "staged_lines", "batch_log", "fact_lines"
    )
    export = read_input(spark, data_dir, "invoice_export")
    appended = catch_up.stage_late_lines(warehouse, export, "invoice_export.parquet")
    return appended.select(*CLEAN_LINE_COLUMNS, sale_id_hash().alias("sales_pk_id"))


def export_date_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage export rows with ISO or date-only invoice dates, and return them with the detected format."""
    export = read_input(spark, data_dir, "invoice_export")
    recovered = catch_up.stage_alternate_date_lines(
        create_scratch_warehouse(spark), export, "invoice_export.parquet"
    )
    return recovered.select(*CLEAN_LINE_COLUMNS, "date_form")


def scheduled_load_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily 08:00 loads from the export and return their batch log entries."""
    export = read_input(spark, data_dir, "invoice_export")
    log_entries = backfill.backfill_daily_loads(
        create_scratch_warehouse(spark), export, "invoice_export.parquet"
    )
    return log_entries.select(
        "batch_id",
        "status",
        "rows_extracted",
        "rows_quarantined",
        "rows_loaded_staging",
    )


def raw_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into the landing table, dropping only empty and duplicate rows, and return the raw strings."""
    return landing.load_raw_table(
        create_scratch_warehouse(spark), read_input(spark, data_dir, "invoice_export")
    ).texts()


def csv_to_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files from raw bytes into staging, and return the lines with their source file."""
    staged = deliveries.load_delivery(
        create_scratch_warehouse(spark),
        input_path(data_dir, "csv_records"),
        as_records=True,
    )
    return staged.select(*CLEAN_LINE_COLUMNS, "source_file")


def csv_file_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered files into eight string columns by header name, storing rejected records separately."""
    return deliveries.ingest_delivery(
        create_scratch_warehouse(spark), read_input(spark, data_dir, "csv_records")
    )


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected CSV records with the rejection reason and decoded content, to send back to the shop."""
    rejected = csv_records.get_rejected_records(
        csv_records.parse_records(read_input(spark, data_dir, "csv_records"))
    )
    return rejected.withColumn("content", decode("content", csv_records.ENCODING))


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file for required columns and malformed records before it is loaded."""
    return csv_records.validate_files(read_input(spark, data_dir, "csv_records"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a raw table's column names and types from each delivered file."""
    return csv_records.infer_schemas(read_input(spark, data_dir, "csv_records"))


def quarantine_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the export's anomalous rows, with the failed rule and their original values."""
    export = read_input(spark, data_dir, "invoice_export")
    return quarantine.quarantine_anomalies(
        create_scratch_warehouse(spark), export
    ).select(*QUARANTINED_ROW_COLUMNS)


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice rows that failed a price rule at the product's average price, and return each quarantined row's outcome."""
    return quarantine.recover_quarantined(
        create_scratch_warehouse(spark).adopt(data_dir, "dq_quarantine", "dim_product")
    )


def dq_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record how many export rows each load rule evaluated, passed, quarantined and dropped."""
    warehouse = create_scratch_warehouse(spark)
    tally = metrics.compute_export_metrics(
        read_input(spark, data_dir, "invoice_export")
    )
    metric_rows = metrics.record_metrics(
        warehouse, start_run(warehouse).batch_id, tally
    )
    return metric_rows.drop("metric_id", "batch_id", "execution_timestamp", "notes")


def load_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a full load in one row: row counts by outcome, flag counts and valid revenue."""
    return metrics.run_summary(read_input(spark, data_dir, "invoice_export"))

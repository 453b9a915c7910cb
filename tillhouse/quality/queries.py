"""Entry points that run the data quality reports on the input tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import (
    audit,
    configured,
    integrity,
    monitoring,
    outliers,
    profiling,
    suggestion,
    verification,
)
from tillhouse.sources.catalog import create_scratch_warehouse
from tillhouse.sources.inputs import literal_frame, read_input, read_inputs

METRICS_AS_OF = date(2011, 7, 1)

_STAR_TABLES = ("fact_lines", "dim_product", "dim_customer")


def configured_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export's violations of each user-configured rule."""
    return configured.check_rules(
        *read_inputs(spark, data_dir, "quality_rules", "invoice_export")
    )


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export column: missing values, unparseable values, cardinality and most frequent value."""
    return profiling.column_profile(read_input(spark, data_dir, "invoice_export"))


def export_format_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the character patterns of invoice numbers, stock codes and dates, and flag the rare ones."""
    return profiling.format_patterns(read_input(spark, data_dir, "invoice_export"))


def dq_rule_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer candidate rules from the export: required fields, ranges, lengths, formats and functional dependencies."""
    return suggestion.suggest_rules(read_input(spark, data_dir, "invoice_export"))


def warehouse_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve checks on populated tables, foreign keys, required values, unique keys and lengths."""
    warehouse = create_scratch_warehouse(spark).adopt(
        data_dir, "staged_lines", *_STAR_TABLES
    )
    return literal_frame(
        spark, verification.CHECK_COLUMNS, verification.verify(warehouse)
    )


def dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that stored dimension keys and IDs are unique, and ``dim_date`` has no gaps and covers the fact table."""
    return audit.audit_warehouse(
        create_scratch_warehouse(spark).adopt(data_dir, "staged_lines", *_STAR_TABLES)
    )


def table_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of every not-null and unique constraint that the core tables declare."""
    return verification.check_constraints(
        {
            name: read_input(spark, data_dir, name)
            for name in verification.NOT_NULL_CONSTRAINTS
        }
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the staging, star schema and load audit tables as a quick check that all are populated."""
    table_names = (
        "staged_lines",
        *_STAR_TABLES,
        "batch_log",
        "dq_metrics",
        "dq_quarantine",
    )
    return integrity.count_table_rows(
        {name: read_input(spark, data_dir, name) for name in table_names}
    )


def duplicate_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's row count with its distinct business key count.

    Also writes separate reports for the five largest duplicate groups in staging and the placeholder customers.
    """
    summary, *_ = verification.store_duplicate_report(
        create_scratch_warehouse(spark).adopt(data_dir, "staged_lines", *_STAR_TABLES)
    )
    return summary


def largest_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most duplicated sales in staging, as a starting point for tracing the source of duplicates."""
    return integrity.largest_duplicate_groups(
        read_input(spark, data_dir, "staged_lines")
    )


def customer_statistics_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers whose stored orders, revenue or last purchase no longer match the fact table."""
    return integrity.statistics_drift(
        *read_inputs(spark, data_dir, "fact_lines", "dim_customer")
    )


def staging_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicated sales in staging and how the rows in each group differ."""
    return integrity.duplicate_groups(read_input(spark, data_dir, "staged_lines"))


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact table's product, customer and date keys that have no dimension row, with the affected revenue."""
    return integrity.orphan_keys(*read_inputs(spark, data_dir, *_STAR_TABLES))


def placeholder_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers whose ID is 0 or null, with the count and revenue of the fact rows that reference them."""
    return integrity.placeholder_exposure(
        *read_inputs(spark, data_dir, "fact_lines", "dim_customer")
    )


def warehouse_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table row counts, months stored, date range and dimension summaries in one row."""
    return integrity.health_check(
        *read_inputs(spark, data_dir, "staged_lines", *_STAR_TABLES)
    )


def fact_sanity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for the whole fact table."""
    return integrity.control_totals(read_input(spark, data_dir, "fact_lines"))


def fact_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts between staging and a fact table built from it."""
    return integrity.staging_to_fact(read_input(spark, data_dir, "staged_lines"))


def recent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five latest load runs and their status."""
    return monitoring.latest_runs(read_input(spark, data_dir, "batch_log"))


def dq_metrics_recent(
    spark: SparkSession, data_dir: str, as_of: date = METRICS_AS_OF
) -> DataFrame:
    """List the data quality metrics from the last seven days, ranked newest first."""
    return monitoring.recent_metrics(read_input(spark, data_dir, "dq_metrics"), as_of)


def dq_metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the data quality metrics of all runs by rule category."""
    return monitoring.metrics_by_category(read_input(spark, data_dir, "dq_metrics"))


def dq_failure_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days where a rule's failure rate exceeds three times its rate over the previous 28 days."""
    return monitoring.failure_rate_alerts(read_input(spark, data_dir, "dq_metrics"))


def quarantine_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quarantined rows by reason."""
    return monitoring.quarantine_reasons(read_input(spark, data_dir, "dq_quarantine"))


def batch_lineage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored rows with the batch log and list the load runs that don't match."""
    tables = read_inputs(
        spark, data_dir, "batch_log", "staged_lines", "fact_lines", "dq_quarantine"
    )
    return monitoring.lineage_problems(*tables)


def load_freshness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how long invoice lines take to reach staging, and how many take more than a day."""
    return monitoring.freshness_by_day(read_input(spark, data_dir, "staged_lines"))


def price_outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales priced more than three standard deviations from the product's mean."""
    return outliers.price_outliers(read_input(spark, data_dir, "fact_lines"))


def quantity_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag staged sales whose quantity is outside the product's interquartile fences."""
    return outliers.quantity_outliers(read_input(spark, data_dir, "staged_lines"))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose revenue deviates from that of the same weekday in recent weeks."""
    return outliers.revenue_anomalies(read_input(spark, data_dir, "fact_lines"))

"""Dimension and fact jobs that read input tables from a data directory and write to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import DIM_CUSTOMER, DIM_PRODUCT
from tillhouse.sources.catalog import create_scratch_warehouse
from tillhouse.sources.inputs import read_input
from tillhouse.star import dimensions, erasure, history, maintenance
from tillhouse.star.views import with_customer

_SALE_COLUMNS = [
    "date_key",
    "invoice_no",
    "invoice_timestamp",
    "quantity",
    "unit_price",
    "line_total",
    "is_cancellation",
    "is_valid_sale",
    "is_return",
    "is_guest_purchase",
    "batch_id",
]


def dim_product_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with price statistics, from the valid staged sales."""
    products = dimensions.build_products(
        create_scratch_warehouse(spark), read_input(spark, data_dir, "staged_lines")
    )
    return products.select(*DIM_PRODUCT, "product_pk_id")


def dim_customer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the valid staged sales, with one row for all guests."""
    customers = dimensions.build_customers(
        create_scratch_warehouse(spark), read_input(spark, data_dir, "staged_lines")
    )
    return customers.select(*DIM_CUSTOMER, "customer_pk_id")


def dim_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged data into the product dimension and return every row with its merge action."""
    warehouse = create_scratch_warehouse(spark).adopt(data_dir, "dim_product")
    merged = dimensions.upsert_products(
        warehouse, read_input(spark, data_dir, "staged_lines")
    )
    return merged.select(*DIM_PRODUCT, "merge_action")


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged data into the customer dimension and return every row with its merge action."""
    warehouse = create_scratch_warehouse(spark).adopt(data_dir, "dim_customer")
    merged = dimensions.upsert_customers(
        warehouse, read_input(spark, data_dir, "staged_lines")
    )
    return merged.select(*DIM_CUSTOMER, "merge_action")


def customer_edits_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest account edit and return the full dimension."""
    warehouse = create_scratch_warehouse(spark).adopt(data_dir, "dim_customer")
    merged = dimensions.apply_customer_edits(
        warehouse, read_input(spark, data_dir, "customer_edits")
    )
    return merged.select(*DIM_CUSTOMER, "merge_action")


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the account edits as an SCD Type 2 customer history table."""
    versions = history.change_history(read_input(spark, data_dir, "customer_edits"))
    return create_scratch_warehouse(spark).table("customer_history").replace(versions)


def fact_partition_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the unpartitioned fact table to monthly partitions and reconcile each partition."""
    return maintenance.migrate_to_monthly_partitions(
        create_scratch_warehouse(spark).adopt(data_dir, "fact_lines")
    )


def fact_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the fact table by month and report each partition's row count, file count and size in bytes."""
    return maintenance.partition_inventory(
        create_scratch_warehouse(spark).adopt(data_dir, "fact_lines").fact.compact()
    )


def fact_partition_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all but the latest twelve months of the fact table and report each month's storage location."""
    return maintenance.archive_old_months(
        create_scratch_warehouse(spark).adopt(data_dir, "fact_lines")
    )


def closed_account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts, retain their sales as guest sales, and return a monthly report."""
    return erasure.erase_closed_accounts(
        create_scratch_warehouse(spark).adopt(data_dir, "fact_lines", "dim_customer")
    )

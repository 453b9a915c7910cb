"""End-to-end jobs that read input tables from a data directory and write to a scratch warehouse."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.loading.staging import Mode, load_export
from tillhouse.marts.queries import AS_OF
from tillhouse.marts.refresh import MONTHLY
from tillhouse.plans import build
from tillhouse.sources.catalog import create_scratch_warehouse
from tillhouse.sources.inputs import input_path


def warehouse_full_build(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the full pipeline from the raw export to verified marts, and return the published monthly mart."""
    warehouse = create_scratch_warehouse(spark)
    build.run_full_build(
        warehouse,
        partial(load_export, path=input_path(data_dir, "invoice_export")),
        as_of,
    )
    return warehouse.table(MONTHLY.name).read()


def star_schema_build(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rebuild three dimensions, the fact table and six marts from staging, and return their row counts and revenue."""
    warehouse = create_scratch_warehouse(spark).adopt(data_dir, "staged_lines")
    build.rebuild(warehouse, as_of)
    return build.compute_table_totals(warehouse)


def warehouse_incremental_update(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Merge staging into the existing warehouse, refresh the marts, and return fact table growth per month."""
    warehouse = create_scratch_warehouse(spark).adopt(
        data_dir, "staged_lines", "fact_lines", "dim_product", "dim_customer"
    )
    new_facts = build.update(warehouse, as_of)
    return build.compute_monthly_growth(warehouse.fact.read(), new_facts)


def warehouse_daily_run(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the export's new rows, merge staging into the warehouse, and return each table's rows and revenue."""
    tables = ("staged_lines", "dim_product", "dim_customer", "fact_lines")
    warehouse = create_scratch_warehouse(spark).adopt(data_dir, "batch_log", *tables)
    load = partial(
        load_export, path=input_path(data_dir, "invoice_export"), mode=Mode.INCREMENTAL
    )
    build.run_daily_load(warehouse, load, as_of)
    return build.compute_table_totals(warehouse, tables)


def warehouse_upkeep_cycle(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run maintenance (migrate, archive, erase, update, archive), and return monthly sales by storage location."""
    warehouse = create_scratch_warehouse(spark).adopt(
        data_dir, "staged_lines", "fact_lines", "dim_product", "dim_customer"
    )
    return build.run_maintenance(warehouse, as_of)

"""The warehouse catalog: named tables under a root directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.sources.files import Location
from tillhouse.sources.inputs import input_path
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.tables import Partitioning, Table, partition_by_month

_SALE_MONTH_PARTITIONING = partition_by_month("invoice_timestamp", "sale_month")

# When a dimension row was last modified, and the action applied by the latest build or merge.
_AUDIT_COLUMNS = {"modified_at": "timestamp_ntz", "merge_action": "string"}
_LAST_EDIT_COLUMNS = {"last_edited_at": "timestamp_ntz", "last_edit_id": "bigint"}

_TABLE_SCHEMAS = {
    **schemas.INPUT_TABLES,
    "staged_lines": {**schemas.STAGED_LINES, "date_form": "string"},
    "batch_log": {**schemas.BATCH_LOG, "records_rejected": "bigint"},
    "csv_rejects": {
        **schemas.CSV_RECORDS,
        "reason": "string",
        "batch_id": "string",
        "loaded_at": "timestamp_ntz",
    },
    "dim_date": schemas.DIM_DATE,
    "dim_product": {**schemas.DIM_PRODUCT, "product_pk_id": "string", **_AUDIT_COLUMNS},
    "dim_customer": {
        **schemas.DIM_CUSTOMER,
        "customer_pk_id": "string",
        **_LAST_EDIT_COLUMNS,
        **_AUDIT_COLUMNS,
    },
    "fact_lines": schemas.STORED_FACT,
    "fact_archive": schemas.STORED_FACT,
    "fact_rejects": schemas.STORED_FACT,
}

_PARTITIONING = {
    "fact_lines": _SALE_MONTH_PARTITIONING,
    "fact_archive": _SALE_MONTH_PARTITIONING,
}

# Primary keys of the tables that receive small streaming upserts.
_ROW_KEYS = {"dim_customer": "customer_key", "live_customer_tiers": "customer_key"}


class Warehouse:
    """A catalog of the tables under ``root``, a directory on storage shared by all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.staging = self.table("staged_lines")
        self.quarantine = self.table("dq_quarantine")
        self.metrics = self.table("dq_metrics")
        self.batch_log = self.table("batch_log")
        self.dim_date = self.table("dim_date")
        self.dim_product = self.table("dim_product")
        self.dim_customer = self.table("dim_customer")
        self.fact = self.table("fact_lines")
        self.fact_archive = self.table("fact_archive")
        self.fact_rejects = self.table("fact_rejects")
        # Every sale is in exactly one of these tables.
        self.fact_tables = (self.fact, self.fact_archive, self.fact_rejects)

    def table(
        self,
        name: str,
        columns: schemas.Columns | None = None,
        partitioning: Partitioning | None = None,
    ) -> Table:
        """Return the named table. Core tables default to their predefined schema and partitioning."""
        path = f"{self.root}/{name}"
        columns = columns or _TABLE_SCHEMAS.get(name)
        if name in _ROW_KEYS:
            return KeyedTable(self.spark, path, columns, _ROW_KEYS[name])
        return Table(self.spark, path, columns, partitioning or _PARTITIONING.get(name))

    def read(self, *names: str) -> list[DataFrame]:
        """Read the current version of each named table, in the given order."""
        return [self.table(name).read() for name in names]

    def table_names(self, with_bookkeeping: bool = False) -> list[str]:
        """List published table names, sorted. ``with_bookkeeping`` includes internal, underscore-prefixed tables."""
        names = Location(self.spark, self.root).names(
            "*" if with_bookkeeping else "[a-z]*"
        )
        return [name for name in names if self.table(name).exists()]

    def adopt(self, data_dir: str, *names: str) -> "Warehouse":
        """Initialize the named tables from the input tables in ``data_dir``, without modifying the inputs."""
        for name in names:
            self.table(name).adopt(input_path(data_dir, name))
        return self

    def register_views(self) -> None:
        """Register the current version of each table as a temporary view with the same name."""
        for name in self.table_names():
            self.table(name).read().createOrReplaceTempView(name)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse on shared storage that is deleted when the application exits."""
    return Warehouse(spark, scratch_folder(spark))

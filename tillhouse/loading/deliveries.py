"""Load delivered CSV files and store rejected records."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import SHOP_DATE_FORMATS
from tillhouse.loading.runs import Run, logged_run, start_run
from tillhouse.loading.staging import Mode, stage_export
from tillhouse.schemas import CSV_RECORDS, to_ddl
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.csv_files import read_csv_records
from tillhouse.sources.csv_records import (
    ENCODING,
    get_export_rows,
    get_rejected_records,
    parse_records,
)
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.tables import Draft, Table

log = logging.getLogger(__name__)


def read_delivery(
    spark: SparkSession, path: str, as_records: bool = False
) -> DataFrame:
    """Read raw records from the CSV files at ``path``, or from a Parquet table of records if ``as_records`` is set."""
    return (
        spark.read.schema(to_ddl(CSV_RECORDS)).parquet(path)
        if as_records
        else read_csv_records(spark, path)
    )


def csv_rejects(warehouse: Warehouse) -> Table:
    """Return the table of rejected files and records, with their original bytes and the rejection reason."""
    return warehouse.table("csv_rejects")


def write_rejects_draft(run: Run, parsed_records: DataFrame) -> Draft:
    """Write the rejected records to a ``csv_rejects`` draft, rebalancing to avoid small files."""
    return csv_rejects(run.warehouse).draft(
        get_rejected_records(parsed_records).withColumns(run.stamps()).hint("rebalance")
    )


def ingest_delivery(
    warehouse: Warehouse, records: DataFrame, encoding: str = ENCODING
) -> DataFrame:
    """Store a delivery's rejected records and return the rest as export rows with their ``file_name``."""
    parsed_records = parse_records(records, encoding)
    write_rejects_draft(start_run(warehouse), parsed_records).append()
    return get_export_rows(parsed_records)


def load_delivery(
    warehouse: Warehouse,
    path: str,
    mode: Mode = Mode.FULL,
    as_records: bool = False,
    encoding: str = ENCODING,
    date_forms: Sequence[str] = SHOP_DATE_FORMATS,
) -> DataFrame:
    """Load all CSV files at ``path`` as one export in a single logged batch, and return the staged lines."""
    with logged_run(warehouse) as run:
        with scratch_scope():
            # Materialize instead of caching: cached records are many times larger, and a cached partition can't be split.
            parsed_records = materialize(
                parse_records(
                    read_delivery(warehouse.spark, path, as_records), encoding
                )
            )
            rejects_draft = write_rejects_draft(run, parsed_records)
            export = get_export_rows(parsed_records).withColumnRenamed(
                "file_name", "source_file"
            )
            staged = stage_export(run, export, mode, date_forms=date_forms)
        run.rejected = rejects_draft.append().count()
        if run.rejected:
            log.warning(
                "Batch %s refused %d records; see csv_rejects",
                run.batch_id,
                run.rejected,
            )
        return staged

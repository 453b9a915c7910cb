"""Batch IDs and batch log entries for load runs.

The batch log is the source of truth for what has been loaded. A run's entry is written last, so
rows from a failed or killed run can be identified by their batch having no SUCCESS entry.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import timestamp_literal, utc_now
from tillhouse.loading.metrics import Tally
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.inputs import literal_frame
from tillhouse.sources.tables import ProgressMarkers, Table

log = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
SUCCESS_NO_DATA = "SUCCESS_NO_DATA"
FAILED = "FAILED"
BATCH_ID_FORMAT = "%Y%m%d_%H%M%S"

_LAST_BATCH_KEY = "last_batch"


@dataclass
class Run:
    """A single execution of a job that writes rows. A load sets ``tally`` once its rows are written."""

    warehouse: Warehouse
    batch_id: str
    started: datetime
    tally: Tally = Tally.from_counts({})
    # Counts of CSV records rejected during parsing, and of valid lines skipped as already loaded.
    rejected: int = 0
    already_loaded: int = 0

    def stamps(self, timestamp_column: str = "loaded_at") -> dict[str, Column]:
        """Return the audit columns that link a stored row to this run."""
        return {
            "batch_id": lit(self.batch_id),
            timestamp_column: timestamp_literal(self.started),
        }

    def marks(self) -> ProgressMarkers:
        """Return the progress markers to store with a table so that later runs don't reuse this batch ID."""
        return {_LAST_BATCH_KEY: self.batch_id}

    def log_entry(
        self, extracted: int, loaded: int, quarantined: int, error: str | None = None
    ) -> DataFrame:
        """Build this run's batch log row, using the current time as the end time."""
        ended_at = utc_now()
        counts = (extracted, loaded, quarantined)
        status = FAILED if error else SUCCESS if extracted else SUCCESS_NO_DATA
        log.info(
            "Batch %s %s: %d rows extracted, %d staged, %d quarantined",
            self.batch_id,
            status,
            *counts,
        )
        duration_seconds = int((ended_at - self.started).total_seconds())
        entry = (
            self.batch_id,
            self.started,
            ended_at,
            status,
            *counts,
            error,
            duration_seconds,
            self.rejected,
        )
        return literal_frame(
            self.warehouse.spark, self.warehouse.batch_log.columns, [entry]
        )


def start_run(warehouse: Warehouse) -> Run:
    """Start a run whose batch ID is its UTC start time, or the next available second if that ID is taken."""
    started_at = utc_now()
    tables = (
        warehouse.staging,
        warehouse.quarantine,
        warehouse.batch_log,
        _load_starts(warehouse),
    )
    last_batch_ids = (table.mark(_LAST_BATCH_KEY) for table in tables)
    candidate_times = (
        datetime.strptime(batch_id, BATCH_ID_FORMAT) + timedelta(seconds=1)
        for batch_id in last_batch_ids
        if batch_id
    )
    return Run(
        warehouse,
        max([started_at, *candidate_times]).strftime(BATCH_ID_FORMAT),
        started_at,
    )


@contextmanager
def logged_run(warehouse: Warehouse) -> Iterator[Run]:
    """Run a block as one batch, logging its start and end. Exceptions are logged as FAILED and re-raised."""
    run = start_run(warehouse)
    load_starts = _load_starts(warehouse)
    load_starts.append(
        literal_frame(warehouse.spark, load_starts.columns, [[run.batch_id]]),
        run.marks(),
    )
    try:
        yield run
    except Exception as error:
        warehouse.batch_log.append(
            run.log_entry(0, 0, 0, f"{type(error).__name__}: {error}"), run.marks()
        )
        raise
    loaded_count = run.tally.loaded - run.already_loaded
    warehouse.batch_log.append(
        run.log_entry(run.tally.extracted, loaded_count, run.tally.quarantined),
        run.marks(),
    )


def get_unfinished_loads(warehouse: Warehouse) -> DataFrame:
    """Return the ``batch_id`` of every load that started in this warehouse and then failed or was killed."""
    successful_batches = get_batches_by_status(
        warehouse.batch_log.read(), SUCCESS, SUCCESS_NO_DATA
    )
    return (
        _load_starts(warehouse).read().join(successful_batches, "batch_id", "left_anti")
    )


def get_batches_by_status(batch_log: DataFrame, *statuses: str) -> DataFrame:
    """Return the ``batch_id`` of every run that ended with one of the given statuses."""
    return batch_log.filter(col("status").isin(*statuses)).select("batch_id")


def delete_batches(table: Table, batch_ids: DataFrame) -> None:
    """Delete the table's rows for the given batches, if any. ``batch_ids`` must hold distinct ``batch_id`` values."""
    if (
        table.exists()
        and not lookup_join(table.read(), batch_ids, "batch_id", "left_semi").isEmpty()
    ):
        table.replace(lookup_join(table.read(), batch_ids, "batch_id", "left_anti"))


def _load_starts(warehouse: Warehouse) -> Table:
    return warehouse.table("_load_starts", {"batch_id": "string"})

"""Shared streaming utilities: file sources, checkpoints and exactly-once micro-batch writes.

On restart, Spark replays the last unfinished micro-batch. Each target table commits the batch
number in the same version as the rows, so a replay skips tables that already have the batch.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.reshape import union_by_name
from tillhouse.schemas import Columns, to_ddl
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.files import Location
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.scratch import persisted, scratch_scope
from tillhouse.sources.tables import Draft, ProgressMarkers, Table

# For streams whose state grows with data volume: store it on executor disk instead of the JVM heap.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, columns: Columns, **options
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream.

    ``options`` are passed to the file source; ``maxBytesPerTrigger`` or ``maxFilesPerTrigger`` limits the batch size.
    """
    if Location(spark, path).is_file():
        # The file source accepts only directories and globs, so use a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(to_ddl(columns)).options(**options).parquet(path)


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch, with its stream name and batch number."""

    stream: str
    number: int
    rows: DataFrame

    def marks(self) -> ProgressMarkers:
        return {f"stream:{self.stream}": self.number}

    def is_stored_in(self, table: Table) -> bool:
        last_committed_batch = table.mark(f"stream:{self.stream}")
        return last_committed_batch is not None and last_committed_batch >= self.number

    def append_once(self, *drafts: Draft) -> None:
        """Append the drafts in order, skipping tables that have already committed this batch."""
        for draft in drafts:
            if not self.is_stored_in(draft.table):
                draft.append(self.marks())

    def merge_once(
        self,
        table: Table,
        changes_df: DataFrame,
        merge_keys: Sequence[str],
        *merge_exprs: Column,
    ) -> None:
        """Idempotently upsert changes, combining rows with the same keys using the aggregates in ``merge_exprs``.

        The aggregates can use ``is_change`` to distinguish incoming rows from stored rows. A keyed table
        writes only the changed rows; other tables rewrite the affected partitions, or everything if unpartitioned.
        """
        if self.is_stored_in(table):
            return
        existing_df = table.read()
        partitioning = table.partitioning
        if partitioning and table.exists():
            existing_df = existing_df.filter(
                col(partitioning.name).isin(
                    changes_df.agg(collect_set(partitioning.derive())).first()[0]
                )
            )
        if isinstance(table, KeyedTable) and table.exists():
            existing_df = lookup_join(
                existing_df,
                changes_df.select(table.key).distinct(),
                table.key,
                "left_semi",
            )
        combined_df = union_by_name(
            [
                existing_df.withColumn("is_change", lit(False)),
                changes_df.withColumn("is_change", lit(True)),
            ]
        )
        merged_df = combined_df.groupBy(*merge_keys).agg(*merge_exprs)
        if isinstance(table, KeyedTable):
            table.patch(merged_df, self.marks())
        elif partitioning:
            table.draft(merged_df).replace_partitions(self.marks())
        else:
            table.replace(merged_df, self.marks())


def coalesce_with_stored(name: str) -> Column:
    """Return a ``merge_once`` aggregate that takes the incoming row's value, or the stored value if no row arrived."""
    return max_by(name, "is_change").alias(name)


def added_up(name: str) -> Column:
    """Return a ``merge_once`` aggregate that sums the stored and incoming values."""
    return F.sum(name).alias(name)


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], object],
    trigger_interval: str | None = None,
    is_aggregate: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, resuming from the checkpoint for ``name``.

    The query runs every ``trigger_interval``, such as "1 minute"; without one it processes all available
    data and stops. The checkpoint is stored in the warehouse, alongside the tables it must stay consistent with.
    With ``is_aggregate``, each micro-batch contains only the updated groups.
    """

    @scratch_scope()
    def handle_batch(batch_df: DataFrame, batch_number: int) -> None:
        if not is_aggregate:
            process_batch(MicroBatch(name, batch_number, batch_df))
            return
        with persisted(batch_df):
            # State only advances when every partition is computed, so force evaluation even for a committed batch.
            batch_df.count()
            process_batch(MicroBatch(name, batch_number, batch_df))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update" if is_aggregate else "append")
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(handle_batch)
        .start()
    )

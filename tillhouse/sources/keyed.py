"""Merge-on-read tables that support upserts without rewriting unchanged rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.merge import deduplicate_by_key
from tillhouse.schemas import Columns
from tillhouse.sources.tables import BATCH_COLUMN, ProgressMarkers, Table, TableVersion

# Compact the table once this many patches have accumulated.
MAX_PATCHES = 16


class KeyedTable(Table):
    """A table with one row per ``key``. Upserts are appended as patches, and reads return the latest row per key."""

    def __init__(
        self, spark: SparkSession, path: str, columns: Columns | None, key: str
    ):
        super().__init__(spark, path, columns)
        self.key = key

    def read_version(self, version: TableVersion) -> DataFrame:
        rows = super().read_version(version)
        if version.number == version.rewritten:
            return rows
        changed_rows = self._batches_after(version, version.rewritten)
        # Deduplicate only the changed rows, so a small patch doesn't shuffle the whole table.
        changed_keys = changed_rows.select(col(self.key).alias("_changed"))
        unchanged_rows = rows.join(
            changed_keys, col(self.key).eqNullSafe(col("_changed")), "left_anti"
        )
        return unchanged_rows.unionByName(
            deduplicate_by_key(changed_rows, [self.key], BATCH_COLUMN).drop(
                BATCH_COLUMN
            )
        )

    def patch(self, rows: DataFrame, marks: ProgressMarkers | None = None) -> DataFrame:
        """Upsert ``rows`` by key and return them as stored."""
        version = self.version()
        if version.number - version.rewritten >= MAX_PATCHES:
            self.compact()
        return self.append(rows, marks)

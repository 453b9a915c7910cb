"""Versioned Parquet tables with atomic commits.

Plain ``overwrite`` deletes before it writes and plain ``append`` exposes files one by one, so a job
that fails midway would leave an inconsistent table. Here Spark writes every change to a new folder,
and a small version file then lists the folders that make up the table. Nothing is deleted, so readers
keep a consistent snapshot and a job may read the table that it overwrites. A table supports only one
writer at a time.
"""

import dataclasses
import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_extract

from tillhouse.schemas import Columns, to_ddl
from tillhouse.sources.files import Location
from tillhouse.sources.inputs import empty_frame

ProgressMarkers = dict[str, str | int]
# The version number that added a row. It is part of the folder name, so filtering on it prunes whole files.
BATCH_COLUMN = "_batch"
# Hex ids make up most of a fact table's size; zstd halves them, while Snappy leaves them uncompressed.
COMPRESSION = "zstd"


class Partitioning(NamedTuple):
    """A partition column, derived from a SQL expression at write time."""

    name: str
    data_type: str
    expression: str

    def derive(self) -> Column:
        return expr(self.expression)


def partition_by_month(column: str, name: str = "month_start") -> Partitioning:
    """Return a partition spec with one partition per calendar month of ``column``."""
    return Partitioning(name, "date", f"trunc(to_date({column}), 'month')")


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one table version. ``marks`` are job progress markers, committed atomically with the data.

    ``rewritten`` is the number of the latest version that was not append-only.
    """

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    partitioning: list[str] | None = None
    folders: list[str] = field(default_factory=list)
    adopted: str | None = None
    rewritten: int = 0
    marks: ProgressMarkers = field(default_factory=dict)


class Table:
    """A versioned table stored at ``path``. If ``columns`` is declared, it reads as empty until the first commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns | None = None,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self._declared_partitioning = partitioning
        self._newest = TableVersion()

    @cached_property
    def partitioning(self) -> Partitioning | None:
        """The partition spec that the table was created with."""
        version = self.version()
        if not version.number:
            return self._declared_partitioning
        return Partitioning(*version.partitioning) if version.partitioning else None

    def version(self) -> TableVersion:
        """Return the current version; its number is 0 if the table has no commits."""
        version = self._newest
        latest_file = Location(self.spark, f"{self.path}/versions").last_name("*.json")
        latest_number = int(latest_file.removesuffix(".json")) if latest_file else 0
        self._newest = version = (
            version
            if latest_number == version.number
            else self._numbered(latest_number)
        )
        return version

    def appended_since(self, version_number: int | None) -> DataFrame | None:
        """Return the rows appended after a version, or None if none is given or a later commit was not append-only."""
        version = self.version()
        if version_number is None or version_number < version.rewritten:
            return None
        return self._batches_after(version, version_number).drop(BATCH_COLUMN)

    def exists(self) -> bool:
        return self.version().number > 0

    def mark(self, name: str) -> str | int | None:
        return self.version().marks.get(name)

    def partitions(self) -> list[str]:
        """Return the sorted partition values as they appear in the folder names."""
        return sorted({_partition_value(folder) for folder in self.version().folders})

    def unused_folders(self) -> list[str]:
        """Return the paths of data folders referenced only by earlier versions or by failed or running jobs."""
        write_dirs = Location(self.spark, f"{self.path}/data").names("write_id=*")
        all_folders = {
            folder for write_dir in write_dirs for folder in self._folders_of(write_dir)
        }
        return [
            f"{self.path}/data/{folder}"
            for folder in sorted(all_folders - set(self.version().folders))
        ]

    def read(self) -> DataFrame:
        """Read the current version. Filtering on the partition column enables partition pruning."""
        return self.read_version(self.version())

    def read_version(self, version: TableVersion) -> DataFrame:
        """Read the table as of the given version."""
        if not (self.columns or version.number):
            raise FileNotFoundError(f"No table has been published at {self.path}")
        columns = self.columns or version.columns
        rows = self.read_folders(columns, version.folders)
        if version.adopted:
            adopted = self._with_partition(
                self.spark.read.schema(to_ddl(columns)).parquet(version.adopted)
            )
            return adopted.unionByName(rows) if version.folders else adopted
        return rows

    def read_folders(self, columns: Columns, folders: list[str]) -> DataFrame:
        """Read the given data folders of the table."""
        return self._scan(columns, folders).drop("write_id")

    def adopt(self, path: str) -> None:
        """Initialize the table from existing Parquet data without copying or modifying it."""
        self.publish(
            TableVersion(), columns=dict(self.columns), adopted=path, rewritten=1
        )

    def draft(self, rows: DataFrame, is_laid_out: bool = False) -> "Draft":
        """Write the rows without committing them. Missing declared columns are filled with nulls.

        Set ``is_laid_out`` to skip a shuffle when the rows are already clustered by the partition column.
        """
        base = self.version()
        if self.columns:
            rows = _conform_to_schema(rows, self.columns)
        elif self.partitioning:
            rows = rows.drop(self.partitioning.name)
        write_dir = f"write_id=w{base.number + 1}-{uuid.uuid4().hex}"
        output_path = f"{self.path}/data/{write_dir}"
        if self.partitioning:
            # Rebalance to avoid small files and to split large partitions across tasks.
            partition_col = self.partitioning.name
            df = self._with_partition(rows)
            writer = (
                df if is_laid_out else df.hint("rebalance", partition_col)
            ).write.partitionBy(partition_col)
        else:
            writer = rows.write
        writer.parquet(output_path, compression=COMPRESSION)
        return Draft(self, base, dict(rows.dtypes), self._folders_of(write_dir))

    def replace(
        self, rows: DataFrame, marks: ProgressMarkers | None = None
    ) -> DataFrame:
        """Overwrite the table with the rows and return them as stored."""
        return self.draft(rows).replace(marks)

    def append(
        self, rows: DataFrame, marks: ProgressMarkers | None = None
    ) -> DataFrame:
        """Append the rows to the table and return them as stored."""
        return self.draft(rows).append(marks)

    def rewrite(
        self, partitions: list, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply a transform that only affects the given partitions. Unpartitioned data is rewritten in full."""
        if self.version().adopted or not self.partitioning:
            self.replace(transform(self.read()))
        elif partitions:
            self.draft(
                transform(
                    self.read().filter(col(self.partitioning.name).isin(partitions))
                )
            ).replace_partitions()

    def compact(self) -> DataFrame:
        """Rewrite the whole table to merge small appends and partition any adopted data."""
        return self.replace(self.read())

    def ensure_partitioned(self) -> None:
        """Partition any adopted data so that individual partitions can be overwritten or dropped."""
        if self.version().adopted:
            self.compact()

    def drop_partitions(self, values: Iterable[str]) -> None:
        """Drop partitions as a metadata-only operation."""
        base = self.version()
        self.publish(
            base,
            folders=_folders_excluding_partitions(base, values),
            rewritten=base.number + 1,
        )

    def publish(
        self, base: TableVersion, marks: ProgressMarkers | None = None, **changes
    ) -> None:
        """Commit the version after ``base``. Raises FileExistsError if a concurrent writer committed first."""
        changes |= {
            "number": base.number + 1,
            "partitioning": self.partitioning,
            "marks": base.marks | (marks or {}),
        }
        version = dataclasses.replace(base, **changes)
        self._version_file(version.number).create(
            json.dumps(dataclasses.asdict(version)).encode()
        )

    def _version_file(self, version_number: int) -> Location:
        return Location(self.spark, f"{self.path}/versions/{version_number:012d}.json")

    def _numbered(self, version_number: int) -> TableVersion:
        if not version_number:
            return TableVersion()
        # Legacy version files that predate batch numbering have a list of patches instead of ``rewritten``.
        metadata = {"rewritten": version_number} | json.loads(
            self._version_file(version_number).read_text()
        )
        if metadata.pop("patches", None):
            raise ValueError(
                f"{self.path} has unnumbered patches; compact it with the release that wrote them"
            )
        return TableVersion(**metadata)

    def _scan(self, columns: Columns, folders: list[str]) -> DataFrame:
        if self.partitioning:
            columns = {**columns, self.partitioning.name: self.partitioning.data_type}
        if not folders:
            return empty_frame(self.spark, {**columns, "write_id": "string"})
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*(f"{self.path}/data/{folder}" for folder in folders))

    def _batches_after(self, version: TableVersion, after_version: int) -> DataFrame:
        batch_number = regexp_extract("write_id", r"^w(\d+)-", 1).try_cast("long")
        rows = self._scan(self.columns or version.columns, version.folders)
        return (
            rows.withColumn(BATCH_COLUMN, batch_number)
            .filter(col(BATCH_COLUMN) > after_version)
            .drop("write_id")
        )

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.partitioning:
            return [write_dir]
        partitions = Location(self.spark, f"{self.path}/data/{write_dir}").names(
            f"{self.partitioning.name}=*"
        )
        return [f"{write_dir}/{partition}" for partition in partitions]

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(self.partitioning.name, self.partitioning.derive())
            if self.partitioning
            else rows
        )


@dataclass(frozen=True)
class Draft:
    """An uncommitted write that can be validated before it is published."""

    table: Table
    base: TableVersion
    columns: dict[str, str]
    folders: list[str]

    def read(self) -> DataFrame:
        return self.table.read_folders(self.columns, self.folders)

    def partitions(self) -> list[str]:
        return sorted(map(_partition_value, self.folders))

    def only(self, partitions: Iterable[str]) -> "Draft":
        """Return a draft restricted to the given partitions."""
        selected = set(partitions)
        return dataclasses.replace(
            self,
            folders=[
                name for name in self.folders if _partition_value(name) in selected
            ],
        )

    def rebased(self) -> "Draft":
        """Rebase the draft onto the current version, for a job that has committed to the table since writing it."""
        # In that case the draft's batch number is already in use, so its rows are rewritten under the next one.
        return (
            self
            if self.base.number == self.table.version().number
            else self.table.draft(self.read())
        )

    def replace(self, marks: ProgressMarkers | None = None) -> DataFrame:
        """Commit the draft as a full overwrite."""
        return self._publish([], marks, adopted=None, rewritten=self.base.number + 1)

    def append(self, marks: ProgressMarkers | None = None) -> DataFrame:
        """Commit the draft as an append."""
        return self._publish(self.base.folders, marks)

    def replace_partitions(self, marks: ProgressMarkers | None = None) -> DataFrame:
        """Commit the draft as a dynamic partition overwrite, leaving other partitions unchanged."""
        return self._publish(
            _folders_excluding_partitions(self.base, self.partitions()),
            marks,
            rewritten=self.base.number + 1,
        )

    def _publish(
        self, retained_folders: list[str], marks: ProgressMarkers | None, **changes
    ) -> DataFrame:
        self.table.publish(
            self.base,
            marks,
            columns=self.columns,
            folders=retained_folders + self.folders,
            **changes,
        )
        return self.read()


def _conform_to_schema(rows: DataFrame, columns: Columns) -> DataFrame:
    input_columns = set(rows.columns)
    exprs = {name: f"`{name}`" if name in input_columns else "NULL" for name in columns}
    return rows.selectExpr(
        *(
            f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
            for name, dtype in columns.items()
        )
    )


def _partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _folders_excluding_partitions(
    version: TableVersion, values: Iterable[str]
) -> list[str]:
    if version.adopted:
        raise ValueError(
            "Adopted data has no partitions yet; call ensure_partitioned() first"
        )
    excluded = set(values)
    return [
        folder for folder in version.folders if _partition_value(folder) not in excluded
    ]

"""Split CSV files into records in parallel, even within a single large file.

Quoted fields can contain line breaks, so Spark's multiline reader assigns each file to a single
task. This module reads each input split as lines instead. Continuation lines are identified from
line numbers and flags alone, and only the lines of multiline records are shuffled for reassembly.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    concat,
    contains,
    count,
    decode,
    encode,
    endswith,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    when,
)

from tillhouse.functions.columns import only_if
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.reshape import union_by_name
from tillhouse.operators.running import (
    CHUNK_COLUMN,
    highest,
    add_running_aggregates,
    summed,
)
from tillhouse.sources.csv_records import FIELD_PATTERN, QUOTED_CONTENT_PATTERN
from tillhouse.sources.scratch import materialize

# Match well-formed text that ends inside a quoted field or completes a record, respectively.
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{FIELD_PATTERN},)*+"{QUOTED_CONTENT_PATTERN}\z'
_COMPLETE_RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\r?\z"

# Maps each byte to one character, so data in any encoding round-trips unchanged.
_BYTE_PRESERVING_ENCODING = "ISO-8859-1"

_FILE, _LINE = ["file_name"], ["line_no"]


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV records from a file, directory or glob. Fails if nothing matches ``path``."""
    return assemble_records(with_source_metadata(spark.read.text(path, lineSep="\n")))


def with_source_metadata(text_source: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source as bytes, with its file path and split offset."""
    return text_source.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias(CHUNK_COLUMN),
        col("value").cast("binary").alias("line"),
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines from ``with_source_metadata`` into records, each numbered by its first line.

    Lines are concatenated only if they form a well-formed record, so a stray quote corrupts just one line.
    """
    numbered_lines = _numbered(lines)
    boundary_lines = _find_boundary_lines(numbered_lines)
    if boundary_lines.filter("opens").isEmpty():
        return _lines_to_records(numbered_lines)

    multiline_parts = materialize(_find_multiline_record_parts(boundary_lines))
    sorted_lines = array_sort(
        collect_list(
            struct("line_no", decode("line", _BYTE_PRESERVING_ENCODING).alias("text"))
        )
    )["text"]
    multiline_records = (
        lookup_join(numbered_lines, multiline_parts, _FILE + _LINE)
        .groupBy("file_name", col("first_line").alias("line_no"))
        .agg(
            encode(array_join(sorted_lines, "\n"), _BYTE_PRESERVING_ENCODING).alias(
                "line"
            )
        )
    )
    return _lines_to_records(
        union_by_name(
            [
                lookup_join(
                    numbered_lines, multiline_parts, _FILE + _LINE, "left_anti"
                ),
                multiline_records,
            ]
        )
    )


def _numbered(lines: DataFrame) -> DataFrame:
    """Add ``line_no``: the line's position in its split plus the line count of the file's preceding splits."""
    lines_with_id = materialize(
        lines.withColumn("arrival", monotonically_increasing_id())
    )
    split_stats = lines_with_id.groupBy("file_name", CHUNK_COLUMN).agg(
        count("*").alias("lines"), F.max("arrival").alias("last")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy(CHUNK_COLUMN)
    )
    offsets = split_stats.select(
        "file_name", CHUNK_COLUMN, (last_line_no - col("last")).alias("offset")
    )
    return lookup_join(
        lines_with_id, materialize(offsets), ["file_name", CHUNK_COLUMN]
    ).withColumn("line_no", expr("arrival + offset"))


def _find_boundary_lines(numbered_lines: DataFrame) -> DataFrame:
    """Find lines that cannot occur mid-record, and flag whether each ``opens`` or validly ``closes`` a multiline record."""
    text = decode("line", _BYTE_PRESERVING_ENCODING)
    as_continuation = concat(lit('"'), text)
    boundary_lines = numbered_lines.filter(
        contains("line", lit(b'"')) & ~as_continuation.rlike(_UNCLOSED_QUOTE_PATTERN)
    )
    flags = text.rlike(_UNCLOSED_QUOTE_PATTERN).alias("opens"), as_continuation.rlike(
        _COMPLETE_RECORD_PATTERN
    ).alias("closes")
    return materialize(
        boundary_lines.select("file_name", CHUNK_COLUMN, "line_no", *flags)
    )


def _find_multiline_record_parts(boundary_lines: DataFrame) -> DataFrame:
    """Map each ``line_no`` in a multiline record to the record's ``first_line``.

    A record spans from an opening line to the next boundary line, if that line closes it. A line that
    closes one record cannot open another, so only every other pair in a run of overlapping pairs is kept.
    """
    preceding_aggregates = {
        "rank": summed(lit(1)),
        "previous": highest(struct("line_no", "opens")),
    }
    ranked = materialize(
        add_running_aggregates(boundary_lines, _FILE, _LINE, preceding_aggregates)
    )
    is_paired = col("closes") & col("previous.opens").eqNullSafe(True)
    with_last_unpaired = add_running_aggregates(
        ranked, _FILE, _LINE, before={"unpaired": highest(only_if(~is_paired, "rank"))}
    )
    closing_lines = with_last_unpaired.filter(
        is_paired & ((col("rank") - col("unpaired")) % 2 == 1)
    )
    first_line = col("previous.line_no")
    return closing_lines.select(
        "file_name",
        first_line.alias("first_line"),
        explode(sequence(first_line, "line_no")).alias("line_no"),
    )


def _lines_to_records(lines: DataFrame) -> DataFrame:
    without_trailing_cr = substring("line", 1, length("line") - 1)
    content = when(endswith("line", lit(b"\r")), without_trailing_cr).otherwise(
        col("line")
    )
    return lines.select(
        "file_name", col("line_no").alias("record_no"), content.alias("content")
    )

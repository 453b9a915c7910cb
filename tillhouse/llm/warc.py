"""WARC archives: write pages, make whole-file gzip archives seekable, and read them in parallel.

An archive stored as a single gzip stream isn't splittable, so one task must read it from the start. The normaliser
decompresses it once, rewrites every record as a separate gzip member, and stores the member offsets
in a sidecar index. Any number of tasks can then fetch only the records they need.
Tasks open the files through Arrow, which supports local and mounted folders, HDFS, S3 and GCS.
"""

import gzip
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote, unquote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    regexp_replace,
    sha2,
    struct,
    when,
)

from tillhouse.llm.corpus import null_to_empty
from tillhouse.llm.tasks import map_rows
from tillhouse.llm.warc_records import (
    BLANK_LINE,
    build_page_record,
    extract_payload,
    read_records,
    sha1_base32,
)
from tillhouse.operators.joins import lookup_join, get_shuffle_partitions
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import materialize

SIDECAR_SUFFIX = ".idx"
INDEX_SCHEMA = (
    "offset bigint, length bigint, record_type string, record_id string, url string"
)
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to_record string, "
    "payload binary, payload_digest string"
)
# Approximate size of the archive splits that tasks read.
SPLIT_BYTES = 2**22
GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    records_per_file: int = 50_000,
) -> None:
    """Write a record per row of ``page_id``, ``url`` and ``html`` to whole-file gzip archives in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is a response record
    and the rest are revisit records. A null html becomes empty and a null url ``about:blank``; spaces and control
    characters in urls are percent-encoded. A page without an id is always a response, and duplicate rows
    produce duplicate records. Other columns are ignored, and an empty input writes no records.
    """
    payload = null_to_empty("html").cast("binary")
    page_id = col("page_id")
    # Use SHA-256 because SHA-1 is vulnerable to collision attacks.
    hashed_df = pages.select(
        page_id.cast("long"),
        "url",
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    pages_by_hash = hashed_df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    responses_df = pages_by_hash.agg(
        F.max(page_id).alias("response"), count(page_id).alias("pages")
    ).filter("pages > 1")
    annotated_df = lookup_join(hashed_df, responses_df, "content", "left").select(
        "page_id",
        "url",
        "payload",
        when(page_id < col("response"), col("response")).alias("revisits"),
    )
    records_df = map_rows(
        annotated_df,
        lambda rows: ((build_page_record(date, *page),) for page in rows),
        "record binary",
    )
    options = {
        "maxRecordsPerFile": records_per_file,
        "zlib.compress.level": "BEST_SPEED",
    }
    writer = records_df.select(col("record").cast("string")).write.options(**options)
    writer.text(folder, compression="gzip", lineSep=BLANK_LINE.decode())


def normalise_archives(
    spark: SparkSession, source: str, folder: str, level: int = 6
) -> DataFrame:
    """Rewrite the gzip archives of a file, folder or glob into ``folder``, each with its sidecar index.

    Returns one row per ``source`` file: the new ``archive``, the number of ``records``, and in ``damage`` any error
    that stopped the read. Complete records before the error are kept, and records are preserved byte for byte.
    Each task holds one record in memory at a time. Files are written atomically, so retries are safe.
    """
    listing_df = spark.read.format("binaryFile").load(source)
    target_uri = Location(spark, folder).uri
    paths_df = listing_df.select("_metadata.file_path").repartitionByRange(
        max(len(listing_df.inputFiles()), 1), "file_path"
    )
    schema = "source string, archive string, records bigint, damage string"
    return materialize(
        map_rows(
            paths_df,
            lambda rows: (
                _normalise_archive(uri, target_uri, level) for (uri,) in rows
            ),
            schema,
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's sidecars: each record's ``archive``, ``offset``, ``length``, type, id and url."""
    index_df = spark.read.schema(INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{SIDECAR_SUFFIX}", mode="FAILFAST"
    )
    return index_df.select(
        regexp_replace("_metadata.file_path", rf"\{SIDECAR_SUFFIX}$", "").alias(
            "archive"
        ),
        "*",
    )


def fetch_records(index_df: DataFrame) -> DataFrame:
    """Fetch the records for the given index rows, each with its stored ``payload`` and a digest computed from it."""
    split_id = floor(col("offset") / SPLIT_BYTES)
    ranges_df = index_df.select("archive", "offset", "length").repartition(
        get_shuffle_partitions(index_df), "archive", split_id
    )
    return map_rows(
        ranges_df.sortWithinPartitions("archive", "offset"),
        _fetch_partition,
        RECORD_SCHEMA,
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return each record's page id, type, resolved payload size and digest, and the page it ``refers_to``."""
    payload_info = struct(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
    )
    metadata_df = materialize(
        records_df.select(
            "record_type", "record_id", "refers_to_record", payload_info.alias("own")
        )
    )
    responses_by_id = metadata_df.filter("record_type = 'response'").groupBy(
        col("record_id").alias("refers_to_record")
    )
    resolved_df = lookup_join(
        metadata_df,
        responses_by_id.agg(F.max("own").alias("response")),
        "refers_to_record",
        "left",
    )
    return resolved_df.withColumns(
        {"full": coalesce("response", "own"), "refers_to": col("response.page_id")}
    ).select(
        "own.page_id",
        "full.payload_bytes",
        "full.payload_digest",
        "record_type",
        "refers_to",
    )


def _normalise_archive(source: str, folder: str, level: int) -> tuple:
    fs, path = FileSystem.from_uri(source)
    stem = unquote(posixpath.basename(source)).partition(".")[0]
    archive = f"{folder}/{quote(stem)}-{zlib.crc32(source.encode()):08x}.warc.gz"
    record_count, offset, error_message = 0, 0, None
    # Commit the sidecar last, because readers use it to discover the archive.
    with fs.open_input_file(path) as source_file, _atomic_write(
        archive + SIDECAR_SUFFIX
    ) as index_file, _atomic_write(archive) as archive_file:
        try:
            for fields, header, block in read_records(
                gzip.GzipFile(fileobj=source_file)
            ):
                member = zlib.compress(header + block + BLANK_LINE, level, GZIP_WBITS)
                entry = {
                    "offset": offset,
                    "length": len(member),
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                archive_file.write(member)
                index_file.write(json.dumps(entry).encode() + b"\n")
                record_count, offset = record_count + 1, offset + len(member)
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            error_message = str(error)
    return source, archive, record_count, error_message


@contextmanager
def _atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Yield a stream to a hidden temporary file unique to this attempt, and rename it to ``uri`` on success."""
    fs, path = FileSystem.from_uri(uri)
    folder = posixpath.dirname(path)
    fs.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _fetch_partition(entries: Iterator[tuple]) -> Iterator[tuple]:
    for archive, members in groupby(entries, lambda entry: entry[0]):
        fs, path = FileSystem.from_uri(archive)
        with fs.open_input_file(path) as file:
            for _, offset, length in members:
                content = zlib.decompress(file.read_at(length, offset), GZIP_WBITS)
                [(fields, _, block)] = read_records(io.BytesIO(content))
                page_id, payload = fields.get("page-id"), extract_payload(fields, block)
                header_values = map(
                    fields.get,
                    (
                        "warc-target-uri",
                        "warc-type",
                        "warc-record-id",
                        "warc-refers-to",
                    ),
                )
                yield (
                    int(page_id) if page_id else None
                ), *header_values, payload, sha1_base32(payload)

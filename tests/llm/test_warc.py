"""Round-trip tests for WARC archives. Pages and records are synthetic, and some are intentionally corrupt."""

import gzip
import json
from collections import Counter

from tests.helpers import row_multiset, values
from tests.llm.samples import query_duckdb, table, with_conflicting_columns
from tillhouse.llm import warc
from tillhouse.llm.queries import archived_pages
from tillhouse.statements import load_statement


def round_trip(spark, base_dir, rows, **options):
    raw_dir = str(base_dir / "whole files")
    seekable_dir = str(base_dir / "100% seekable")
    warc.write_archives(
        with_conflicting_columns(table(spark, "pages", rows)), raw_dir, **options
    )
    assert not any(
        values(warc.normalise_archives(spark, raw_dir, seekable_dir), "damage")
    )
    return warc.fetch_records(warc.read_index(spark, seekable_dir))


def resource_record(block):
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(block), block)
    )


def test_archived_pages_matches_reference_sql(spark, sample_tables):
    assert row_multiset(archived_pages(spark, sample_tables)) == Counter(
        query_duckdb(sample_tables, load_statement("archived_pages"))
    )


def test_edge_case_pages_round_trip_and_duplicates_refer_to_max_page_id(
    cluster, tmp_path
):
    warc_like = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\né\x00"
    large = "<p>" * 1_000_000
    rows = [
        (1, None, None),
        (2, "http://a/\r\nb: c", ""),
        (3, "u", warc_like),
        (3, "u", warc_like),
        (0, "u", warc_like),
    ]
    records_df = round_trip(
        cluster, tmp_path, [*rows, (None, "u", ""), (4, "u", large)], records_per_file=2
    )

    assert row_multiset(
        records_df.filter("record_type = 'response'"), "page_id", "url", "payload"
    ) == Counter(
        [
            (2, "http://a/%0D%0Ab:%20c", b""),
            *[(3, "u", warc_like.encode())] * 2,
            (None, "u", b""),
            (4, "u", large.encode()),
        ]
    )
    revisits_df = warc.resolve_revisits(records_df).filter("record_type = 'revisit'")
    assert row_multiset(
        revisits_df, "page_id", "payload_bytes", "refers_to"
    ) == Counter([(1, 0, 2), (0, len(warc_like.encode()), 3)])


def test_small_payloads_are_not_deduplicated_and_empty_input_yields_no_records(
    spark, tmp_path
):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    records_df = round_trip(spark, tmp_path / "some", rows, min_revisit_bytes=3)
    assert values(records_df.filter("record_type = 'revisit'"), "page_id") == [3]
    assert round_trip(spark, tmp_path / "none", []).count() == 0


def test_each_index_entry_points_to_gzip_member_with_original_record(spark, tmp_path):
    records = [
        resource_record(block)
        for block in (bytes(range(256)), b"", b"\x1f\x8b\x08" * 999)
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    for _ in range(2):
        warc.normalise_archives(
            spark, str(tmp_path / "crawl.warc.gz"), str(tmp_path / "out")
        )

    archive, sidecar = (
        path.read_bytes() for path in sorted((tmp_path / "out").iterdir())
    )
    entries = list(map(json.loads, sidecar.splitlines()))
    assert [
        gzip.decompress(archive[entry["offset"] :][: entry["length"]])
        for entry in entries
    ] == records
    assert gzip.decompress(archive) == b"".join(records)


def test_corrupt_archive_keeps_complete_records_and_does_not_affect_others(
    spark, tmp_path
):
    record = resource_record(b"fine")
    contents = {
        "a": gzip.compress(record * 2),
        "b": gzip.compress(record + record[:-7]),
        "c": b"not gzip",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.gz").write_bytes(content)
    results = (
        warc.normalise_archives(spark, str(tmp_path / "*.gz"), str(tmp_path / "out"))
        .orderBy("source")
        .collect()
    )
    assert [(row.records, bool(row.damage)) for row in results] == [
        (2, False),
        (1, True),
        (0, True),
    ]
    assert (
        values(
            warc.fetch_records(warc.read_index(spark, str(tmp_path / "out"))), "payload"
        )
        == [b"fine"] * 3
    )

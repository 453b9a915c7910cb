"""Tests for reading CSV files from disk. The data is synthetic, and some records are intentionally malformed."""

import csv
import io
import random
from collections import Counter

import pytest

from tests.helpers import CrashingWarehouse, row_multiset, values, watching_writes
from tillhouse.loading.deliveries import csv_rejects, load_delivery
from tillhouse.schemas import EXPORT_HEADERS
from tillhouse.session import overridden
from tillhouse.sources.csv_files import read_csv_records
from tillhouse.sources.csv_records import (
    classify_records,
    get_export_rows,
    parse_records,
)
from tillhouse.streaming.feeds import csv_landing, watch_drop_folder

HEADER = ",".join(EXPORT_HEADERS.values())
GOOD = "1001,AB01,TEA TRAY,2,3/1/2011 9:30,1.50,7,Norland"


def write_csv_files(directory, **files):
    directory.mkdir(exist_ok=True)
    for name, content in files.items():
        (directory / f"{name}.csv").write_bytes(content.encode("latin-1"))
    return str(directory)


@pytest.mark.parametrize(
    ("ending", "quoting"), [("\n", csv.QUOTE_MINIMAL), ("\r\n", csv.QUOTE_ALL)]
)
def test_csv_round_trips_across_many_input_splits(cluster, tmp_path, ending, quoting):
    rng = random.Random(3)
    fragments = ["a", "é", " ", ",", '"', '""', "\n", "\r\n", '",', ',"']
    rows = [
        ["".join(rng.choices(fragments, k=rng.randrange(1, 5))) for _ in EXPORT_HEADERS]
        for _ in range(300)
    ]
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=ending, quoting=quoting)
    writer.writerows(row[::-1] for row in [HEADER.split(","), *rows])

    with overridden(cluster, {"spark.sql.files.maxPartitionBytes": "700"}):
        records_df = read_csv_records(
            cluster, write_csv_files(tmp_path / "drop", only=buffer.getvalue())
        )
    assert row_multiset(
        get_export_rows(parse_records(records_df)).drop("file_name")
    ) == Counter(map(tuple, rows))


def test_load_stores_rejected_records_with_reason(warehouse, tmp_path):
    input_dir = write_csv_files(
        tmp_path / "drop",
        a="\n".join(
            [
                HEADER,
                GOOD,
                '1002,AB01,12" RULE,1',
                "",
                f"{GOOD},extra",
                GOOD.replace("TEA", "CAFÉ"),
                '1,"cut',
            ]
        ),
        b=f"{HEADER}\n{GOOD}\n",
        c="InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice\n1,2,3,4,5,6",
    )
    staged_df = load_delivery(warehouse, input_dir)

    assert values(staged_df, "description") == ["CAFÉ TRAY", "TEA TRAY"]
    assert all(name.endswith("/a.csv") for name in values(staged_df, "source_file"))
    assert row_multiset(
        csv_rejects(warehouse).read(), "record_no", "reason"
    ) == Counter(
        [
            (3, "broken quoting"),
            (5, "more fields than the header"),
            (7, "broken quoting"),
        ]
        + [(record_no, "file lacks CustomerID,Country") for record_no in (1, 2)]
    )
    assert row_multiset(
        warehouse.batch_log.read(), "status", "rows_extracted"
    ) == Counter([("SUCCESS", 3)])


def test_unclosed_quote_invalidates_only_its_own_line(spark, tmp_path):
    input_dir = write_csv_files(
        tmp_path / "drop", only="\r\n".join([HEADER, '1,"never closed', GOOD, GOOD, ""])
    )
    classes = row_multiset(
        classify_records(read_csv_records(spark, input_dir)),
        "record_no",
        "record_class",
    )
    assert classes == Counter([(1, "header"), (2, "broken"), (3, "good"), (4, "good")])


def test_unmatched_quote_rejects_one_line_regardless_of_distance_to_next_quote(
    warehouse, tmp_path
):
    valid_lines = [
        GOOD.replace("1001", str(invoice_no)) for invoice_no in range(50_000)
    ]
    quoted_lines = [
        GOOD.replace("TEA TRAY", text) for text in ('"A, B"', '"TWO\nLINES"')
    ]
    lines = [
        HEADER,
        '1,AB01,"STRAY,2',
        *valid_lines,
        quoted_lines[0],
        '2,AB01,"STRAY,2',
        quoted_lines[1],
    ]
    plans = []
    small_split_conf = {"spark.sql.files.maxPartitionBytes": "100k"}
    with overridden(warehouse.spark, small_split_conf), watching_writes(plans.append):
        staged_df = load_delivery(
            warehouse, write_csv_files(tmp_path / "drop", only="\n".join(lines))
        )

    assert row_multiset(staged_df, "description") == {
        ("TEA TRAY",): 50_000,
        ("A, B",): 1,
        ("TWO\nLINES",): 1,
    }
    assert values(csv_rejects(warehouse).read(), "content") == [
        b'1,AB01,"STRAY,2',
        b'2,AB01,"STRAY,2',
    ]
    assert row_multiset(
        warehouse.batch_log.read(), "rows_extracted", "records_rejected"
    ) == {(50_002, 2): 1}
    assert sum("FileScan text" in plan for plan in plans) == 1


def test_utf8_load_preserves_non_ascii_characters(warehouse, tmp_path):
    (tmp_path / "drop.csv").write_text(
        f"{HEADER}\n" + GOOD.replace("TEA TRAY", '"茶\n5 €"'), encoding="utf-8-sig"
    )
    staged_df = load_delivery(warehouse, str(tmp_path / "drop.csv"), encoding="UTF-8")
    assert values(staged_df, "description") == ["茶\n5 €"]


def test_missing_path_raises_and_logs_failed_batch(warehouse, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_delivery(warehouse, str(tmp_path / "nothing.csv"))
    assert values(warehouse.batch_log.read(), "status") == ["FAILED"]


def test_drop_folder_ingests_each_file_exactly_once(warehouse, tmp_path):
    input_dir = write_csv_files(tmp_path / "drop", first=f"{HEADER}\n{GOOD}\n{GOOD}\n")
    with pytest.raises(Exception, match="killed"):
        watch_drop_folder(
            CrashingWarehouse(warehouse, "csv_rejects"), input_dir
        ).awaitTermination()
    write_csv_files(
        tmp_path / "drop", second=f'{HEADER}\n1002,AB01,"TWO\nLINES"\n"broken"x\n'
    )
    for _ in range(2):
        watch_drop_folder(warehouse, input_dir).awaitTermination()

    assert values(csv_landing(warehouse).read(), "description") == [
        "TEA TRAY",
        "TEA TRAY",
        "TWO\nLINES",
    ]
    assert values(csv_rejects(warehouse).read(), "reason") == ["broken quoting"]


@pytest.mark.parametrize(
    "load", [load_delivery, lambda *args: watch_drop_folder(*args).awaitTermination()]
)
def test_records_are_read_from_splittable_files_not_cache(warehouse, tmp_path, load):
    plans = []
    with watching_writes(plans.append):
        load(
            warehouse,
            write_csv_files(
                tmp_path / "drop", only=f"{HEADER}\n{GOOD}\n{GOOD},extra\n"
            ),
        )
    assert plans and not any("InMemoryTableScan" in plan for plan in plans)
    assert values(csv_rejects(warehouse).read(), "record_no") == [3]

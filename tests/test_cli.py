"""End-to-end CLI tests, from file ingestion to reports. The CSV data is synthetic."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tests.helpers import row_multiset, damage, running_cases, sql_rows, values
from tillhouse.cli.main import main
from tillhouse.marts.refresh import refresh_marts
from tillhouse.plans.reports import REPORTS, run_report
from tillhouse.schemas import EXPORT_HEADERS, INPUT_TABLES
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.inputs import input_path

MONDAY = [
    "1001,AB01,CAFÉ SIGN,2,3/7/2011 9:30,1.50,7,norland",
    "1002,AB01,CAFÉ SIGN,1,3/7/2011 9:00,-1,,Norland",
]
TUESDAY = ["1003,CD01,TEA TRAY,4,3/8/2011 9:30,2.00,8.0,Norland"]


@pytest.fixture
def run(warehouse):
    return lambda *args: main(["--warehouse", warehouse.root, *map(str, args)])


def write_csv(path, lines, header=tuple(EXPORT_HEADERS.values())):
    path.write_bytes("\r\n".join([",".join(header), *lines]).encode("latin-1"))
    return path


def test_build_incremental_load_and_report_workflow(run, warehouse, tmp_path, capsys):
    assert run("build", write_csv(tmp_path / "monday.csv", MONDAY)) == 0
    assert (
        run(
            "load",
            write_csv(tmp_path / "tuesday.csv", MONDAY + TUESDAY),
            "--mode",
            "incremental",
        )
        == 0
    )
    assert [
        run(command)
        for command in ("recover", "update", "verify", "duplicates", "status")
    ] == [0] * 5
    assert values(warehouse.fact.read(), "invoice_no") == ["1001", "1002", "1003"]

    capsys.readouterr()
    assert run("sql", "SELECT total_revenue FROM mart_monthly_summary") == 0
    assert "12.50" in capsys.readouterr().out
    assert (
        run("report", "top_products_ranked", "--reuse", "--output", tmp_path / "best")
        == 0
    )
    top_products_df = warehouse.spark.read.parquet(str(tmp_path / "best"))
    assert row_multiset(top_products_df, "product_rank", "description") == Counter(
        [(1, "TEA TRAY"), (2, "CAFÉ SIGN")]
    )
    assert run("unused") == 0
    assert all(Path(line).is_dir() for line in capsys.readouterr().out.splitlines())


def test_adopts_and_maintains_existing_tables(run, warehouse, small_tables):
    edits_path = input_path(small_tables, "customer_edits")
    commands = [
        ["adopt", small_tables, "fact_lines", "dim_product", "dim_customer"],
        ["migrate", "--period", "2010-01:2011-12"],
        ["edit", edits_path],
        ["stream", "customer-edits", edits_path, "--batch-bytes", 1000],
        [
            "upsert",
            "accounts",
            edits_path,
            "--on",
            "customer_id",
            "--newest-by",
            "edited_at",
            "edit_id",
        ],
        [
            "upsert",
            "dim_customer",
            edits_path,
            "--on",
            "customer_id",
            "--newest-by",
            "edited_at",
            "edit_id",
        ],
        ["erase"],
        ["model", "demand", "--as-of", "2011-02-01"],
        ["archive", "--live-months", 2],
        ["compact", "fact_archive"],
        ["refresh"],
        ["refresh", "--touched-months"],
    ]
    assert [command for command in commands if run(*command) != 0] == []
    assert values(warehouse.table("mart_monthly_summary").read(), "month") == [1, 2]
    total_rows = sum(
        df.count()
        for df in warehouse.read("fact_lines", "fact_archive", "fact_rejects")
    )
    assert [(total_rows,)] == sql_rows(small_tables, "SELECT count(*) FROM fact_lines")


def test_alternative_ingestion_commands_succeed(run, warehouse, tmp_path):
    input_dir = tmp_path / "drop"
    input_dir.mkdir()
    write_csv(input_dir / "monday.csv", MONDAY)
    assert [
        name
        for name in ("validate", "infer", "land", "watch", "backfill", "restart")
        if run(name, input_dir)
    ] == []
    assert [
        df.count()
        for df in warehouse.read("raw_invoice_lines", "csv_landing", "staged_lines")
    ] == [2, 2, 1]


def test_loads_iso_dates_when_enabled_and_date_range_prunes_partitions(
    run, warehouse, tmp_path, capsys
):
    lines = [
        f"{month},AB01,TEA TRAY,{month},2011-0{month}-01 09:00,1.25,7,Norland"
        for month in (5, 6, 7)
    ]
    assert (
        run(
            "daily",
            write_csv(tmp_path / "summer.csv", lines[1:]),
            "--date-forms",
            "shop",
            "iso",
        )
        == 0
    )
    assert (
        run("late", write_csv(tmp_path / "again.csv", lines), "--date-forms", "iso")
        == 0
    )
    assert (
        run(
            "redate",
            write_csv(
                tmp_path / "days.csv", ["8,AB01,TEA TRAY,1,8/1/2011,1,7,Norland"]
            ),
        )
        == 0
    )
    assert values(warehouse.staging.read(), "invoice_no") == ["5", "6", "7", "8"]
    assert run("verify") == 0
    warehouse.dim_date.replace(warehouse.dim_date.read().filter("day <> 15"))
    assert run("verify") == 1

    damage(Path(warehouse.fact.path).glob("data/*/sale_month=2011-06-01/*.parquet"))
    capsys.readouterr()
    assert run("revenue", "2011-07-01", "2011-08-01") == 0
    assert (
        run(
            "sql",
            "SELECT sum(line_total) FROM fact_lines",
            "--months",
            "2011-07:2011-07",
        )
        == 0
    )
    assert capsys.readouterr().out.count("8.75") == 2


def test_failures_return_nonzero_exit_code(run, tmp_path):
    assert run("status") == 1
    assert run("verify") == 1
    assert run("build", tmp_path / "nothing.csv") == 1
    assert (
        run("validate", write_csv(tmp_path / "short.csv", ["1"], header=["InvoiceNo"]))
        == 1
    )


def test_help_includes_report_descriptions(run, capsys):
    with pytest.raises(SystemExit):
        run("report", "--help")
    assert "recent_batches\n    The latest load runs" in capsys.readouterr().out


@pytest.fixture(scope="module")
def reports(request, spark, awkward_tables, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("reported"))).adopt(
        awkward_tables, *INPUT_TABLES
    )
    refresh_marts(warehouse)
    with running_cases(
        request, lambda name: run_report(warehouse, name, date(2011, 7, 1)).count()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_returns_rows(request, reports, name):
    assert reports[request.node.nodeid].result() > 0

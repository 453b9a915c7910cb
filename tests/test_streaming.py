"""Feed each stream edge-case rows in out-of-order micro-batches, crash it in the second, and compare with reference SQL."""

from collections import Counter
from collections.abc import Callable
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    CrashingWarehouse,
    arrow_table,
    assert_matches_sql,
    row_multiset,
    customer_row,
    damage,
    export_row,
    fact_row,
    populate_tables,
    running_cases,
    sql_rows,
    staged_row,
    values,
    write_table,
)
from tillhouse.plans.reports import run_report
from tillhouse.schemas import INPUT_TABLES
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.inputs import input_path
from tillhouse.statements import load_statement
from tillhouse.streaming import feeds, live
from tillhouse.streaming.runtime import read_parquet_stream

BATCHES = 3


class StreamCase(NamedTuple):
    job: Callable
    source: str
    result: str
    starts_from: tuple[str, ...] = ()
    killed_before: str | None = None


STAR_TABLES = ("fact_lines", "dim_product", "dim_customer")
STREAMS = {
    "stream_staging_load": StreamCase(
        feeds.feed_staging,
        "invoice_export",
        "staged_lines",
        killed_before="dq_quarantine",
    ),
    "stream_fact_append": StreamCase(
        feeds.feed_fact, "staged_lines", "fact_lines", STAR_TABLES
    ),
    "stream_customer_edits_merge": StreamCase(
        feeds.feed_customer_edits, "customer_edits", "dim_customer", STAR_TABLES
    ),
    "stream_dq_verdict_counts": StreamCase(
        live.count_verdicts, "invoice_export", "live_verdict_counts"
    ),
    "stream_hourly_revenue": StreamCase(
        live.track_hourly_revenue, "staged_lines", "live_hourly_revenue"
    ),
    "stream_category_sliding_week": StreamCase(
        live.track_category_weeks, "fact_lines", "live_category_weeks", STAR_TABLES
    ),
    "stream_customer_tiers": StreamCase(
        live.track_customer_tiers, "fact_lines", "live_customer_tiers", STAR_TABLES
    ),
    "stream_quick_reversals": StreamCase(
        live.watch_reversals, "fact_lines", "live_reversal_alerts"
    ),
}


def write_batches(data_dir, source, output_dir):
    source_table = pq.read_table(input_path(data_dir, source))
    output_dir.mkdir()
    for batch_id in range(BATCHES):
        pq.write_table(
            source_table.take(list(range(batch_id, len(source_table), BATCHES))),
            output_dir / f"{batch_id}.parquet",
        )


def run_with_restarts(spark, data_dir, work_dir, stream):
    """Simulate two crashes: before a batch's tables are committed, and between the table and checkpoint commits."""
    write_batches(data_dir, stream.source, work_dir / "arrivals")
    warehouse = Warehouse(spark, str(work_dir / "warehouse")).adopt(
        data_dir, *stream.starts_from
    )

    def run_stream(target):
        stream_df = read_parquet_stream(
            spark,
            str(work_dir / "arrivals"),
            INPUT_TABLES[stream.source],
            maxFilesPerTrigger=1,
        )
        stream.job(target, stream_df).awaitTermination()

    with pytest.raises(Exception, match="killed before"):
        run_stream(
            CrashingWarehouse(
                warehouse, stream.killed_before or stream.result, spared=1
            )
        )
    run_stream(warehouse)
    last_commit_files = list(
        work_dir.glob(f"warehouse/_checkpoints/*/commits/*{BATCHES - 1}*")
    )
    assert last_commit_files
    for path in last_commit_files:
        path.unlink()
    run_stream(warehouse)
    return warehouse


@pytest.fixture(scope="module")
def streamed(request, spark, awkward_tables, tmp_path_factory):
    work_dirs = {name: tmp_path_factory.mktemp(name) for name in STREAMS}

    def run_case(name):
        return run_with_restarts(
            spark.newSession(), awkward_tables, work_dirs[name], STREAMS[name]
        )

    with running_cases(request, run_case) as futures:
        yield futures


@pytest.fixture
def finished(request, streamed):
    return streamed[request.node.nodeid].result()


def assert_matches_reference(df, data_dir, name):
    columns = [
        column for column, *_ in sql_rows(data_dir, f"DESCRIBE {load_statement(name)}")
    ]
    assert df.count()
    assert_matches_sql(df.select(*columns), data_dir, load_statement(name))


@pytest.mark.parametrize(
    "name",
    [name for name, stream in STREAMS.items() if stream.result.startswith("live_")],
)
def test_live_metrics_are_unaffected_by_batching_and_restarts(
    finished, awkward_tables, name
):
    assert_matches_reference(
        finished.table(STREAMS[name].result).read(), awkward_tables, name
    )


@pytest.mark.parametrize("name", ["stream_staging_load"])
def test_staging_stream_matches_full_load_and_logs_every_batch(
    finished, awkward_tables, name
):
    assert_matches_reference(finished.staging.read(), awkward_tables, name)
    assert_matches_reference(
        finished.quarantine.read(), awkward_tables, "quarantined_originals"
    )
    log_df = finished.batch_log.read()
    assert values(log_df, "status") == ["SUCCESS"] * BATCHES
    assert [(sum(values(log_df, "rows_extracted")),)] == sql_rows(
        awkward_tables, "SELECT count(*) FROM invoice_export"
    )
    assert run_report(finished, "batch_lineage_reconciliation").count() == 0


@pytest.mark.parametrize("name", ["stream_fact_append"])
def test_fact_stream_appends_each_new_sale_exactly_once(finished, awkward_tables, name):
    expected_ids_sql = f"SELECT sales_pk_id FROM fact_lines UNION ALL SELECT sales_pk_id FROM ({load_statement(name)})"
    assert row_multiset(finished.fact.read(), "sales_pk_id") == Counter(
        sql_rows(awkward_tables, expected_ids_sql)
    )
    assert max(row_multiset(finished.fact.read(), "sales_key").values()) == 1


@pytest.mark.parametrize("name", ["stream_customer_edits_merge"])
def test_customer_edit_stream_preserves_surrogate_keys(finished, awkward_tables, name):
    customers_df = finished.dim_customer.read()
    assert_matches_reference(
        customers_df.dropna(subset="customer_id"), awkward_tables, name
    )
    original_keys = Counter(
        sql_rows(awkward_tables, "SELECT customer_key, customer_id FROM dim_customer")
    )
    assert original_keys < row_multiset(customers_df, "customer_key", "customer_id")
    assert max(row_multiset(customers_df, "customer_key").values()) == 1


def process_batch(job, warehouse, input_dir, source, rows):
    """Write the rows to a new input file and run the stream to completion."""
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(INPUT_TABLES[source], rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    job(
        warehouse,
        read_parquet_stream(warehouse.spark, str(input_dir), INPUT_TABLES[source]),
    ).awaitTermination()


def count_rows_written(table):
    return sum(
        pq.read_metadata(path).num_rows for path in Path(table.path).rglob("*.parquet")
    )


def test_staging_batch_skips_staging_scan_and_prunes_other_months(warehouse, tmp_path):
    january, march, late = (
        export_row(invoice_date=f"{month}/1/2011 9:00") for month in (1, 3, 2)
    )
    process_batch(
        feeds.feed_staging,
        warehouse,
        tmp_path / "arrivals",
        "invoice_export",
        [january, march],
    )
    damage(Path(warehouse.staging.path).rglob("*.parquet"))
    damage(Path(warehouse.root).rglob("month_start=2011-01-01/*.parquet"))
    process_batch(
        feeds.feed_staging,
        warehouse,
        tmp_path / "arrivals",
        "invoice_export",
        [march, late, late],
    )
    assert row_multiset(
        warehouse.batch_log.read(), "rows_extracted", "rows_loaded_staging"
    ) == Counter([(2, 2), (3, 1)])


def test_fact_batch_prunes_other_months_of_adopted_table(warehouse, tmp_path):
    write_table(tmp_path, "fact_lines", [fact_row(1, "2010-01-05")])
    populate_tables(
        warehouse.adopt(tmp_path, "fact_lines"),
        dim_product=[{"product_key": 1, "stock_code": "AB01"}],
    )
    sale = staged_row("A", "2011-03-01")
    late_sale = staged_row("LATE", "2010-02-01")
    process_batch(
        feeds.feed_fact, warehouse, tmp_path / "arrivals", "staged_lines", [sale]
    )
    damage(Path(warehouse.fact.path).rglob("sale_month=2010-01-01/*.parquet"))
    process_batch(
        feeds.feed_fact,
        warehouse,
        tmp_path / "arrivals",
        "staged_lines",
        [sale, late_sale, late_sale],
    )
    assert values(
        warehouse.fact.read().filter("sale_month > '2010-01-01'"), "invoice_no"
    ) == ["A", "LATE"]


def test_customer_batches_write_only_changed_rows(warehouse, tmp_path):
    populate_tables(
        warehouse, dim_customer=[customer_row(key, key) for key in range(2000)]
    )
    for month, num_customers in ((1, 2000), (2, 100)):
        sales = [
            fact_row(month * 10_000 + key, datetime(2011, month, 1), customer_key=key)
            for key in range(num_customers)
        ]
        process_batch(
            live.track_customer_tiers,
            warehouse,
            tmp_path / "sales",
            "fact_lines",
            sales,
        )
    base_edit = {
        "country": "Norland",
        "is_active": True,
        "edited_at": datetime(2011, 3, 1),
    }
    edits = [
        base_edit | {"edit_id": key, "customer_id": key} for key in range(1950, 2050)
    ]
    process_batch(
        feeds.feed_customer_edits,
        warehouse,
        tmp_path / "edits",
        "customer_edits",
        edits,
    )

    assert (
        count_rows_written(live.customer_tiers(warehouse))
        == count_rows_written(warehouse.dim_customer)
        == 2100
    )
    assert row_multiset(live.customer_tiers(warehouse).read(), "total_orders") == {
        (1,): 1900,
        (2,): 100,
    }
    assert row_multiset(warehouse.dim_customer.read(), "country") == {
        (None,): 1950,
        ("Norland",): 100,
    }

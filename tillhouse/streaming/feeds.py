"""Streams that feed the warehouse's own tables, by the same rules as the batch jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, least, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from tillhouse import schemas
from tillhouse.functions.columns import only_if
from tillhouse.functions.dates import utc_now
from tillhouse.functions.keys import row_digest
from tillhouse.functions.text import SHOP_DATE_FORMATS, read_timestamp
from tillhouse.loading import rules
from tillhouse.loading.deliveries import write_rejects_draft
from tillhouse.loading.metrics import Tally, build_metric_aggregates
from tillhouse.loading.quarantine import write_quarantine_draft
from tillhouse.loading.runs import Run
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.joins import lookup_join, filter_new_rows
from tillhouse.operators.spreading import estimate_task_count
from tillhouse.sources import csv_files, csv_records
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.scratch import materialize, persisted
from tillhouse.sources.tables import Draft, Table, partition_by_month
from tillhouse.star.dimensions import apply_customer_edits
from tillhouse.star.fact import append_new_sales
from tillhouse.streaming.runtime import MicroBatch, start, read_parquet_stream


def feed_staging(
    warehouse: Warehouse,
    export_df: DataFrame,
    every: str | None = None,
    date_forms: Sequence[str] = SHOP_DATE_FORMATS,
) -> StreamingQuery:
    """Clean and stage a stream of export rows, quarantining anomalies and logging each micro-batch as a run.

    Deduplication has no time limit and uses no executor state: digests of the raw rows are stored in
    a table partitioned by invoice month, and each batch reads only the partitions for its own months.

    Rules are evaluated once per batch; the valid lines, quarantined rows and metrics all reuse that result.
    """
    digest_schema = {
        "row_digest": "binary",
        "sold_at": "timestamp_ntz",
        "batch_id": "string",
    }
    digest_table = warehouse.table(
        "_streamed_digests", digest_schema, partition_by_month("sold_at")
    )

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_stored_in(warehouse.batch_log):
            return
        run = Run(warehouse, f"stream_{batch.number:010d}", utc_now())
        with persisted(
            _get_new_lines(run, batch.rows, digest_table, date_forms)
        ) as evaluated_df:
            max_copies = F.max(only_if(rules.is_quarantined(), "copies")).alias(
                "most_copies"
            )
            metrics_row = evaluated_df.agg(
                *build_metric_aggregates(), max_copies
            ).first()
            metrics = Tally.from_counts(metrics_row.asDict())
            # The metrics exclude rows already staged by earlier batches.
            extracted_count = (
                batch.rows.count() if digest_table.exists() else metrics.extracted
            )
            valid_df = rules.get_valid_lines(evaluated_df).withColumns(run.stamps())
            quarantined_df = _expand_duplicates(
                rules.get_quarantined_rows(evaluated_df),
                metrics.quarantined,
                metrics_row.most_copies or 0,
            )
            staging_draft, digest_draft, quarantine_draft = run_concurrently(
                warehouse.spark,
                lambda: warehouse.staging.draft(valid_df),
                lambda: _write_digests_draft(digest_table, valid_df, extracted_count),
                lambda: write_quarantine_draft(
                    warehouse, quarantined_df.withColumns(run.stamps("quarantined_at"))
                ),
            )
        counts = extracted_count, metrics.loaded, metrics.quarantined
        batch.append_once(
            staging_draft,
            digest_draft,
            quarantine_draft,
            warehouse.batch_log.draft(run.log_entry(*counts)),
        )

    return start(
        warehouse,
        "staging",
        export_df.select(*schemas.EXPORT_FIELDS),
        process_batch,
        every,
    )


def _write_digests_draft(
    digest_table: Table, lines_df: DataFrame, max_rows: int
) -> Draft:
    """Write a draft of the row digests, range-partitioned by time and sized for up to ``max_rows`` rows in total.

    Each task sorts its entire output, and rebalancing by compressed size would give it millions of these narrow rows.
    Including the digest in the partition key splits a skewed minute across tasks.
    """
    partitioned_df = lines_df.select(*digest_table.columns).repartitionByRange(
        estimate_task_count(max_rows), "sold_at", "row_digest"
    )
    return digest_table.draft(partitioned_df, is_laid_out=True)


def _expand_duplicates(
    deduplicated_df: DataFrame, total_copies: int, max_copies: int
) -> DataFrame:
    """Repeat each row ``copies`` times, where that column sums to ``total_copies`` and is at most ``max_copies``.

    If a row has too many copies for one task, its expansion is split across several tasks.
    """
    num_splits = estimate_task_count(max_copies)
    split_df = deduplicated_df.withColumn(
        "_share", explode(sequence(lit(1), least("copies", lit(num_splits))))
    )
    if num_splits > 1:
        split_df = split_df.repartition(estimate_task_count(total_copies))
    return split_df.withColumn(
        "_copy", explode(sequence("_share", "copies", lit(num_splits)))
    ).drop("_share", "_copy")


def _get_new_lines(
    run: Run, export_df: DataFrame, digest_table: Table, date_forms: Sequence[str]
) -> DataFrame:
    """Return the deduplicated export lines not staged by another run, with rule results and a ``copies`` count.

    Duplicates share an invoice timestamp, so only digests with a timestamp in this batch are compared.
    """
    digest = row_digest(schemas.EXPORT_FIELDS).alias("row_digest")
    lines_df = rules.deduplicate_export(export_df).select("*", digest)
    if digest_table.exists():
        raw_dates_df = export_df.select("invoice_date").distinct()
        timestamps_df = materialize(
            raw_dates_df.select(
                read_timestamp("invoice_date", date_forms).alias("sold_at")
            ).distinct()
        )
        months = timestamps_df.agg(
            collect_set(digest_table.partitioning.derive())
        ).first()[0]
        existing_df = digest_table.read().filter(
            col("month_start").isin(months) & (col("batch_id") != run.batch_id)
        )
        lines_df = filter_new_rows(
            lines_df,
            lookup_join(existing_df, timestamps_df, "sold_at", "left_semi"),
            "row_digest",
            batch=export_df.select(digest),
        )
    return rules.evaluate_rules(lines_df, date_forms)


def csv_landing(warehouse: Warehouse) -> Table:
    """Return the landing table of raw CSV rows, stored as strings with their source file name."""
    return warehouse.table(
        "csv_landing", {"file_name": "string", **schemas.INVOICE_EXPORT}
    )


def watch_drop_folder(
    warehouse: Warehouse,
    folder: str,
    as_records: bool = False,
    every: str | None = None,
    **options,
) -> StreamingQuery:
    """Ingest each new CSV file in a folder exactly once, storing rejected files and records separately.

    Files must appear atomically, e.g. by rename. With ``as_records`` the input is Parquet files of CSV
    records, and all records of a CSV file must arrive together. ``options`` are passed to the file source.
    """
    spark = warehouse.spark
    if as_records:
        source_df = read_parquet_stream(spark, folder, schemas.CSV_RECORDS, **options)
    else:
        source_df = csv_files.with_source_metadata(
            spark.readStream.options(**options).text(folder, lineSep="\n")
        )

    def process_batch(batch: MicroBatch) -> None:
        records_df = (
            batch.rows if as_records else csv_files.assemble_records(batch.rows)
        )
        run = Run(warehouse, f"drop_{batch.number:010d}", utc_now())
        parsed_df = materialize(csv_records.parse_records(records_df))
        batch.append_once(
            csv_landing(warehouse).draft(csv_records.get_export_rows(parsed_df)),
            write_rejects_draft(run, parsed_df),
        )

    return start(warehouse, "csv_drop", source_df, process_batch, every)


def feed_fact(
    warehouse: Warehouse, staged_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append a stream of staged lines to the fact table, deduplicating against the sales it already contains."""

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_stored_in(warehouse.fact):
            append_new_sales(warehouse, batch.rows, batch.marks())

    warehouse.fact.ensure_partitioned()
    return start(
        warehouse,
        "fact",
        staged_df.drop("description", "country", "source_file"),
        process_batch,
        every,
    )


def feed_customer_edits(
    warehouse: Warehouse, edits: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of account edits into the customer dimension, writing only the rows that change.

    The latest edit takes precedence, so replays are idempotent.
    """

    def process_batch(batch: MicroBatch) -> None:
        apply_customer_edits(warehouse, batch.rows, as_patch=True)

    return start(warehouse, "customer_edits", edits, process_batch, every)

"""The commands' arguments, and running one of them."""

import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tillhouse.cli import commands
from tillhouse.functions.dates import utc_now
from tillhouse.functions.text import DATE_FORMATS, SHOP_DATE_FORMATS
from tillhouse.loading.backfill import DAILY_RUN_HOUR
from tillhouse.loading.catch_up import ALTERNATE_DATE_FORMATS
from tillhouse.loading.staging import Mode
from tillhouse.plans.reports import MODELS, REPORTS
from tillhouse.schemas import INPUT_TABLES
from tillhouse.session import build_session, local_settings
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.csv_records import ENCODING
from tillhouse.star.calendar import DECLARED_PERIOD, Period
from tillhouse.star.maintenance import LIVE_MONTHS

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        local_settings(args.local) if args.local else None
    )
    try:
        args.command(Warehouse(spark, args.warehouse), args)
    except (commands.CommandFailed, PySparkException) as failure:
        log.error("%s", failure)
        return 1
    except Exception:
        log.exception("The command failed")
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse",
        description="Build and run an invoice-line warehouse on Spark.",
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        help="the warehouse's folder, on storage all executors share",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of the cluster",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *argument_groups: Callable[[ArgumentParser], None], **defaults
    ) -> ArgumentParser:
        added = subparsers.add_parser(
            run.__name__,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        added.set_defaults(command=run, **defaults)
        for add_arguments in argument_groups:
            add_arguments(added)
        return added

    adopt = command(commands.adopt)
    adopt.add_argument("folder", help="holds TABLE.parquet for each table")
    adopt.add_argument("tables", nargs="+", choices=list(INPUT_TABLES), metavar="TABLE")
    command(commands.validate, _csv_source, _rows)
    command(commands.infer, _csv_source, _rows, _output)
    command(commands.load, _source).add_argument(
        "--mode", choices=list(Mode), default=Mode.FULL
    )
    command(commands.restart, _source, mode=Mode.INCREMENTAL)
    backfill = command(commands.backfill, _source)
    backfill.add_argument(
        "--hour", type=int, choices=range(24), default=DAILY_RUN_HOUR, metavar="HOUR"
    )
    command(commands.late, _source)
    command(commands.redate, _source).set_defaults(date_forms=ALTERNATE_DATE_FORMATS)
    command(commands.land, _source)
    command(commands.recover)

    command(commands.build, _source, _as_of, _period, mode=Mode.FULL)
    command(commands.rebuild, _as_of)
    command(commands.update, _as_of)
    command(commands.daily, _source, _as_of, mode=Mode.INCREMENTAL)
    command(commands.edit).add_argument("edits")
    upsert = command(commands.upsert)
    upsert.add_argument("table")
    upsert.add_argument("changes")
    upsert.add_argument(
        "--on", nargs="+", required=True, metavar="COLUMN", help="the conflict columns"
    )
    upsert.add_argument(
        "--newest-by",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="orders the changes to one key",
    )
    upsert.add_argument(
        "--match-nulls",
        action="store_true",
        help="let a null conflict column match another null",
    )
    command(commands.refresh, _as_of).add_argument(
        "--touched-months", action="store_true"
    )

    command(commands.verify, _period)
    command(commands.duplicates)
    command(commands.status)
    report = command(commands.report, _as_of, _rows, _output)
    _add_job_argument(report, {name: found.compute for name, found in REPORTS.items()})
    report.add_argument(
        "--reuse",
        action="store_true",
        help="store the result, and reuse it until its tables change",
    )
    _add_job_argument(command(commands.model, _as_of, _rows, _output), MODELS)
    revenue = command(commands.revenue, _rows, _output)
    revenue.add_argument(
        "start", type=datetime.fromisoformat, help="a day or time such as 2011-01-01"
    )
    revenue.add_argument("end", type=datetime.fromisoformat)
    revenue.add_argument("--include-end", action="store_true")
    sql = command(commands.sql, _rows, _output)
    sql.add_argument("query")
    sql.add_argument(
        "--months",
        type=Period.parse,
        help="read only these months of the fact, as YYYY-MM:YYYY-MM",
    )

    command(commands.migrate, _period)
    command(commands.archive, _live_months)
    command(commands.erase, _as_of)
    command(commands.upkeep, _as_of, _period, _live_months, _rows, _output)
    command(commands.compact).add_argument("table")
    command(commands.unused)

    command(commands.watch, _streaming).add_argument("folder")
    stream = command(commands.stream, _streaming)
    _add_job_argument(
        stream, {name: job for name, (job, _) in commands.STREAMS.items()}
    )
    stream.add_argument("folder")
    return parser


def _add_job_argument(parser: ArgumentParser, jobs: Mapping[str, Callable]) -> None:
    parser.add_argument(
        "name", choices=list(jobs), metavar="NAME", help="one of those listed below"
    )
    parser.epilog = "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )


def _csv_source(parser: ArgumentParser) -> None:
    parser.add_argument("source", help="a file, folder or glob")
    parser.add_argument(
        "--encoding",
        choices=[ENCODING, "UTF-8"],
        default=ENCODING,
        help="default: %(default)s",
    )


def _source(parser: ArgumentParser) -> None:
    _csv_source(parser)
    parser.add_argument(
        "--format",
        choices=["csv", "parquet", "records"],
        default="csv",
        help="default: csv",
    )
    forms = "shop is M/D/YYYY H:MM, iso YYYY-MM-DD with or without a time, day_only M/D/YYYY"
    parser.add_argument(
        "--date-forms",
        nargs="+",
        choices=list(DATE_FORMATS),
        default=SHOP_DATE_FORMATS,
        help=forms,
    )


def _as_of(parser: ArgumentParser) -> None:
    today = utc_now().date()
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=today,
        help="the day to run for; default: today",
    )


def _period(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--period",
        type=Period.parse,
        default=DECLARED_PERIOD,
        help="declared months, YYYY-MM:YYYY-MM",
    )


def _live_months(parser: ArgumentParser) -> None:
    parser.add_argument("--live-months", type=int, default=LIVE_MONTHS)


def _rows(parser: ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=50, help="how many rows to show")


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of showing some",
    )


def _streaming(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        help='an interval such as "1 minute"; default: work off what is there and end',
    )
    parser.add_argument(
        "--batch-bytes", type=int, help="the most input that a micro-batch takes"
    )

"""The command line: one command per job, to be started by any scheduler."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from broadsheet.audits.constraints import check_star
from broadsheet.catalog import WAREHOUSE_REPORTS, discover_queries
from broadsheet.feed.pages import MAX_PAGES
from broadsheet.feed.quality import MAX_FAILURE_RATE
from broadsheet.plans.backfill import MONTHS_PER_STEP, run_backfill
from broadsheet.plans.cycle import run_cycle
from broadsheet.plans.delete_sync import run_delete_sync
from broadsheet.plans.feed_ingest import (
    FROM_WATERMARK,
    run_engagement_load,
    run_feed_ingest,
)
from broadsheet.plans.increment import run_increment
from broadsheet.plans.maintenance import run_compaction, run_retry
from broadsheet.plans.snapshot import run_snapshot_load
from broadsheet.session import build_session
from broadsheet.sources import schemas
from broadsheet.sources.base import Source, WritableSource
from broadsheet.sources.database import DatabaseSource, export_tables
from broadsheet.sources.files import EditableSource, FileSource
from broadsheet.streaming import loads, monitors
from broadsheet.streaming.runner import Inbox
from broadsheet.timeline import HISTORY_START, as_utc
from broadsheet.warehouse.layout import Warehouse
from broadsheet.warehouse.mart import rebuild_mart
from broadsheet.warehouse.publishing import Publication


def _stream_page_counts(
    inbox: Inbox, _source: Source, warehouse_dir: str
) -> StreamingQuery:
    """Count saved feed pages and their failing stories by hour. The source is not read."""
    return monitors.stream_page_counts(inbox, warehouse_dir)


STREAMS = {
    "reads": loads.stream_reads,
    "articles": loads.stream_articles,
    "deletes": loads.stream_deletes,
    "read-counts": monitors.stream_read_counts,
    "page-counts": _stream_page_counts,
}


def _instant(text: str) -> datetime:
    return (
        datetime.now(UTC).replace(microsecond=0)
        if text == "now"
        else as_utc(datetime.fromisoformat(text))
    )


OPTIONS = {
    "--source": {"required": True, "help": "a folder of Parquet tables, or a JDBC URL"},
    "--data": {"required": True, "help": "a folder of Parquet tables"},
    "--warehouse": {"required": True, "help": "the warehouse folder"},
    "--as-of": {
        "type": _instant,
        "default": "now",
        "help": "the time of the run, ISO-8601, UTC unless zoned",
    },
    "--start": {
        "type": _instant,
        "default": HISTORY_START,
        "help": "the first month to load",
    },
    "--end": {
        "type": _instant,
        "required": True,
        "help": "the end of the range, exclusive; keep it when resuming",
    },
    "--stop-at": {
        "type": _instant,
        "help": "stop before the reads of this month, to be resumed later",
    },
    "--months-per-step": {
        "type": int,
        "default": MONTHS_PER_STEP,
        "help": "how much a failure may cost at most",
    },
    "--afresh": {
        "type": _instant,
        "help": "extract a finished range again, with this time as that of the run",
    },
    "--since": {"type": _instant, "help": "only rows changed at or after this time"},
    "--until": {"type": _instant, "help": "only rows changed before this time"},
    "--lookback-hours": {
        "type": float,
        "default": 0,
        "help": "also extract this far behind the watermarks",
    },
    "--deliveries": {
        "help": "a Parquet log of when reads arrived, to load late ones however old they are"
    },
    "--pages": {"required": True, "help": "Parquet files of saved feed responses"},
    "--load-time": {
        "type": _instant,
        "help": "stamp edits with this time, or 'now', and not with their scrape time",
    },
    "--max-pages": {
        "type": int,
        "default": MAX_PAGES,
        "help": "the most pages to take of a run; 0 takes all",
    },
    "--max-failure-rate": {
        "type": Fraction,
        "default": MAX_FAILURE_RATE,
        "help": "abort a run above this share",
    },
    "--all-stories": {
        "action": "store_true",
        "help": "do not cut runs off at the watermark",
    },
    "--again": {
        "action": "store_true",
        "help": "also judge the runs that have no new page",
    },
    "--strict-dates": {
        "action": "store_true",
        "help": "also fail for date keys outside the calendar",
    },
    "--edits": {
        "help": "with a Parquet source, the folder that holds the rows which the feed has changed"
    },
    "--inbox": {"required": True, "help": "the folder in which files arrive"},
    "--interval": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "--files-per-batch": {"type": int, "help": "the most files in one micro-batch"},
    "--repeats-keep-time": {
        "action": "store_true",
        "help": "all deliveries of a read have one date and time",
    },
    "--to": {"required": True, "help": "a new folder for the copy"},
    "--output": {
        "help": "a new folder for the result as Parquet; without it the first rows are shown"
    },
}


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the warehouse from the source's history, or go on with a backfill that stopped."""
    options = {
        "as_of": args.afresh,
        "months_per_step": args.months_per_step,
        "stop_at": args.stop_at,
    }
    run_backfill(_source(spark, args), args.warehouse, args.start, args.end, **options)


def snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start the warehouse from one whole copy of the source."""
    run_snapshot_load(_source(spark, args), args.warehouse, args.as_of)


def increment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the articles and reads that are new since the watermarks."""
    lookback = timedelta(hours=args.lookback_hours)
    deliveries = (
        spark.read.schema(schemas.IMPRESSION_LOG_SCHEMA).parquet(args.deliveries)
        if args.deliveries
        else None
    )
    run_increment(
        _source(spark, args),
        args.warehouse,
        args.as_of,
        lookback=lookback,
        deliveries=deliveries,
    )


def sync_deletes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flag the articles that have vanished from the source."""
    run_delete_sync(_source(spark, args), args.warehouse, args.as_of)


def ingest_feed(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check saved feed pages and load their stories. Exits with 1 if the quality gate aborted a run."""
    pages = _read_pages(spark, args)
    source = _get_writable_source(spark, args)
    return int(
        not run_feed_ingest(pages, source, args.warehouse, **_feed_options(args)).passed
    )


def cycle(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run ingest-feed, increment and sync-deletes in order. Exits with 1 if the quality gate aborted a run."""
    pages = _read_pages(spark, args)
    source = _get_writable_source(spark, args)
    return int(
        not run_cycle(
            pages, source, args.warehouse, args.as_of, **_feed_options(args)
        ).passed
    )


def load_engagement(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill the activity fact's like and comment counts from saved feed pages."""
    run_engagement_load(_read_pages(spark, args), args.warehouse, args.as_of)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load arriving files, going on from where this stream last stopped."""
    progress_dir = f"{args.warehouse}/control/streams/{args.name}"
    inbox = Inbox(
        spark,
        args.inbox,
        progress_dir,
        args.files_per_batch,
        args.interval,
        args.repeats_keep_time,
    )
    STREAMS[args.name](inbox, _source(spark, args), args.warehouse).awaitTermination()


def retry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the quarantined reads whose article, reader and author have arrived."""
    print(run_retry(spark, args.warehouse, args.as_of))


def restate_mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the whole readership mart with the current dimensions."""
    rebuild_mart(Warehouse(spark, args.warehouse), args.as_of)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge small files, then list the folders that no table uses any more. Nothing is deleted."""
    run_compaction(spark, args.warehouse)
    for table in Warehouse(spark, args.warehouse).tables.values():
        for folder in table.unused_folders():
            print(folder)


def verify(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check the keys of the stored star schema. Exits with 1 if a rule is broken."""
    broken = check_star(Warehouse(spark, args.warehouse)).collect()
    for table, column, problem, rows in sorted(broken):
        print(f"{table}.{column}: {problem} values in {rows} rows")
    return int(
        any(
            args.strict_dates or not row.column_name.endswith("_date_key")
            for row in broken
        )
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the star schema and the readership mart to plain Parquet tables that any SQL engine can read."""
    Publication(spark, args.to).publish(args.warehouse)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the source tables to Parquet, whole or by time range."""
    export_tables(_source(spark, args), args.to, args.since, args.until).show(
        truncate=False
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give a report on the stored warehouse."""
    _write_or_show(WAREHOUSE_REPORTS[args.name](Warehouse(spark, args.warehouse)), args)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of source tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


def build_parser() -> argparse.ArgumentParser:
    """The commands, each named and described by its function."""
    parser = argparse.ArgumentParser(
        prog="broadsheet", description="An analytics warehouse for an online publisher."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[..., int | None],
        *options: str,
        names: Mapping[str, Callable] | None = None,
    ) -> None:
        command = commands.add_parser(
            run.__name__.replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            epilog=_format_help_listing(names) if names else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(run=run, edits=None)
        if names:
            command.add_argument(
                "name", choices=names, metavar="name", help="one of the names below"
            )
        for option in options:
            command.add_argument(option, **OPTIONS[option])

    add(
        backfill,
        "--source",
        "--edits",
        "--warehouse",
        "--start",
        "--end",
        "--stop-at",
        "--months-per-step",
        "--afresh",
    )
    add(snapshot, "--source", "--warehouse", "--as-of")
    add(
        increment,
        "--source",
        "--edits",
        "--warehouse",
        "--as-of",
        "--lookback-hours",
        "--deliveries",
    )
    add(sync_deletes, "--source", "--edits", "--warehouse", "--as-of")
    feed = (
        "--load-time",
        "--max-pages",
        "--max-failure-rate",
        "--all-stories",
        "--again",
    )
    add(ingest_feed, "--pages", "--source", "--edits", "--warehouse", *feed)
    add(cycle, "--pages", "--source", "--edits", "--warehouse", "--as-of", *feed)
    add(load_engagement, "--pages", "--warehouse", "--as-of")
    arrivals = ("--inbox", "--interval", "--files-per-batch", "--repeats-keep-time")
    add(stream, "--source", "--edits", "--warehouse", *arrivals, names=STREAMS)
    add(retry, "--warehouse", "--as-of")
    add(restate_mart, "--warehouse", "--as-of")
    add(compact, "--warehouse")
    add(verify, "--warehouse", "--strict-dates")
    add(publish, "--warehouse", "--to")
    add(export, "--source", "--to", "--since", "--until")
    add(report, "--warehouse", "--output", names=WAREHOUSE_REPORTS)
    add(query, "--data", "--output", names=discover_queries())
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("broadsheet").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"broadsheet {args.run.__name__}"
    )
    return args.run(spark, args) or 0


def _format_help_listing(names: Mapping[str, Callable]) -> str:
    """A line for each name, with the first line of its function's docstring."""
    summaries = {
        name: (function.__doc__ or "").partition("\n")[0]
        for name, function in names.items()
    }
    return "names:\n" + "\n".join(
        f"  {name:32}{summary}".rstrip() for name, summary in summaries.items()
    )


def _source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if not args.source.startswith("jdbc:"):
        files = FileSource(spark, args.source)
        return EditableSource(files, args.edits) if args.edits else files
    # Credentials come from Spark's settings, which hide them, and not from the command line.
    settings = {
        name: spark.conf.get(f"spark.broadsheet.jdbc.{name}", None)
        for name in ("user", "password")
    }
    return DatabaseSource(
        spark, args.source, {name: value for name, value in settings.items() if value}
    )


def _get_writable_source(
    spark: SparkSession, args: argparse.Namespace
) -> WritableSource:
    source = _source(spark, args)
    if not isinstance(source, WritableSource):
        raise SystemExit(
            "A Parquet source is only read. Name a folder for the updated tables with --edits."
        )
    return source


def _feed_options(args: argparse.Namespace) -> dict[str, Any]:
    return {
        "load_time": args.load_time,
        "since": None if args.all_stories else FROM_WATERMARK,
        "max_pages": args.max_pages or None,
        "max_failure_rate": args.max_failure_rate,
        "again": args.again,
    }


def _read_pages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(schemas.FEED_PAGES_SCHEMA).parquet(args.pages)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50)

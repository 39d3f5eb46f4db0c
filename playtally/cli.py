"""Load, refresh, export and query a warehouse of mobile-game events."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.jobs import catalog, dashboard, marts, raw, stages, staging
from playtally.jobs.warehouse import RAW_LOADER, STAGING_LOADER, Warehouse
from playtally.operators.cursor import LOOKBACK_MS
from playtally.plans import inputs
from playtally.plans.catalogue import QUERIES
from playtally.session import build_session
from playtally.sources import change_feed, files, jdbc, topic
from playtally.streaming import behaviour, ingest, lifecycle, metrics

STREAM_JOBS = {
    job.name: job
    for job in (
        ingest.TopicToLanding,
        ingest.TopicToStaging,
        ingest.FeedToRaw,
        ingest.IngestHealth,
        metrics.LiveKpis,
        metrics.CorrectedRevenue,
        metrics.LiveActivity,
        lifecycle.LiveChurn,
        lifecycle.LapseAlerts,
        behaviour.PlayVisits,
        behaviour.SessionPairing,
    )
}

Arguments = argparse.Namespace


def _open_warehouse(args: Arguments) -> Warehouse:
    return Warehouse(
        build_session(),
        args.warehouse,
        buckets=args.buckets,
        change_feed=args.change_feed,
    )


def _resolve_jdbc_source(args: Arguments) -> tuple[jdbc.Database, str]:
    url, table = args.jdbc
    return (
        jdbc.Database(
            url, json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
        ),
        table,
    )


def _read_source_stream(
    spark: SparkSession, args: Arguments, schema: StructType = schemas.MESSAGES
) -> DataFrame | None:
    if args.kafka:
        if schema != schemas.MESSAGES:
            raise SystemExit(
                "this job reads parsed events, not topic messages; give it --folder"
            )
        return topic.read_kafka_stream(spark, *args.kafka)
    if args.changes:
        if any(field not in schemas.STAGED_EVENTS for field in schema):
            raise SystemExit("this job does not read staged events; give it --folder")
        return change_feed.new_events(
            change_feed.read_changes(spark, args.changes, args.batch_files)
        )
    return (
        topic.read_parquet_stream(spark, args.folder, schema, args.batch_files)
        if args.folder
        else None
    )


def _write_or_show(df: DataFrame, output_path: str | None, num_rows: int) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(num_rows, truncate=40)


def _run(args: Arguments) -> None:
    """Process new messages through landing, raw and staging into the marts, or run the named stages."""
    warehouse = _open_warehouse(args)
    stages.run_stages(
        warehouse,
        args.stages,
        _read_source_stream(warehouse.spark, args),
        args.lookback_ms,
    )


def _load_raw(args: Arguments) -> None:
    """Load one increment into the raw table: from the landing table, other messages, a database or a parsed feed."""
    warehouse = _open_warehouse(args)
    if args.messages:
        messages = files.read_or_empty(warehouse.spark, args.messages, schemas.MESSAGES)
        raw.load_raw(warehouse, messages, args.loader, args.lookback_ms)
    elif args.jdbc:
        raw.load_raw_from_database(
            warehouse, *_resolve_jdbc_source(args), args.loader, args.lookback_ms
        )
    elif args.feed:
        feed = files.read_or_empty(warehouse.spark, args.feed, schemas.EVENT_FEED)
        raw.load_deliveries(warehouse, feed, args.loader, args.lookback_ms)
    else:
        raw.load_raw_from_landing(warehouse, args.loader, args.lookback_ms)


def _load_staging(args: Arguments) -> None:
    """Load one increment into the staging table: from the raw table, Parquet files, or a database."""
    warehouse, source = _open_warehouse(args), None
    if args.jdbc:
        source = partial(
            jdbc.read_increment, warehouse.spark, *_resolve_jdbc_source(args)
        )
    elif args.raw:
        source = files.read_or_empty(warehouse.spark, args.raw, schemas.RAW_EVENTS)
    staging.load_staging(warehouse, source, args.loader, args.lookback_ms)


def _stream(args: Arguments) -> None:
    """Run a streaming job until its source is drained, or continuously."""
    job = STREAM_JOBS[args.job](_open_warehouse(args))
    job.start(
        _read_source_stream(job.warehouse.spark, args, job.input_schema), args.every
    ).awaitTermination()


def _live(args: Arguments) -> None:
    """Show what a streaming job has published so far."""
    _write_or_show(
        STREAM_JOBS[args.job](_open_warehouse(args)).result(), args.output, args.rows
    )


def _backfill(args: Arguments) -> None:
    """Backfill historical events from a text dump, refresh the marts, and show which published KPIs changed."""
    warehouse = _open_warehouse(args)
    staging.backfill(
        warehouse,
        warehouse.spark.read.schema(schemas.BACKFILL_EVENTS).parquet(args.dump),
    )
    changes = marts.restate_kpis(warehouse)
    marts.refresh_marts(warehouse)
    _write_or_show(changes, args.output, args.rows)


def _import_snapshot(args: Arguments) -> None:
    """Initialize a warehouse from a snapshot's raw events, staged events and loader watermarks."""
    warehouse = _open_warehouse(args)
    readers = (inputs.raw_events, inputs.staged_events, inputs.load_state)
    stages.import_snapshot(
        warehouse, *(reader(warehouse.spark, args.snapshot) for reader in readers)
    )


def _export(args: Arguments) -> None:
    """Export a mart, or the 1,000 latest events, as CSV."""
    warehouse = _open_warehouse(args)
    if args.table in marts.MARTS:
        path = marts.export_mart(warehouse, args.table, args.folder)
    else:
        path = marts.export_latest_events(warehouse.staged_events(), args.folder)
    print(path or "nothing to export")


def _dashboard(args: Arguments) -> None:
    """Show the datasets for a dashboard page, or write them for a charting tool to read."""
    if args.date and args.page != "levels":
        raise SystemExit("only the levels page takes --date")
    build_page = (
        partial(dashboard.levels_page, day=args.date)
        if args.date
        else dashboard.PAGES[args.page]
    )
    for name, df in build_page(_open_warehouse(args)).items():
        print(name)
        _write_or_show(df, args.output and f"{args.output}/{name}", args.rows)


def _sql(args: Arguments) -> None:
    """Register the warehouse tables in the Spark catalog and optionally run a SQL statement."""
    warehouse = _open_warehouse(args)
    catalog.register_tables(warehouse)
    if args.statement:
        _write_or_show(warehouse.spark.sql(args.statement), args.output, args.rows)


def _query(args: Arguments) -> None:
    """Run a named query against a warehouse or snapshot without modifying it."""
    _write_or_show(
        QUERIES[args.name].run(build_session(), args.data), args.output, args.rows
    )


def _queries(_: Arguments) -> None:
    """List the named queries."""
    print(
        "".join(f"{name:30} {query.purpose}\n" for name, query in QUERIES.items()),
        end="",
    )


def _add_stream_source_args(command: argparse.ArgumentParser, required: bool) -> None:
    source_group = command.add_mutually_exclusive_group(required=required)
    source_group.add_argument(
        "--folder", help="read the Parquet files that arrive here"
    )
    source_group.add_argument(
        "--kafka", nargs=2, metavar=("BROKERS", "TOPIC"), help="read a Kafka topic"
    )
    source_group.add_argument(
        "--changes", help="read the new events of this staging change feed"
    )
    command.add_argument(
        "--batch-files", type=int, help="the most files per micro-batch"
    )


def _add_database_args(
    command: argparse.ArgumentParser, source_group, record_kind: str
) -> None:
    source_group.add_argument(
        "--jdbc",
        nargs=2,
        metavar=("URL", "TABLE"),
        help=f"a relational table of {record_kind}",
    )
    command.add_argument(
        "--jdbc-options",
        type=Path,
        help="a JSON file of JDBC options, such as user and password",
    )


def _add_cursor_args(
    command: argparse.ArgumentParser, loader: str | None = None
) -> None:
    command.add_argument(
        "--lookback-ms",
        type=int,
        default=LOOKBACK_MS,
        help="how far behind its mark a load reads",
    )
    if loader:
        command.add_argument(
            "--loader", default=loader, help="the key under which the mark is kept"
        )


def _add_output_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of showing some",
    )
    command.add_argument("--rows", type=int, default=20, help="how many rows to show")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[Arguments], None], needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        if needs_warehouse:
            command.add_argument("warehouse", help="the warehouse's folder")
            command.add_argument(
                "--buckets",
                type=int,
                default=1,
                help="the parts per day in which rows are stored",
            )
            command.add_argument(
                "--change-feed",
                help="a folder to which changes to staging are appended",
            )
        return command

    command = add_command("run", _run)
    command.add_argument(
        "--stages", nargs="+", choices=stages.STAGES, default=stages.STAGES
    )
    _add_stream_source_args(command, required=False)
    _add_cursor_args(command)

    command = add_command("load-raw", _load_raw)
    source_group = command.add_mutually_exclusive_group()
    source_group.add_argument("--messages", help="Parquet data of topic messages")
    source_group.add_argument(
        "--feed", help="Parquet data of parsed events in numbered deliveries"
    )
    _add_database_args(command, source_group, "topic messages")
    _add_cursor_args(command, RAW_LOADER)

    command = add_command("load-staging", _load_staging)
    source_group = command.add_mutually_exclusive_group()
    source_group.add_argument("--raw", help="Parquet data of raw events")
    _add_database_args(command, source_group, "raw events")
    _add_cursor_args(command, STAGING_LOADER)

    command = add_command("stream", _stream)
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument("--every", help='keep running at an interval like "5 seconds"')
    _add_stream_source_args(command, required=True)

    command = add_command("live", _live)
    command.add_argument("job", choices=STREAM_JOBS)
    _add_output_args(command)

    command = add_command("backfill", _backfill)
    command.add_argument("dump", help="Parquet data of numbered all-text lines")
    _add_output_args(command)

    add_command("adopt", _import_snapshot).add_argument("snapshot")

    command = add_command("export", _export)
    command.add_argument("table", choices=[*marts.MARTS, "latest_events"])
    command.add_argument("folder")

    command = add_command("dashboard", _dashboard)
    command.add_argument("page", choices=dashboard.PAGES)
    command.add_argument(
        "--date", type=date.fromisoformat, help="the day whose level funnel to show"
    )
    _add_output_args(command)

    command = add_command("sql", _sql)
    command.add_argument(
        "statement", nargs="?", help="such as: SELECT * FROM marts.daily_kpis"
    )
    _add_output_args(command)

    command = add_command("query", _query, needs_warehouse=False)
    command.add_argument("data", help="a warehouse, or a folder of <table>.parquet")
    command.add_argument("name", choices=QUERIES, metavar="name")
    _add_output_args(command)

    add_command("queries", _queries, needs_warehouse=False)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The cluster and its settings come from ``spark-submit``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("playtally").setLevel(logging.INFO)
    args.action(args)

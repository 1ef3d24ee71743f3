"""Run the warehouse jobs and the analytics from a shell or a scheduler."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import queries as analytics
from playmart.analytics import standard
from playmart.learning import queries as learning
from playmart.operators.frames import create_literal_df
from playmart.plans import delivery, erasure, etl
from playmart.plans import queries as plans
from playmart.quality import queries as quality
from playmart.session import build_session
from playmart.sources import feeds, files
from playmart.streaming import attribution, counts, loading, sessions
from playmart.warehouse import compaction
from playmart.warehouse.database import Warehouse
from playmart.warehouse.rules import MAX_TEXT_BYTES
from playmart.warehouse.tables import ALL_TABLES, SONGPLAYS, SONGS_STAGE

_EVENT_STREAMS = {
    "songplays": lambda warehouse, events, interval: loading.stream_songplays(
        warehouse, events, warehouse.read(SONGS_STAGE), interval
    ),
    "current-users": loading.follow_current_users,
    "hourly-plays": counts.follow_hourly_plays,
    "trending-songs": counts.follow_trending_songs,
    "sessions": sessions.follow_listening_sessions,
    "upgrade-adverts": attribution.follow_upgrade_adverts,
}


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries that run on a data directory, keyed by name."""
    return {
        name: func
        for module in (plans, analytics, quality, learning)
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and func.__annotations__["return"] == "DataFrame"
    }


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.database, args.location)


def _count_existing_rows(warehouse: Warehouse) -> DataFrame:
    """Return ``rows_found`` for each of the seven tables that exists, counted eagerly before a job modifies them."""
    existing_tables = list(filter(warehouse.exists, ALL_TABLES))
    row_counts = (
        warehouse.counts(existing_tables).select("table_name", "row_count").collect()
        if existing_tables
        else []
    )
    return create_literal_df(
        warehouse.spark, row_counts, "table_name string, rows_found bigint"
    )


def _load_json_paths(spark: SparkSession, args: argparse.Namespace) -> list[str] | None:
    return files.read_json_paths(spark, args.json_paths) if args.json_paths else None


def _reset(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = _get_warehouse(spark, args)
    counts_before = _count_existing_rows(warehouse)
    etl.start_over(warehouse)
    return counts_before.join(warehouse.counts(), "table_name", "right")


def _etl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    json_paths = _load_json_paths(spark, args)
    warehouse = _get_warehouse(spark, args)
    source = etl.FeedFiles(
        args.logs, json_paths, args.songs, args.strict, args.max_bytes or None
    )
    jobs_by_mode = {
        "rebuild": [etl.rebuild],
        "append": [etl.load_and_build],
        "update": [delivery.take_delivery],
        "resumable": [etl.begin_resumable, etl.resume],
        "resume": [etl.resume],
    }
    counts_before = _count_existing_rows(warehouse)
    for job in jobs_by_mode[args.mode]:
        job(warehouse, source)
    run_no = etl.log_run(warehouse)
    return counts_before.join(
        warehouse.read(etl.RUN_LOG).filter(f"run_no = {run_no}"), "table_name", "right"
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    erased_counts = erasure.erase_users(
        _get_warehouse(spark, args), spark.read.parquet(args.users)
    )
    return create_literal_df(
        spark, erased_counts.items(), "table_name string, rows_erased bigint"
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = _get_warehouse(spark, args)
    tables_by_name = {table.name: table for table in warehouse.tables()}
    if args.table not in tables_by_name:
        raise ValueError(f"There is no table {args.table} in {warehouse.location}")
    return compaction.compact(warehouse, tables_by_name[args.table], args.file_bytes)


def _leftovers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return create_literal_df(
        spark, zip(_get_warehouse(spark, args).leftovers()), "folder string"
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return standard.build_report(_get_warehouse(spark, args).read(SONGPLAYS)).orderBy(
        "question", "rank", "item"
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _get_warehouse(spark, args).sql(args.text)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _get_warehouse(spark, args)
    if args.job == "logs":
        feed = feeds.event_feed(_load_json_paths(spark, args))
        query = loading.stage_event_logs(
            warehouse, files.stream_lines(spark, args.folder), feed, args.every
        )
    else:
        query = _EVENT_STREAMS[args.job](
            warehouse, files.stream_events(spark, args.folder), args.every
        )
    query.awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return get_query_registry()[args.name](spark, args.data_dir)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    common_opts = argparse.ArgumentParser(add_help=False)
    common_opts.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, KEY=VALUE",
    )
    common_opts.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    common_opts.add_argument(
        "--show",
        type=int,
        default=50,
        help="rows to print without --output (default 50)",
    )
    warehouse_opts = argparse.ArgumentParser(add_help=False, parents=[common_opts])
    warehouse_opts.add_argument(
        "--database", default="playmart", help="the warehouse's name"
    )
    warehouse_opts.add_argument(
        "--location",
        help="its folder; by default DATABASE.db in spark.sql.warehouse.dir",
    )
    ingest_opts = argparse.ArgumentParser(add_help=False, parents=[warehouse_opts])
    ingest_opts.add_argument(
        "--json-paths",
        help='a file {"jsonpaths": [...]} with one path per event column',
    )

    parser = argparse.ArgumentParser(prog="playmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, parent: argparse.ArgumentParser, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[parent], help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "reset", _reset, warehouse_opts, "drop the seven tables and create them empty"
    )
    etl_parser = add_command(
        "etl", _etl, ingest_opts, "load both JSON feeds and build the star schema"
    )
    etl_parser.add_argument(
        "mode", choices=["rebuild", "append", "update", "resumable", "resume"]
    )
    etl_parser.add_argument("--logs", required=True, help="the folder of log files")
    etl_parser.add_argument("--songs", required=True, help="the folder of song files")
    etl_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad record instead of quarantining it",
    )
    etl_parser.add_argument(
        "--max-bytes",
        type=int,
        default=MAX_TEXT_BYTES,
        help="the longest text; 0 for any",
    )
    add_command("report", _report, warehouse_opts, "answer the six standard questions")
    add_command(
        "sql", _sql, warehouse_opts, "run SQL on the warehouse's tables"
    ).add_argument("text")
    erase_parser = add_command(
        "erase", _erase, warehouse_opts, "remove users from all tables"
    )
    erase_parser.add_argument("users", help="Parquet with a column user_id")
    compact_parser = add_command(
        "compact",
        _compact,
        warehouse_opts,
        "merge the small files of a table with day folders",
    )
    compact_parser.add_argument("table")
    compact_parser.add_argument(
        "--file-bytes",
        type=int,
        default=compaction.TARGET_FILE_BYTES,
        help="the size to aim for",
    )
    add_command(
        "leftovers",
        _leftovers,
        warehouse_opts,
        "list the data folders that no table uses any more",
    )
    stream_parser = add_command(
        "stream",
        _stream,
        ingest_opts,
        "keep a table current from the files arriving in a folder",
    )
    stream_parser.add_argument("job", choices=["logs", *_EVENT_STREAMS])
    stream_parser.add_argument(
        "folder",
        help="JSON log files for the job 'logs', otherwise staged events as Parquet",
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    query_parser = add_command(
        "query", _query, common_opts, "run a named query on a folder of Parquet input"
    )
    query_parser.add_argument(
        "name",
        choices=sorted(get_query_registry()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and print its result or write it to Parquet."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.run(build_session(dict(args.conf)), args)
    except (AnalysisException, ValueError) as exc:
        raise SystemExit(f"playmart: {exc}") from exc
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output, compression="zstd")
    else:
        result.show(args.show, truncate=False)

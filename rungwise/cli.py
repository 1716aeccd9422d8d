"""Command-line interface: ``python -m rungwise COMMAND`` or ``spark-submit rungwise/__main__.py COMMAND``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from rungwise.catalog import QUERIES
from rungwise.jobs.incremental import BalanceFrameTable
from rungwise.jobs.publishing import Dashboard, publish_dashboard
from rungwise.jobs.upkeep import run_maintenance
from rungwise.jobs.warehouse import LAYERS, Warehouse, daily_refresh
from rungwise.plans.catalog import query_warehouse
from rungwise.plans.opponents import lookup
from rungwise.plans.opponents.page import WINDOW_DAYS
from rungwise.session import build_session
from rungwise.sources import feeds
from rungwise.sources.archive import read_table
from rungwise.sources.bronze import FILES_PER_BATCH

# Query parameters exposed as command-line options.
_QUERY_OPTIONS = {
    "terms": {"nargs": "+", "help": "what to search for"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the end of the rating span or of the lookback",
    },
    "days": {"type": int, "help": "the length of the rating span"},
    "target": {"help": "where a job, stream or validation keeps what it stores"},
    "bytes_per_batch": {"type": int, "help": "the size of a stream's batches"},
    "compact": {
        "action": "store_const",
        "const": True,
        "help": "compact a stream's tables when it has caught up",
    },
}


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = daily_refresh(
        spark, options.landing, options.warehouse, options.files_per_batch
    )
    for layer in LAYERS:
        print(layer)
        warehouse.row_counts(layer).orderBy("table_name").show(truncate=False)


def _run_maintenance(spark: SparkSession, options: argparse.Namespace) -> None:
    stale_dirs = run_maintenance(spark, options.warehouse, options.dashboard)
    print(
        f"{len(stale_dirs)} superseded folders of earlier runs may be removed:",
        *stale_dirs,
        sep="\n",
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    gold_tables = Warehouse(spark, options.warehouse).tables("gold")
    publish_dashboard(
        spark, gold_tables, options.out, options.generated_at or datetime.now(UTC)
    )
    Dashboard(spark, options.out).inventory().show(truncate=False)


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    reports_df = warehouse.bronze.table(feeds.BALANCE_REPORTS)
    calendar_df = warehouse.silver("dim_season").read()
    seasons = BalanceFrameTable(spark, options.table).refresh(
        reports_df, calendar_df, options.seasons
    )
    print("Refreshed seasons:", *seasons)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _get_query_options(options: argparse.Namespace) -> dict:
    return {
        name: value
        for name in _QUERY_OPTIONS
        if (value := getattr(options, name)) is not None
    }


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.warehouse:
        result_df = query_warehouse(
            spark, options.warehouse, options.name, **_get_query_options(options)
        )
    else:
        result_df = QUERIES[options.name](
            spark, options.archive, **_get_query_options(options)
        )
    _write_or_show(result_df, options.out)


def _run_page(spark: SparkSession, options: argparse.Namespace) -> None:
    request = lookup.PageRequest(
        options.as_of or datetime.now(UTC),
        options.days,
        options.ids or (),
        options.term,
    )
    page = lookup.lookup_opponent_page(
        request, *(read_table(spark, options.archive, table) for table in lookup.TABLES)
    )
    for name, df in {
        "table": page.report(),
        "cards": page.cards(),
        "chart": page.chart(),
    }.items():
        _write_or_show(df, options.out and f"{options.out}/{name}")


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    Warehouse(spark, options.warehouse).expose_to_sql()
    _write_or_show(spark.sql(options.statement), options.out)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rungwise", description="Ladder and pro-match analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe every query")

    refresh = commands.add_parser(
        "refresh", help="load new landed files and rebuild silver and gold"
    )
    refresh.add_argument("--landing", required=True, help="the folder that holds raw/")
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="how many files one commit loads",
    )
    refresh.set_defaults(run=_run_refresh)

    maintenance = commands.add_parser(
        "upkeep", help="merge small files and expire superseded versions and releases"
    )
    maintenance.add_argument("--warehouse", required=True)
    maintenance.add_argument("--dashboard", help="the folder that publish writes to")
    maintenance.set_defaults(run=_run_maintenance)

    publish = commands.add_parser(
        "publish", help="export the dashboard's datasets from the gold layer"
    )
    publish.add_argument("--warehouse", required=True)
    publish.add_argument("--out", required=True)
    publish.add_argument(
        "--generated-at", type=datetime.fromisoformat, help="default: now"
    )
    publish.set_defaults(run=_publish)

    backfill = commands.add_parser(
        "backfill", help="refresh some seasons of a stored frame table"
    )
    backfill.add_argument("--warehouse", required=True)
    backfill.add_argument("--table", required=True)
    backfill.add_argument(
        "--seasons", type=int, nargs="+", help="default: the current season"
    )
    backfill.set_defaults(run=_run_backfill)

    query = commands.add_parser(
        "query", help="run one query over an archive or a warehouse"
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    source_group = query.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--archive", help="the folder of Parquet tables")
    source_group.add_argument(
        "--warehouse", help="answer from its stored silver and gold tables"
    )
    for name, settings in _QUERY_OPTIONS.items():
        query.add_argument(f"--{name.replace('_', '-')}", **settings)
    query.set_defaults(run=_run_query)

    page = commands.add_parser(
        "page", help="the opponent table, race cards and chart of some players"
    )
    page.add_argument("--archive", required=True)
    player_group = page.add_mutually_exclusive_group(required=True)
    player_group.add_argument("--ids", type=int, nargs="+", help="character ids")
    player_group.add_argument("--term", help="a piece of a name or account tag")
    page.add_argument("--as-of", type=datetime.fromisoformat, help="default: now")
    page.add_argument("--days", type=int, choices=WINDOW_DAYS, default=WINDOW_DAYS[0])
    page.set_defaults(run=_run_page)

    sql = commands.add_parser(
        "sql", help="run Spark SQL over the warehouse's tables, named LAYER_TABLE"
    )
    sql.add_argument("statement")
    sql.add_argument("--warehouse", required=True)
    sql.set_defaults(run=_run_sql)

    for command in (query, page, sql):
        command.add_argument(
            "--out",
            help="a new folder for the whole result; default: show the first rows",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "query":
        try:
            signature(QUERIES[options.name]).bind_partial(**_get_query_options(options))
        except TypeError as exc:
            parser.error(f"{options.name} {exc}")
    if options.command == "list":
        print(
            "\n".join(
                f"{name:30}{query.__doc__.splitlines()[0]}"
                for name, query in QUERIES.items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rungwise").setLevel(logging.INFO)
    options.run(spark or build_session(), options)

"""Command-line interface: ``python -m tierflow <job> --root <lake> ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tierflow.feed import Feed
from tierflow.feeds import SALES, find_feed
from tierflow.functions.times import days_between
from tierflow.lake import Lake
from tierflow.marts.integrity import audit_tables
from tierflow.marts.tables import GOLD_TABLES
from tierflow.monitoring import quality, registry
from tierflow.plans import ingest, recovery
from tierflow.plans.catalog import publish_catalog
from tierflow.plans.checks import OnViolation
from tierflow.plans.gold import load_gold
from tierflow.plans.silver import load_silver
from tierflow.queries import bronze, gold, monitoring, serving, silver, streams
from tierflow.queries.dataset import SCHEMAS
from tierflow.session import build_session
from tierflow.sources.seed import seed_bronze
from tierflow.streaming.batches import read_parquet_stream
from tierflow.streaming.logs import (
    FailureBursts,
    HourlySuccess,
    RunOutcomes,
    SourceSilences,
)
from tierflow.streaming.orders import CustomerHistory, DailyRevenue, LatestOrders
from tierflow.streaming.silver import promote_files

_MAX_DISPLAY_ROWS = 50

QUERIES = {
    name: query
    for module in (bronze, silver, gold, serving, monitoring, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each live table to its streaming job and the dataset table that defines its input schema.
_LIVE_TABLES = {
    "latest-orders": (LatestOrders, "bronze_sales"),
    "daily-revenue": (DailyRevenue, "bronze_sales"),
    "customer-history": (CustomerHistory, "bronze_sales"),
    "job-success": (HourlySuccess, "run_log"),
    "run-outcomes": (RunOutcomes, "run_log"),
    "source-silences": (SourceSilences, "storage_log"),
    "failure-bursts": (FailureBursts, "app_traces"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, validating its arguments before starting Spark or writing any data."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    if "parameters" in options:
        try:
            options["parameters"] = _parse_query_params(
                QUERIES[options["name"]], options["parameters"]
            )
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tierflow").setLevel(logging.INFO)
    command = options.pop("command")
    handler = options.pop("handler")
    spark = spark or build_session(f"tierflow {command}")
    result = handler(
        Lake(spark, options.pop("root")) if "root" in options else spark, **options
    )
    for item in result if isinstance(result, list) else [result]:
        if isinstance(item, DataFrame):
            item.show(_MAX_DISPLAY_ROWS, truncate=60)
        elif item is not None:
            print(item)


def _build_parser() -> argparse.ArgumentParser:
    date_options = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    arguments = {
        "--root": {"required": True, "help": "the lake's folder or URI"},
        "--source": {
            "required": True,
            "type": find_feed,
            "help": "a registered source",
        },
        "--date": {
            **date_options,
            "required": True,
            "dest": "day",
            "help": "the day to process",
        },
        "--since": {**date_options, "help": "also process the days from this one on"},
        "--dates": {
            **date_options,
            "nargs": "+",
            "dest": "days",
            "help": "only these days",
        },
        "--responses": {"required": True, "help": "a Parquet table of API responses"},
        "--uploads": {"required": True, "help": "a Parquet table of uploaded files"},
        "--orders": {"type": int, "default": 200, "help": "orders per day"},
        "--window-days": {
            "type": int,
            "default": SALES.restatement_days,
            "help": "days replaced",
        },
        "--on-violation": {
            "choices": list(map(str, OnViolation)),
            "default": OnViolation.KEEP,
            "help": "what becomes of a row that breaks a constraint",
        },
        "--affected-only": {
            "action": "store_true",
            "help": "recompute only changed revenue days",
        },
        "--every": {"help": "keep running at this interval, such as '5 minutes'"},
        "--database": {"default": "gold", "help": "the catalog database"},
        "--sql": {"help": "a statement to run on the published names"},
        "name": {
            "choices": sorted(QUERIES),
            "metavar": "NAME",
            "help": "one of %(choices)s",
        },
        "--data": {"required": True, "help": "the folder of an exported dataset"},
        "--set": {
            "nargs": "+",
            "default": [],
            "dest": "parameters",
            "metavar": "NAME=VALUE",
            "help": "parameters of the query, such as now=2024-03-21T12:00",
        },
        "live_table": {"choices": list(_LIVE_TABLES)},
        "--inbox": {
            "required": True,
            "help": "the folder in which Parquet files arrive",
        },
        "--output": {
            "help": "write the result to this new Parquet folder instead of showing it"
        },
    }
    parser = argparse.ArgumentParser("tierflow")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *flags: str) -> None:
        summary = handler.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        for flag in flags:
            subparser.add_argument(flag, **arguments[flag])

    add_command("seed", _seed, "--root", "--date", "--since", "--orders")
    add_command(
        "ingest-api", _ingest_api, "--root", "--source", "--responses", "--dates"
    )
    add_command("ingest-pulls", _ingest_pulls, "--root", "--source", "--responses")
    add_command("land", _land, "--root", "--uploads")
    add_command("silver", _silver, "--root", "--source", "--date", "--since")
    add_command("stream-silver", _stream_silver, "--root", "--source", "--every")
    gold_options = ("--window-days", "--on-violation", "--affected-only")
    add_command("gold", _gold, "--root", "--date", "--since", *gold_options)
    add_command("backfill", _backfill, "--root", "--date", "--since", "--on-violation")
    add_command("follow", _follow, "live_table", "--root", "--inbox", "--every")
    repair_options = ("--root", "--dates", "--on-violation")
    add_command("reconcile", _reconcile, *repair_options)
    add_command("recover-facts", recovery.recover_facts, *repair_options)
    add_command(
        "recover-bronze", _recover_bronze, "--source", "--responses", *repair_options
    )
    add_command("publish", _publish, "--root", "--database", "--sql")
    add_command("status", _status, "--root")
    add_command("audit-bronze", _audit_bronze, "--root")
    add_command("count-tiers", _count_tiers, "--root")
    add_command("query", _query, "name", "--data", "--set", "--output")
    return parser


def _parse_query_params(
    query: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into kwargs, inferring types from the parameter defaults."""
    parameters = inspect.signature(query).parameters.values()
    types = {
        param.name: type(param.default)
        for param in parameters
        if param.default is not param.empty
    }
    parsers = {date: date.fromisoformat, datetime: _instant}
    kwargs = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in types:
            raise ValueError(
                f"{query.__name__} takes the parameters {list(types)}, not {name!r}"
            )
        kwargs[name] = parsers.get(types[name], types[name])(text)
    return kwargs


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _seed(lake: Lake, day: date, since: date | None, orders: int) -> None:
    """Fill bronze with sample records."""
    for load_date in days_between(since or day, day):
        seed_bronze(
            lake,
            load_date,
            orders,
            products=orders * 3 // 4 + 1,
            customers=orders // 2 + 1,
        )


def _ingest_api(
    lake: Lake, source: Feed, responses: str, days: list[date] | None
) -> list:
    """Land a source's API responses as NDJSON."""
    return ingest.ingest_api(lake, source, lake.spark.read.parquet(responses), days)


def _ingest_pulls(lake: Lake, source: Feed, responses: str) -> list:
    """Land a source's API pulls, skipping any with incomplete pagination."""
    result = ingest.ingest_pulls(lake, [source], lake.spark.read.parquet(responses))
    return [*result.days, result.refused]


def _land(lake: Lake, uploads: str) -> None:
    """Copy uploaded files into bronze."""
    ingest.land_files(lake, lake.spark.read.parquet(uploads))


def _silver(lake: Lake, source: Feed, day: date, since: date | None) -> list:
    """Load a source's bronze partitions into silver."""
    return load_silver(lake, source, days_between(since or day, day))


def _stream_silver(lake: Lake, source: Feed, every: str | None) -> None:
    """Promote a source's new bronze files to silver."""
    promote_files(lake, source, every).awaitTermination()


def _gold(lake: Lake, day: date, since: date | None, **options) -> dict:
    """Load silver into the dimension, fact and metric tables."""
    return load_gold(lake, days_between(since or day, day), **options)


def _backfill(lake: Lake, day: date, since: date | None, **options) -> dict:
    """Backfill silver and gold for a date range."""
    return recovery.backfill(lake, since or day, day, **options)


def _follow(lake: Lake, live_table: str, inbox: str, every: str | None) -> None:
    """Update a live table by streaming files from an input directory."""
    job_class, schema_name = _LIVE_TABLES[live_table]
    job_class(lake).start(
        read_parquet_stream(lake.spark, inbox, SCHEMAS[schema_name]), every
    ).awaitTermination()


def _reconcile(lake: Lake, **options) -> DataFrame:
    """Show the load dates for which the fact tables do not match silver."""
    return (
        recovery.reconcile_days(lake, **options)
        .filter("status != 'OK'")
        .orderBy(desc("_date"))
    )


def _recover_bronze(lake: Lake, source: Feed, responses: str, **options) -> list:
    """Rebuild date partitions from API responses, from bronze through to gold."""
    return recovery.recover_bronze(
        lake, source, lake.spark.read.parquet(responses), **options
    )


def _publish(lake: Lake, database: str, sql: str | None) -> DataFrame | dict:
    """Register the gold tables and views in the Spark catalog."""
    relations = publish_catalog(lake, database)
    return lake.spark.sql(sql) if sql else relations


def _status(lake: Lake) -> list[DataFrame]:
    """Show gold freshness, recent rule failures and constraint violations."""
    now = datetime.now(UTC)
    return [
        registry.check_table_freshness(lake.registry.read(), now),
        quality.get_latest_violations(lake.rule_results.read(), now),
        audit_tables({table: lake.gold(table).read() for table in GOLD_TABLES}),
    ]


def _audit_bronze(lake: Lake) -> DataFrame:
    """Show the bronze files that are missing, modified or not in the upload log."""
    return ingest.audit_files(lake).filter("status != 'OK'")


def _count_tiers(lake: Lake) -> DataFrame:
    """Show each tier's row count and the number of lost rows, by source and date."""
    return recovery.count_rows_per_tier(lake).orderBy(
        desc("lost_rows"), desc("_date"), "source"
    )


def _query(
    spark: SparkSession, name: str, data: str, parameters: dict, output: str | None
) -> DataFrame | None:
    """Run a job or report over an exported dataset."""
    result_df = QUERIES[name](spark, data, **parameters)
    return result_df.write.parquet(output) if output else result_df

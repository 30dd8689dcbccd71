"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import time
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from trendweave.feeds import FEEDS, Feed
from trendweave.functions.dates import get_utc_day, date_range
from trendweave.operators.relevance import KeywordRules
from trendweave.operators.sentiment import SentimentScorer
from trendweave.plans import (
    copies,
    extract,
    load,
    maintenance,
    monitoring,
    reporting,
    rescoring,
)
from trendweave.plans.daily_run import run_daily
from trendweave.plans.repair import repair as repair_snapshots
from trendweave.plans.retry import retry_rejected
from trendweave.quality.comparison import COMPARISON_TYPES, compare_tables
from trendweave.quality.gate import QualityGateError, enforce_gate
from trendweave.quality.suites import load_suites
from trendweave.queries import catalog
from trendweave.runtime import build_session
from trendweave.sources.arrivals import FILES_PER_BATCH
from trendweave.sources.csv_files import write_csv
from trendweave.sources.database import Database
from trendweave.sources.dataset import Dataset
from trendweave.sources.rules import load_stored_rules
from trendweave.sources.summaries import load_date_summary
from trendweave.sources.user_functions import load_functions
from trendweave.sources.warehouse import SUPERSEDED_RETENTION, Warehouse
from trendweave.streaming import quality_log, responses
from trendweave.streaming.runner import await_queries
from trendweave.tables import QUALITY_LOG, WAREHOUSE_TABLES

logger = logging.getLogger(__name__)

_TABLES = {table.name: table for table in WAREHOUSE_TABLES}

_AGGREGATE_STREAMS = {
    "daily-metrics": responses.start_daily_metrics,
    "community-sentiment": responses.start_community_sentiment,
}
_RESPONSE_STREAMS = _AGGREGATE_STREAMS | {"coin-alerts": responses.start_coin_alerts}


def set_up(
    spark: SparkSession, warehouse: str, history: str | None, buckets: int
) -> None:
    """Create the warehouse tables, and import exported history into them."""
    load.set_up(
        Warehouse(spark, warehouse, buckets),
        Dataset(spark, history) if history else None,
    )


def import_database(
    spark: SparkSession, warehouse: str, url: str, properties: dict, now: datetime
) -> None:
    """Import the five warehouse tables from a relational database."""
    load.import_database(
        Database(spark, url, properties), Warehouse(spark, warehouse), now
    )


def daily(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    now: datetime,
    suites: Path | None,
    strict: list[Feed],
    carry_on: bool,
    files_per_batch: int,
) -> None:
    """Load newly landed responses, run the quality checks and write the daily report."""
    source = Dataset(spark, landing)
    target = Warehouse(spark, warehouse)
    checks = load_suites(suites)
    run_daily(
        source,
        target,
        now,
        suites=checks,
        strict=strict,
        carry_on=carry_on,
        files_per_batch=files_per_batch,
    )


def stage(
    spark: SparkSession, landing: str, staging: str, strict: list[Feed]
) -> DataFrame:
    """Extract the landed responses to CSV and summarise them, without loading anything."""
    extract.stage_extracts(Dataset(spark, landing), staging, strict)
    return extract.summarize_staged(spark, staging)


def load_staged(
    spark: SparkSession, staging: str, warehouse: str, now: datetime
) -> None:
    """Merge staged extracts into the warehouse."""
    target = Warehouse(spark, warehouse)
    load.refresh_daily(target, now, load.load_staged(staging, target))


def backfill(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    first_day: date,
    last_day: date,
    now: datetime,
) -> DataFrame:
    """Backfill each feed's missing days in a date range."""
    target = Warehouse(spark, warehouse)
    missing_days_df = load.backfill(
        Dataset(spark, landing), target, first_day, last_day
    )
    load.refresh_daily(target, now, date_range(first_day, last_day))
    return missing_days_df


def refresh(spark: SparkSession, warehouse: str, now: datetime) -> None:
    """Recompute the entire daily table from the snapshots and update their load date summaries."""
    target = Warehouse(spark, warehouse)
    load.refresh_daily(target, now)
    for feed in FEEDS:
        load_date_summary(target, feed.table).updated()


def rescore(
    spark: SparkSession,
    warehouse: str,
    keywords: dict | None,
    lexicon: str | None,
    now: datetime,
) -> DataFrame:
    """Flag and score the whole history, and all later loads, by other keywords or another lexicon."""
    target = Warehouse(spark, warehouse)
    scorer, rules = load_stored_rules(target) or (None, KeywordRules())
    if lexicon is None and scorer is None:
        raise SystemExit(f"{warehouse} has no lexicon yet; pass --lexicon")
    scorer = (
        scorer if lexicon is None else SentimentScorer.of(spark.read.parquet(lexicon))
    )
    return rescoring.rescore(
        target, rules if keywords is None else KeywordRules(**keywords), scorer, now
    )


def compact(spark: SparkSession, warehouse: str) -> None:
    """Compact the changes appended by stopped streams into their base tables."""
    maintenance.compact(Warehouse(spark, warehouse))


def maintain(spark: SparkSession, warehouse: str, keep_hours: float) -> None:
    """Run compaction and list in _expired the superseded versions and abandoned writes that can be deleted."""
    maintenance.run_maintenance(
        Warehouse(spark, warehouse), timedelta(hours=keep_hours)
    )


def repair(
    spark: SparkSession, warehouse: str, now: datetime, suites: Path | None
) -> DataFrame:
    """Quarantine rows that violate a quality rule, refresh the daily table and rerun the checks."""
    return repair_snapshots(
        Warehouse(spark, warehouse), now, load_suites(suites)
    ).after.verdicts()


def retry(
    spark: SparkSession, warehouse: str, aliases: dict, now: datetime
) -> DataFrame:
    """Reprocess quarantined responses with aliases for renamed JSON keys and load those that are now valid."""
    return retry_rejected(Warehouse(spark, warehouse), aliases, now)


def publish_names(spark: SparkSession, database: str, warehouse: str) -> None:
    """Register the five tables for SQL access as <database>.<table> and keep them current after each load."""
    Warehouse(spark, warehouse).publish(database)


def define(spark: SparkSession, functions: Path, warehouse: str) -> None:
    """Store user-defined SQL functions in the warehouse for use in ad-hoc SQL, rules and checks."""
    Warehouse(spark, warehouse).define(load_functions(functions))


def check(
    spark: SparkSession, warehouse: str, now: datetime, suites: Path | None
) -> DataFrame:
    """Run the quality suites, log their results, and fail if any check fails."""
    return enforce_gate(
        Warehouse(spark, warehouse), load_suites(suites), now
    ).verdicts()


def compare(
    spark: SparkSession,
    table: str,
    warehouse: str,
    target: str | None,
    by: str,
    keys: list[str],
    tolerance: float,
) -> DataFrame:
    """Reconcile a table with a target, by default its copy <table>_previous. Mismatches only produce warnings."""
    tables = Warehouse(spark, warehouse)
    dfs = (tables.table(table), tables.table(target or f"{table}_previous"))
    table_def = tables.definition(table)
    return compare_tables(
        *dfs, by, [keys], tolerance, source_key=table_def.key if table_def else ()
    )


def copy(spark: SparkSession, original: str, warehouse: str) -> None:
    """Incrementally refresh a table's copy, <table>_previous, by writing only the days that differ."""
    copies.refresh_copy(Warehouse(spark, warehouse), _TABLES[original])


def changes(spark: SparkSession, original: str, warehouse: str) -> DataFrame:
    """List the keys inserted, deleted or updated since a table was copied, with the changed columns."""
    return copies.changes_since_copy(Warehouse(spark, warehouse), _TABLES[original])


def analyse(spark: SparkSession, warehouse: str, now: datetime, nights: int) -> None:
    """Write the nightly correlation and sentiment reports, or warn if there is insufficient data."""
    end_date = get_utc_day(now)
    reporting.run_nightly_analysis(
        Warehouse(spark, warehouse), end_date - timedelta(days=nights - 1), end_date
    )


def monitor(spark: SparkSession, warehouse: str, now: datetime) -> DataFrame:
    """Warn about stale tables and excessive quality check failures."""
    target = Warehouse(spark, warehouse)
    monitoring.watch_quality(target.read(QUALITY_LOG), now, target.reports_folder)
    return monitoring.watch_freshness(target, now)


def stream_load(
    spark: SparkSession, landing: str, warehouse: str, every: str | None, no_daily: bool
) -> None:
    """Merge responses into the snapshots as they land, and keep the daily table in sync."""
    source = Dataset(spark, landing)
    target = Warehouse(spark, warehouse)
    clock = None if no_daily else lambda: datetime.now(UTC)
    await_queries(
        *responses.start_snapshot_load(source, target, every, daily_clock=clock)
    )


def stream(
    spark: SparkSession, job: str, landing: str, warehouse: str, every: str | None
) -> None:
    """Update a streaming table from responses as they land."""
    await_queries(
        _RESPONSE_STREAMS[job](
            Dataset(spark, landing), Warehouse(spark, warehouse), every
        )
    )


def recount(spark: SparkSession, totals: str, landing: str, warehouse: str) -> None:
    """Rebuild a stopped stream's aggregate table from all responses, using the current keywords and lexicon."""
    await_queries(
        _AGGREGATE_STREAMS[totals](
            Dataset(spark, landing), Warehouse(spark, warehouse), afresh=True
        )
    )


def watch_log(
    spark: SparkSession, view: str, warehouse: str, every: str | None, now: datetime
) -> None:
    """Update windowed failure metrics from the quality log, or report tables that are no longer checked."""
    target = Warehouse(spark, warehouse)
    log_df = target.stream(QUALITY_LOG)
    if view == "quality":
        return await_queries(quality_log.start_quality_monitor(log_df, target, every))
    quality_log.report_check_gaps(log_df, target, now)
    # Poll on a timer, because an idle log does not trigger a micro-batch.
    while every:
        time.sleep(pd.Timedelta(every).total_seconds())
        quality_log.report_check_gaps(log_df, target, datetime.now(UTC))


def sql(
    spark: SparkSession, statement: str, warehouse: str, parameters: dict
) -> DataFrame:
    """Run Spark SQL against the warehouse tables."""
    return Warehouse(spark, warehouse).sql(statement, parameters)


def query(spark: SparkSession, name: str, data: str, now: datetime) -> DataFrame:
    """Run a predefined query on a data folder or a warehouse."""
    query_fn = catalog()[name]
    return (
        query_fn(spark, data, now=now)
        if "now" in inspect.signature(query_fn).parameters
        else query_fn(spark, data)
    )


def publish(
    spark: SparkSession, table: str, warehouse: str, url: str, properties: dict
) -> None:
    """Export a warehouse table to a relational database, overwriting the existing rows."""
    Database(spark, url, properties).publish(
        Warehouse(spark, warehouse).table(table), table
    )


_COMMANDS = (
    set_up,
    import_database,
    daily,
    stage,
    load_staged,
    backfill,
    refresh,
    rescore,
    compact,
    maintain,
    repair,
    retry,
    publish_names,
    define,
    check,
    compare,
    copy,
    changes,
    analyse,
    monitor,
    stream_load,
    stream,
    recount,
    watch_log,
    sql,
    query,
    publish,
)


def _instant(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _feed(name: str) -> Feed:
    feeds_by_name = {feed.name: feed for feed in FEEDS}
    if name not in feeds_by_name:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(feeds_by_name)}")
    return feeds_by_name[name]


# The argparse options for each command parameter. Names without dashes are positional.
_ARGUMENTS = {
    "--warehouse": {"required": True, "help": "the warehouse's folder"},
    "--landing": {"required": True, "help": "the folder with the three payload tables"},
    "--staging": {"required": True, "help": "this run's own folder of staged extracts"},
    "--data": {"required": True, "help": "a data folder or a warehouse"},
    "--history": {"help": "a folder of exported tables to import"},
    "--now": {
        "type": _instant,
        "default": "now",
        "help": "the run's time in ISO-8601; UTC unless it says otherwise",
    },
    "--nights": {
        "type": int,
        "default": 1,
        "help": "how many nights, up to that of --now, to write the reports of",
    },
    "--keywords": {
        "type": _json_file,
        "help": 'a JSON file like {"keywords": {"posts": ["ai"]}, "whole_words": true}',
    },
    "--lexicon": {"help": "a Parquet table of word, kind and weight"},
    "--first-day": {"type": date.fromisoformat, "required": True},
    "--last-day": {"type": date.fromisoformat, "required": True},
    "--suites": {
        "type": Path,
        "help": "a TOML file of quality suites, in place of the built-in ones",
    },
    "--strict": {
        "type": _feed,
        "nargs": "+",
        "default": [],
        "help": "fail on any rejected response of these feeds",
    },
    "--carry-on": {
        "action": "store_true",
        "help": "finish the run even if a check fails",
    },
    "--target": {"help": "the table to compare with"},
    "--by": {"choices": COMPARISON_TYPES, "default": "count"},
    "--keys": {
        "nargs": "+",
        "default": ["id"],
        "help": "the key columns, for --by keys",
    },
    "--tolerance": {
        "type": float,
        "default": 5,
        "help": "the difference in size, in percent, that still passes",
    },
    "--every": {
        "help": "keep running and look for input this often, such as '5 minutes'"
    },
    "--parameters": {
        "type": json.loads,
        "default": "{}",
        "help": "a JSON object of values for :names",
    },
    "--url": {"required": True, "help": "the database's JDBC address"},
    "--properties": {
        "type": _json_file,
        "default": {},
        "help": "a JSON file of JDBC options, such as the password",
    },
    "--buckets": {
        "type": int,
        "default": 0,
        "help": "hash each snapshot day into this many buckets, of about 200 MB",
    },
    "--files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "how many new files to merge at a time",
    },
    "--keep-hours": {
        "type": float,
        "default": SUPERSEDED_RETENTION / timedelta(hours=1),
        "help": "how long copies stay",
    },
    "--aliases": {
        "type": _json_file,
        "required": True,
        "help": 'a JSON file like {"posts": {"subreddit": "forum"}}',
    },
    "--no-daily": {
        "action": "store_true",
        "help": "leave the daily table to a scheduled refresh",
    },
    "database": {},
    "functions": {"type": Path, "help": "a TOML file of definitions"},
    "job": {"choices": _RESPONSE_STREAMS},
    "totals": {"choices": _AGGREGATE_STREAMS},
    "view": {"choices": ("quality", "silences")},
    "name": {"choices": catalog(), "metavar": "name", "help": "one of: %(choices)s"},
    "original": {"choices": _TABLES},
    "statement": {},
    "table": {},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trendweave", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    argument_names = {
        argument.lstrip("-").replace("-", "_"): argument for argument in _ARGUMENTS
    }
    for command in _COMMANDS:
        summary = command.__doc__
        signature = inspect.signature(command, eval_str=True)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for parameter in list(signature.parameters)[1:]:
            subparser.add_argument(
                argument_names[parameter], **_ARGUMENTS[argument_names[parameter]]
            )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output",
                help="write the whole result to this new folder instead of showing it",
            )
            subparser.add_argument(
                "--format", choices=("parquet", "csv"), default="parquet"
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return exit status 1 if the quality gate or a strict extraction fails."""
    arguments = vars(build_parser().parse_args(argv))
    command, output, file_format = (
        arguments.pop(name, None) for name in ("command", "output", "format")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result_df = command(
            spark or build_session(f"trendweave-{command.__name__}"), **arguments
        )
    except (QualityGateError, extract.RejectedResponsesError) as error:
        logger.error("%s", error)
        return 1
    if result_df is not None:
        _output_result(result_df, output, file_format)
    return 0


def _output_result(df: DataFrame, output: str | None, file_format: str) -> None:
    if output is None:
        df.show(50, truncate=100)
    elif file_format == "csv":
        write_csv(df, output)
    else:
        df.write.parquet(output)

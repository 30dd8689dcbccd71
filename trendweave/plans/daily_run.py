"""The main daily job, from ingesting new responses to publishing the report, and its run ledger."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime
from functools import partial
from operator import call

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendweave.feeds import FEEDS, POSTS, Feed
from trendweave.functions.dates import get_utc_day, utc_date
from trendweave.operators.relational import one_row
from trendweave.plans.extract import extracted
from trendweave.plans.load import merge_extraction, refresh_daily, set_up
from trendweave.plans.reporting import publish_daily_report
from trendweave.quality.checks import FAIL, PASS, WARNING
from trendweave.quality.comparison import warn_below_baseline
from trendweave.quality.gate import GateOutcome, run_gate
from trendweave.quality.suites import Suite, load_suites
from trendweave.runtime import run_in_parallel, meanwhile
from trendweave.sources.arrivals import (
    FILES_PER_BATCH,
    FileBatch,
    IncrementalFileLoader,
)
from trendweave.sources.dataset import Dataset
from trendweave.sources.rules import apply_warehouse_rules
from trendweave.sources.summaries import load_date_summary
from trendweave.sources.warehouse import Warehouse
from trendweave.tables import DAILY, Table

logger = logging.getLogger(__name__)

_LOAD_METRICS = ("responses", "rejected", "extracted", "flagged", "inserted", "updated")
_CHECK_METRICS = {"passed": PASS, "warnings": WARNING, "failed": FAIL}

RUN_LEDGER = Table(
    "run_ledger",
    {"run_number": "int", "feed": "string"}
    | dict.fromkeys((*_LOAD_METRICS, "table_rows", *_CHECK_METRICS), "bigint")
    | {"run_at": "timestamp"},
    key=("run_number", "feed"),
    partition="run_month",
    partition_value=lambda: F.trunc(utc_date("run_at"), "month"),
)


def run_daily(
    landing: Dataset,
    warehouse: Warehouse,
    now: datetime,
    *,
    suites: Sequence[Suite] | None = None,
    strict: Collection[Feed] = (),
    carry_on: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> GateOutcome:
    """Merge responses landed since the last run, refresh the daily table, run quality checks and write the report.

    Each response is ingested exactly once, even if it arrives late. Each run appends one row per feed to
    ``run_ledger``. A run interrupted before that write resumes under the same run number and keeps its
    completed batches. Rerunning leaves the snapshots and daily rows unchanged.

    Args:
        suites: Quality suites to run. Defaults to the built-in suites.
        strict: Feeds for which a rejected response fails the run.
        carry_on: Run every suite and write the report even if a check fails.
        files_per_batch: Number of new files to merge per batch for each feed.

    Raises:
        QualityGateError: If a check fails and ``carry_on`` is False. Loaded data is not rolled back.
    """
    spark = warehouse.spark
    suites = load_suites() if suites is None else suites
    set_up(warehouse)
    landing, run_number = apply_warehouse_rules(warehouse, landing), _next_run_number(
        warehouse
    )

    def load_feed(feed: Feed) -> list[dict]:
        intake = IncrementalFileLoader(landing, feed, warehouse, files_per_batch)
        for batch in intake.batches():
            merge = partial(
                _merge_batch, intake, batch, feed, landing, warehouse, feed in strict
            )
            result, _ = run_in_parallel(
                spark, call, [merge, partial(intake.note_responses, batch)]
            )
            intake.settle(batch, run_number, result)
        return intake.receipts(run_number)

    batch_results = dict(
        zip(FEEDS, run_in_parallel(spark, load_feed, FEEDS), strict=True)
    )
    metrics = {
        feed: {
            name: sum(result[name] for result in batch_results[feed])
            for name in _LOAD_METRICS
        }
        for feed in FEEDS
    }
    for feed, counts in metrics.items():
        logger.info(
            "Loaded %d %s, of which %d are AI-related",
            counts["extracted"],
            feed.name,
            counts["flagged"],
        )
    changed_days = {
        date.fromisoformat(day)
        for results in batch_results.values()
        for result in results
        for day in result["days"]
    }
    with (
        meanwhile(
            spark, partial(refresh_daily, warehouse, now, changed_days)
        ) as refresh,
        meanwhile(
            spark,
            lambda: [
                load_date_summary(warehouse, feed.table).updated() for feed in FEEDS
            ],
        ),
    ):
        outcome = run_gate(
            warehouse, suites, now, carry_on, being_written={DAILY.name: refresh}
        )
    for feed, counts in metrics.items():
        counts["table_rows"] = (
            outcome.sizes.get(feed.table.name) or warehouse.read(feed.table).count()
        )

    def finalise_run() -> None:
        if not carry_on:
            outcome.enforce()
        warn_below_baseline(metrics[POSTS]["table_rows"])
        publish_daily_report(warehouse, get_utc_day(now))

    run_in_parallel(
        spark,
        call,
        [
            partial(_append_to_ledger, warehouse, run_number, metrics, outcome, now),
            finalise_run,
        ],
    )
    return outcome


def _next_run_number(warehouse: Warehouse) -> int:
    return (
        warehouse.greatest(RUN_LEDGER, "run_number").first()[0] + 1
        if warehouse.parts(RUN_LEDGER)
        else 1
    )


def _merge_batch(
    intake: IncrementalFileLoader,
    batch: FileBatch,
    feed: Feed,
    landing: Dataset,
    warehouse: Warehouse,
    strict: bool,
) -> dict:
    """Extract and merge a batch, and return its ledger metrics and the affected ``days``."""
    with extracted(batch.responses, feed, landing, warehouse, strict) as extraction:
        merge_extraction(
            extraction, feed, warehouse, partial(intake.note_counts, batch)
        )
    merge_counts = intake.counts(batch)
    return {
        "responses": extraction.responses,
        "rejected": extraction.rejected,
        "extracted": (
            merge_counts.inserted + merge_counts.updated
            if feed.last_sighting_only
            else extraction.sightings
        ),
        "flagged": (
            merge_counts.flagged if feed.last_sighting_only else extraction.flagged
        ),
        "inserted": merge_counts.inserted,
        "updated": merge_counts.updated,
        "days": sorted(map(str, extraction.days)),
    }


def _append_to_ledger(
    warehouse: Warehouse,
    run_number: int,
    figures: Mapping[Feed, dict],
    outcome: GateOutcome,
    now: datetime,
) -> None:
    def build_entry(feed: Feed) -> Column:
        check_counts = {
            name: outcome.tallies[feed.table.name, status]
            for name, status in _CHECK_METRICS.items()
        }
        values = (
            figures[feed]
            | check_counts
            | {"feed": feed.name, "run_number": run_number, "run_at": now}
        )
        return F.struct(*(F.lit(value).alias(name) for name, value in values.items()))

    warehouse.append(
        RUN_LEDGER,
        one_row(warehouse.spark, F.inline(F.array(*map(build_entry, FEEDS)))),
    )

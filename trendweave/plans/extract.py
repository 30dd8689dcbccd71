"""Parse landed responses into flagged, scored records and quarantine invalid responses."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendweave.feeds import FEEDS, RECORD_ORDER_COLUMNS, Feed
from trendweave.operators.daily import daily_metrics
from trendweave.operators.relational import last_per_group
from trendweave.runtime import cached, checkpoint, run_in_parallel, meanwhile
from trendweave.sources import payloads
from trendweave.sources.csv_files import read_csv, write_csv
from trendweave.sources.dataset import Dataset
from trendweave.sources.quarantine import response_quarantine_table
from trendweave.sources.warehouse import Warehouse
from trendweave.tables import SNAPSHOT_KEY, to_ddl

logger = logging.getLogger(__name__)


class RejectedResponsesError(RuntimeError):
    """Raised when a strict extraction rejects responses, after they have been quarantined."""


@dataclass(frozen=True)
class Extraction:
    """A feed's extracted ``records``, their fetch ``days``, and the counts of ``responses`` read and ``rejected``.

    ``records`` contains duplicates if a response landed twice. The merge tolerates them, which saves a
    shuffle. The ``sightings`` (total records) and ``flagged`` counts exclude these duplicates.
    """

    records: DataFrame
    days: frozenset[date]
    responses: int
    rejected: int
    sightings: int
    flagged: int


def flatten_and_enrich(responses: DataFrame, feed: Feed, landing: Dataset) -> DataFrame:
    """Apply ``payloads.flatten``, then add the ``ai_related`` flag and, for scored feeds, the sentiment."""
    df = landing.keywords.flag(payloads.flatten(responses, feed), feed)
    return landing.scored(df) if feed.scored else df


@contextmanager
def extracted(
    responses: DataFrame,
    feed: Feed,
    landing: Dataset,
    warehouse: Warehouse,
    strict: bool = False,
) -> Iterator[Extraction]:
    """Parse and cache responses, quarantine and log the rejected ones, and yield an ``Extraction``.

    Rejected responses raise an error only if ``strict`` is set. Otherwise, the quarantine write runs in
    the background and completes before the context exits.
    """
    with cached(
        flatten_and_enrich(responses, feed, landing)
    ) as parsed, ExitStack() as stack:
        is_rejected = F.col("status") != payloads.ACCEPTED
        delivery_count = F.count_if(F.zeroifnull("pos") == 0)
        response_stats = parsed.groupBy("request_seq", "run_date", "status").agg(
            (F.count("id") / delivery_count).alias("records"),
            (F.count(F.when(F.col("ai_related"), F.col("id"))) / delivery_count).alias(
                "flagged"
            ),
        )
        (
            record_days,
            rejected_days,
            response_count,
            rejected_count,
            record_count,
            flagged_count,
        ) = response_stats.agg(
            F.collect_set(F.when(F.col("records") > 0, F.col("run_date"))),
            F.collect_set(F.when(is_rejected, F.col("run_date"))),
            F.count("*"),
            F.count_if(is_rejected),
            *(
                F.zeroifnull(F.sum(name)).cast("long")
                for name in ("records", "flagged")
            ),
        ).first()
        if rejected_count:
            quarantine = response_quarantine_table(feed)
            write_quarantine = partial(
                warehouse.insert_missing,
                quarantine,
                payloads.rejected_responses(parsed),
                rejected_days,
            )
            message = f"Rejected {rejected_count} landed {feed.name} responses; see {warehouse.path(quarantine.name)}"
            if strict:
                write_quarantine()
                raise RejectedResponsesError(message)
            stack.enter_context(meanwhile(warehouse.spark, write_quarantine))
            logger.warning(message)
        yield Extraction(
            payloads.accepted_records(parsed),
            frozenset(record_days),
            response_count,
            rejected_count,
            record_count,
            flagged_count,
        )


def validate_responses(landing: Dataset, feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Return the ``status`` and ``record_count`` of each response in a feed, and quarantine the rejected ones."""
    is_accepted = F.col("status") == payloads.ACCEPTED
    validated = checkpoint(
        payloads.validate(landing.read(feed.responses), feed)
        .select(
            "request_seq",
            "fetched_at",
            "status",
            F.when(is_accepted, F.size("records")).otherwise(0).alias("record_count"),
            F.when(~is_accepted, F.col("body")).alias("body"),
        )
        .distinct()
    )
    warehouse.insert_missing(
        response_quarantine_table(feed), payloads.rejected_responses(validated)
    )
    return validated.select("request_seq", "status", "record_count")


def staged_columns(feed: Feed) -> dict[str, str]:
    """Return the schema of a feed's staged extract. The first two columns form its key."""
    leading = (
        (*SNAPSHOT_KEY, "request_seq")
        if feed.last_sighting_only
        else (*RECORD_ORDER_COLUMNS, "run_date")
    )
    types = {**feed.table.columns, "request_seq": "bigint", "pos": "int"}
    names = (
        *leading,
        *(field.column for field in feed.fields),
        *feed.table.derived,
        "extracted_at",
    )
    return {name: types[name] for name in names}


def deduplicate_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Drop duplicate records. For ``last_sighting_only`` feeds, keep only the latest record per entity and day."""
    return last_per_group(
        records,
        SNAPSHOT_KEY if feed.last_sighting_only else RECORD_ORDER_COLUMNS,
        RECORD_ORDER_COLUMNS,
    )


def stage_extract(
    landing: Dataset, feed: Feed, staging_dir: str, strict: bool = False
) -> DataFrame:
    """Write a feed's records as CSV to a run-specific staging directory and return the staged data."""
    quarantine = Warehouse(landing.spark, staging_dir)
    with extracted(
        landing.read(feed.responses), feed, landing, quarantine, strict
    ) as extraction:
        records = deduplicate_records(extraction.records, feed).select(
            *staged_columns(feed)
        )
        observation = Observation()
        counts = (
            F.count("*").alias("total"),
            F.count_if("ai_related").alias("flagged"),
        )
        write_csv(records.observe(observation, *counts), f"{staging_dir}/{feed.name}")
    logger.info(
        "Staged %d %s, of which %d are AI-related",
        observation.get["total"],
        feed.name,
        observation.get["flagged"],
    )
    return read_extract(landing.spark, feed, staging_dir)


def stage_extracts(
    landing: Dataset, staging_dir: str, strict: Collection[Feed] = ()
) -> None:
    """Stage all feeds in parallel. Feeds in ``strict`` raise an error if any response is rejected."""
    run_in_parallel(
        landing.spark,
        lambda feed: stage_extract(landing, feed, staging_dir, feed in strict),
        FEEDS,
    )


def read_extract(spark: SparkSession, feed: Feed, staging_dir: str) -> DataFrame:
    return read_csv(spark, f"{staging_dir}/{feed.name}", to_ddl(staged_columns(feed)))


def summarize_staged(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Write daily counts and means of the three staged extracts to ``staging_dir`` for review before loading."""
    summary = daily_metrics(
        {feed: read_extract(spark, feed, staging_dir) for feed in FEEDS}, totals=True
    )
    write_csv(summary, f"{staging_dir}/summary")
    return read_csv(spark, f"{staging_dir}/summary", summary.schema)

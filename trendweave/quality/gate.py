"""The quality gate: run the suites stage by stage and log every result before passing or failing the run."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from operator import call

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from trendweave.operators.relational import one_row, union_all
from trendweave.quality.checks import FAIL, PASS, WARNING
from trendweave.quality.suites import Suite, run_suite
from trendweave.runtime import run_in_parallel
from trendweave.sources.warehouse import Warehouse
from trendweave.tables import QUALITY_LOG, conform_to_schema

logger = logging.getLogger(__name__)

SKIPPED = "SKIPPED"


class QualityGateError(RuntimeError):
    """Raised when a check fails. The results are already logged, and loaded data is not rolled back."""


@dataclass(frozen=True)
class GateOutcome:
    """The results of a quality gate run.

    Attributes:
        tables: The tables of all suites, including those in skipped stages.
        results: One row per check that ran, with its ``table_name``.
        failures: One message per failed check.
        tallies: Result counts by table and status.
        sizes: The row count of each table that a suite counted without a filter.
    """

    tables: Sequence[str]
    results: DataFrame
    failures: Sequence[str]
    tallies: Counter
    sizes: Mapping[str, int]

    @property
    def passed(self) -> bool:
        """Whether the run can proceed. Warnings never block it."""
        return not self.failures

    def enforce(self) -> None:
        if self.failures:
            raise QualityGateError(
                "\n".join(["Quality checks failed:", *self.failures])
            )

    def verdicts(self) -> DataFrame:
        """Return one row per table with its result counts by status and the names of its failed checks."""
        all_tables_df = one_row(
            self.results.sparkSession,
            F.explode(F.lit(list(self.tables))).alias("table_name"),
        )
        status = F.col("status")
        total_count = F.count(status)
        failed_count = F.count_if(status == FAIL)
        return (
            union_all([self.results, all_tables_df])
            .groupBy("table_name")
            .agg(
                F.when(failed_count > 0, FAIL)
                .when(total_count == 0, SKIPPED)
                .otherwise(PASS)
                .alias("verdict"),
                total_count.alias("total_checks"),
                F.count_if(status == PASS).alias("passed"),
                F.count_if(status == WARNING).alias("warnings"),
                failed_count.alias("failed"),
                F.sort_array(
                    F.collect_list(F.when(status == FAIL, F.col("check_name")))
                ).alias("failed_checks"),
            )
        )


def run_gate(
    warehouse: Warehouse,
    suites: Sequence[Suite],
    now: datetime,
    carry_on: bool = False,
    being_written: Mapping[str, Future] | None = None,
) -> GateOutcome:
    """Run the suites and append their results to the quality log. Failed checks do not raise.

    If a stage has a failure, later stages are skipped unless ``carry_on`` is set.

    Args:
        being_written: In-flight writes by table. A suite waits only for writes to tables it may read.
    """
    if not suites:
        raise ValueError("The gate needs at least one suite")

    def run_after_writes(suite: Suite) -> DataFrame:
        for table, write_future in (being_written or {}).items():
            if suite.may_read(table, warehouse.functions()):
                write_future.result()
        return run_suite(warehouse, suite, now)

    results = []
    failures = []
    status_counts = Counter()
    row_counts = {}
    filtered_tables = {suite.table for suite in suites if suite.where}
    for stage in sorted({suite.stage for suite in suites}):
        stage_suites = [suite for suite in suites if suite.stage == stage]
        stage_results_df = union_all(
            run_in_parallel(warehouse.spark, run_after_writes, stage_suites)
        )
        results.append(stage_results_df)
        result_rows, _ = run_in_parallel(
            warehouse.spark,
            call,
            [
                stage_results_df.collect,
                partial(append_to_log, warehouse, stage_results_df, now),
            ],
        )
        result_rows.sort(key=lambda row: (row.table_name, row.check_name))
        status_counts.update((row.table_name, row.status) for row in result_rows)
        count_results = (
            row
            for row in result_rows
            if row.check_name == "record_count"
            and row.table_name not in filtered_tables
        )
        row_counts |= {row.table_name: int(row.metric_value) for row in count_results}
        failures += _log_warnings_and_failures(result_rows)
        for table in dict.fromkeys(suite.table for suite in stage_suites):
            counts = (status_counts[table, status] for status in (PASS, WARNING, FAIL))
            logger.info("Checked %s: %d passed, %d warned, %d failed", table, *counts)
        if failures and not carry_on:
            break
    return GateOutcome(
        [suite.table for suite in suites],
        union_all(results),
        failures,
        status_counts,
        row_counts,
    )


def enforce_gate(
    warehouse: Warehouse, suites: Sequence[Suite], now: datetime
) -> GateOutcome:
    """Call ``run_gate`` and, if any checks fail, raise a ``QualityGateError`` listing them."""
    outcome = run_gate(warehouse, suites, now)
    outcome.enforce()
    return outcome


def append_to_log(warehouse: Warehouse, results: DataFrame, now: datetime) -> None:
    """Append results (one row per configured check) to the quality log with the next sequential IDs."""
    warehouse.create(QUALITY_LOG)
    last_id = warehouse.greatest(QUALITY_LOG, "id").first()[0] or 0
    row_number = (
        F.row_number().over(Window.orderBy("table_name", "check_name")).cast("bigint")
    )
    entries_df = results.withColumn("id", row_number + last_id).withColumnsRenamed(
        {"check_name": "metric_name", "threshold": "threshold_value"}
    )
    warehouse.append(QUALITY_LOG, conform_to_schema(entries_df, QUALITY_LOG, now))


def _log_warnings_and_failures(result_rows: Sequence[Row]) -> list[str]:
    """Log the warnings and failures, and return a message for each failure."""
    failures = []
    for row in (row for row in result_rows if row.status != PASS):
        message = f"{row.table_name}.{row.check_name}: {row.message}"
        logger.log(
            logging.ERROR if row.status == FAIL else logging.WARNING,
            "%s %s",
            row.status,
            message,
        )
        if row.status == FAIL:
            failures.append(message)
    return failures

"""Per-table check suites, loaded from TOML and run incrementally where the results match a full scan."""

from __future__ import annotations

import logging
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.functions.logic import any_of
from trendweave.operators.relational import one_row, union_all
from trendweave.quality import checks
from trendweave.quality.checks import (
    FAIL,
    PASS,
    Check,
    NamedCheck,
    Rule,
    get_time_parameters,
    measure,
    result,
    with_time_parameters,
)
from trendweave.quality.measures import MergedMeasures
from trendweave.runtime import checkpoint, run_in_parallel
from trendweave.sources.summaries import SUMMARY_DAY, DaySummary
from trendweave.sources.user_functions import (
    UserFunction,
    find_referenced_names,
    resolve_function_dependencies,
)
from trendweave.sources.warehouse import Warehouse
from trendweave.tables import Table

logger = logging.getLogger(__name__)

CHECK_TYPES: Mapping[str, type[Check]] = {
    "record_count": checks.RecordCount,
    "null_percentage": checks.NullPercentage,
    "freshness": checks.Freshness,
    "range": checks.Range,
    "distribution": checks.Distribution,
    "business_rule": checks.BusinessRule,
    "sql_check": checks.SqlCheck,
}

_SPARK_ERRORS = (PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class Suite:
    """The quality checks for one table.

    Attributes:
        stage: Suites in the same stage run together, and only after all earlier stages have passed.
        ignore: Columns excluded from the checks.
        where: A SQL predicate that selects the rows to check. By default, the full history is checked.
    """

    table: str
    checks: tuple[Check, ...] = ()
    stage: int = 1
    ignore: tuple[str, ...] = ()
    where: str | None = None

    def scope(self, table: DataFrame, now: datetime) -> DataFrame:
        """Apply the suite's row filter and drop its ignored columns."""
        filtered_df = (
            with_time_parameters(table, now).filter(self.where).to(table.schema)
            if self.where
            else table
        )
        return filtered_df.drop(*self.ignore)

    def may_read(self, table: str, functions: Mapping[str, UserFunction]) -> bool:
        """Return whether the suite may depend on ``table``. Any query might read it, even via a function or view."""
        if table == self.table or any(
            isinstance(check, Rule) and check.query for check in self.checks
        ):
            return True
        sql = f"{self.where or ''} {checks.concat_rule_sql(self.checks)}"
        return bool(
            find_referenced_names(sql, ("select", "from", "table"))
            or resolve_function_dependencies(sql, functions)
        )


def load_suites(path: Path | Traversable | None = None) -> list[Suite]:
    """Load suites from a TOML file, defaulting to those of the daily run. See ``suites.toml`` for the format."""
    source = path or files(__package__) / "suites.toml"
    return [
        Suite(**{**entry, "checks": tuple(map(_parse_check, entry.get("checks", ())))})
        for entry in tomllib.loads(source.read_text(encoding="utf-8"))["suites"]
    ]


def load_checks(path: Path | Traversable) -> list[Check]:
    """Load standalone checks from the top-level ``checks`` key of a TOML file."""
    return [
        _parse_check(entry)
        for entry in tomllib.loads(path.read_text(encoding="utf-8"))["checks"]
    ]


def run_suite(warehouse: Warehouse, suite: Suite, now: datetime) -> DataFrame:
    """Run a suite and return its materialized results with ``table_name``. A missing table yields a single FAIL."""
    exists = warehouse.exists(suite.table)
    message = "the table exists" if exists else "there is no such table"
    results = [
        _single_row_result(
            warehouse.spark,
            result("table_exists", PASS if exists else FAIL, exists, 1, message),
        )
    ]
    if exists:
        query_rules = [
            check for check in suite.checks if isinstance(check, Rule) and check.query
        ]
        table_checks = [check for check in suite.checks if check not in query_rules]
        table_def = (
            warehouse.definition(suite.table)
            if checks.depends_on_row_alone(suite.where or "")
            else None
        )
        build_plan = (
            partial(_measure_incrementally, table_def)
            if table_def
            else partial(_measure_from_rows, warehouse.table(suite.table))
        )
        results.append(
            _run_with_error_isolation(
                warehouse.spark,
                partial(build_plan, warehouse, suite, now),
                table_checks,
            )
        )
        if query_rules:
            results.append(run_query_rules(warehouse, query_rules, now))
    return union_all(results).select(F.lit(suite.table).alias("table_name"), "*")


def run_query_rules(
    warehouse: Warehouse, rules: Sequence[Rule], now: datetime
) -> DataFrame:
    """Run rules that define their own SQL query. A rule that raises a Spark error yields a WARNING."""

    def run_rule(rule: Rule) -> DataFrame:
        try:
            query_df = warehouse.sql(rule.query, get_time_parameters(now))
            renamed_df = query_df.toDF(
                *(f"cell_{position}" for position in range(len(query_df.columns)))
            )
            return checkpoint(
                measure(renamed_df.select("cell_0").limit(1), [rule], now)
            )
        except _SPARK_ERRORS as error:
            return _error_result(warehouse.spark, rule, error)

    return union_all(run_in_parallel(warehouse.spark, run_rule, rules))


def _run_with_error_isolation(
    spark: SparkSession,
    build_plan: Callable[[Sequence[Check]], DataFrame],
    batch: Sequence[Check],
) -> DataFrame:
    """Run a batch of checks in one query plan. On a Spark error, bisect the batch to isolate the faulty check.

    An error in a built-in check means that the table itself cannot be read, so it is re-raised.
    """
    try:
        return checkpoint(build_plan(batch))
    except _SPARK_ERRORS as error:
        if not any(isinstance(check, NamedCheck) for check in batch):
            raise
        if len(batch) == 1:
            return _error_result(spark, batch[0], error)
    midpoint = len(batch) // 2
    return union_all(
        _run_with_error_isolation(spark, build_plan, half)
        for half in (batch[:midpoint], batch[midpoint:])
    )


def _measure_from_rows(
    rows: DataFrame,
    warehouse: Warehouse,
    suite: Suite,
    now: datetime,
    chosen: Sequence[Check],
) -> DataFrame:
    with warehouse.names_bound(f"{suite.where or ''} {checks.concat_rule_sql(chosen)}"):
        return measure(suite.scope(rows, now), chosen, now)


def _measure_incrementally(
    table: Table,
    warehouse: Warehouse,
    suite: Suite,
    now: datetime,
    chosen: Sequence[Check],
) -> DataFrame:
    """Evaluate mergeable checks from daily states, recomputing states only for days that have changed.

    A non-mergeable rule with ``since`` scans only the days whose maximum timestamp is at or after its cutoff.
    Any other non-mergeable check requires a full scan.
    """
    measures = MergedMeasures()
    empty_df = warehouse.read(table, []).drop(*suite.ignore)
    merged_results = [
        check.results(empty_df, now, measures) for check in chosen if check.is_mergeable
    ]
    unmergeable_checks = [check for check in chosen if not check.is_mergeable]
    cutoffs = [rule.since for rule in unmergeable_checks if rule.since]
    day_filters = [
        F.col(measures.state(F.max(column))) >= get_time_parameters(now)[param]
        for column, param in cutoffs
    ]
    if not measures.states:
        return _measure_from_rows(warehouse.read(table), warehouse, suite, now, chosen)

    states_df = warehouse.spark.createDataFrame(
        DaySummary(warehouse, table, measures.states, suite.where).updated()
    )
    results = [checks.results_to_rows(states_df.coalesce(1), merged_results)]
    if unmergeable_checks:
        days_to_scan = [
            day
            for (day,) in states_df.filter(any_of(day_filters))
            .select(SUMMARY_DAY)
            .collect()
        ]
        df = warehouse.read(
            table, days_to_scan if len(cutoffs) == len(unmergeable_checks) else None
        )
        results.append(
            _measure_from_rows(df, warehouse, suite, now, unmergeable_checks)
        )
    return union_all(results)


def _error_result(
    spark: SparkSession, check: NamedCheck, error: Exception
) -> DataFrame:
    summary = str(error).strip().splitlines()[0]
    logger.warning("Check %s could not run: %s", check.check_name, summary)
    return _single_row_result(spark, check.could_not_run(summary))


def _single_row_result(spark: SparkSession, result_struct: Column) -> DataFrame:
    return one_row(spark, result_struct.alias("result")).select("result.*")


def _parse_check(entry: Mapping[str, Any]) -> Check:
    options = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in entry.items()
    }
    check_type = options.pop("type", None)
    if check_type not in CHECK_TYPES:
        raise ValueError(
            f"Unknown check type {check_type!r}; choose from {', '.join(CHECK_TYPES)}"
        )
    return CHECK_TYPES[check_type](**options)

"""Data quality check types.

A check is an aggregate expression that yields an array of results. This lets any number of checks
share a single table scan, or be computed by merging stored per-day aggregate states; see
``measures``. Only a rule with its own query needs a separate scan.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType

from trendweave.functions.dates import get_utc_day, hours_between, start_of_day
from trendweave.functions.logic import all_of, any_of
from trendweave.functions.statistics import percentage
from trendweave.quality.measures import Measures
from trendweave.sources.user_functions import find_function_calls

PASS, WARNING, FAIL = "PASS", "WARNING", "FAIL"

# A daily load may arrive up to an hour late before its table is considered stale.
MAX_AGE_HOURS = 25

RESULT_COLUMNS = ("check_name", "status", "metric_value", "threshold", "message")
_RESULT_TYPE = (
    "struct<check_name: string, status: string, metric_value: double, threshold: double, message: string, "
    "min_actual: double, max_actual: double>"
)

_TIME_PARAMETER_NAMES = ("as_of", "today", "midnight")
# SQL tokens that can make an expression depend on the current time, randomness or other rows.
_NON_DETERMINISTIC_PATTERN = re.compile(
    rf"\b({'|'.join(_TIME_PARAMETER_NAMES)}|now|curdate|current_date|current_time\w*|localtimestamp|unix_timestamp|yesterday"
    r"|tomorrow|rand\w*|uniform|uuid|shuffle|select|from|table)\b"
)
_SQL_KEYWORDS = {
    "and",
    "between",
    "cast",
    "else",
    "if",
    "in",
    "not",
    "or",
    "then",
    "try_cast",
}


def result(
    name: Column | str,
    status: Column | str,
    value: Column | float | None,
    threshold: Column | float | None,
    message: Column | str,
    actual_range: tuple[Column | None, Column | None] = (None, None),
) -> Column:
    """Build a check result struct. Only range checks populate ``min_actual`` and ``max_actual``."""
    return F.struct(
        *map(F.lit, (name, status, value, threshold, message, *actual_range))
    ).cast(_RESULT_TYPE)


def get_time_parameters(now: datetime) -> dict[str, date]:
    """Return the time parameters available to rules, as columns in expressions and ``:parameters`` in queries."""
    return dict(
        zip(
            _TIME_PARAMETER_NAMES,
            (now, get_utc_day(now), start_of_day(get_utc_day(now))),
            strict=True,
        )
    )


def with_time_parameters(df: DataFrame, now: datetime) -> DataFrame:
    """Add the values from ``get_time_parameters`` as columns, without overwriting existing columns."""
    return df.withColumns(
        {
            name: F.lit(value)
            for name, value in get_time_parameters(now).items()
            if name not in df.columns
        }
    )


def depends_on_row_alone(sql: str) -> bool:
    """Return whether an expression is known to be a deterministic function of its row. False if it calls a UDF."""
    return not _NON_DETERMINISTIC_PATTERN.search(sql.lower()) and all(
        hasattr(F, name) for name in find_function_calls(sql) - _SQL_KEYWORDS
    )


def measure(df: DataFrame, checks: Iterable[Check], now: datetime) -> DataFrame:
    """Evaluate all checks in a single aggregation over the table."""
    return results_to_rows(
        with_time_parameters(df, now),
        [check.results(df, now, Measures()) for check in checks],
    )


def results_to_rows(df: DataFrame, results: Iterable[Column]) -> DataFrame:
    """Evaluate the checks' aggregate expressions over ``df`` and return one row per result."""
    aggregated_df = df.agg(F.concat(_no_results(), *results).alias("results"))
    return aggregated_df.select(F.inline("results")).filter(
        F.col("check_name").isNotNull()
    )


def concat_rule_sql(checks: Iterable[Check]) -> str:
    return " ".join(check.sql for check in checks if isinstance(check, Rule))


class Check(ABC):
    @abstractmethod
    def results(self, df: DataFrame, now: datetime, measures: Measures) -> Column:
        """Build an array of ``result`` structs from ``measures``, with null where there is nothing to evaluate."""

    @property
    def is_mergeable(self) -> bool:
        """Whether the check's metrics for a day remain valid as long as that day's rows are unchanged."""
        return True


@dataclass(frozen=True)
class RecordCount(Check):
    """Fails if the table has fewer than ``minimum`` rows."""

    minimum: int = 1

    def results(self, df: DataFrame, now: datetime, measures: Measures) -> Column:
        row_count = measures.rows()
        message = F.format_string(
            f"%d rows; at least {self.minimum} expected", row_count
        )
        return F.array(
            result(
                "record_count",
                _status(row_count >= self.minimum, FAIL),
                row_count,
                self.minimum,
                message,
            )
        )


@dataclass(frozen=True)
class NullPercentage(Check):
    """Warns about each column with more than ``limit`` percent nulls. An empty table produces no result."""

    limit: float = 10
    exempt: tuple[str, ...] = ("id", "created_at", "updated_at", "extracted_at")

    def results(self, df: DataFrame, now: datetime, measures: Measures) -> Column:
        checked_columns = [column for column in df.columns if column not in self.exempt]
        row_count = measures.rows()

        def check_column(column: Column, non_null_count: Column) -> Column:
            null_pct = percentage(row_count - non_null_count, row_count)
            name = F.format_string("null_percentage_%s", column)
            message = F.format_string("%.2f%% of the values are null", null_pct)
            return F.when(
                row_count > 0,
                result(
                    name,
                    _status(null_pct <= self.limit, WARNING),
                    null_pct,
                    self.limit,
                    message,
                ),
            )

        non_null_counts = F.array(
            *(measures.count(_quoted_column(column)) for column in checked_columns)
        ).cast("array<bigint>")
        return F.zip_with(F.lit(checked_columns), non_null_counts, check_column)


@dataclass(frozen=True)
class Freshness(Check):
    """Warns if the latest timestamp is too old, using the first of ``columns`` that exists and has a timestamp."""

    max_age_hours: float = MAX_AGE_HOURS
    columns: tuple[str, ...] = (
        "extracted_at",
        "created_at",
        "updated_at",
        "last_updated",
    )

    def results(self, df: DataFrame, now: datetime, measures: Measures) -> Column:
        existing_columns = [name for name in self.columns if name in df.columns]
        max_timestamps = {
            name: measures.max(_quoted_column(name).try_cast("timestamp"))
            for name in existing_columns
        }
        if not max_timestamps:
            return _no_results()
        name = F.coalesce(
            *(
                F.when(ts.isNotNull(), f"data_freshness_{column}")
                for column, ts in max_timestamps.items()
            )
        )
        age_hours = hours_between(F.coalesce(*max_timestamps.values()), F.lit(now))
        message = F.format_string("the newest value is %.1f hours old", age_hours)
        check_result = result(
            name,
            _status(age_hours <= self.max_age_hours, WARNING),
            age_hours,
            self.max_age_hours,
            message,
        )
        return F.array(F.when(age_hours.isNotNull(), check_result))


@dataclass(frozen=True)
class NamedCheck(Check):
    """A user-defined check for one table. An invalid definition produces a warning without blocking other checks."""

    name: str
    prefix: ClassVar[str]

    @property
    def check_name(self) -> str:
        return f"{self.prefix}_{self.name}"

    @property
    @abstractmethod
    def threshold(self) -> float | None: ...

    def could_not_run(self, error: str) -> Column:
        return result(
            self.check_name, WARNING, None, self.threshold, f"could not run: {error}"
        )


@dataclass(frozen=True)
class Range(NamedCheck):
    """Warns if any value is outside the inclusive bounds. Omitting a bound leaves that side unbounded."""

    column: str
    minimum: float | None = None
    maximum: float | None = None
    prefix: ClassVar[str] = "statistical"

    @property
    def threshold(self) -> float:
        return 0

    def results(self, df: DataFrame, now: datetime, measures: Measures) -> Column:
        value = _quoted_column(self.column)
        out_of_range_count = measures.count_if(
            any_of([value < self.minimum, value > self.maximum])
        )
        message = F.format_string(
            "%d values of %s are out of bounds", out_of_range_count, F.lit(self.column)
        )
        status = _status(out_of_range_count == 0, WARNING)
        actual_range = (measures.min(value), measures.max(value))
        return F.array(
            result(
                self.check_name,
                status,
                out_of_range_count,
                self.threshold,
                message,
                actual_range,
            )
        )


@dataclass(frozen=True)
class Distribution(NamedCheck):
    """Warns if the coefficient of variation (sample standard deviation / mean) exceeds ``max_cv``.

    Produces no result for fewer than two values, or if the mean or standard deviation is 0.
    """

    column: str
    max_cv: float = 2
    prefix: ClassVar[str] = "distribution"

    @property
    def threshold(self) -> float:
        return self.max_cv

    def results(self, df: DataFrame, now: datetime, measures: Measures) -> Column:
        value = _quoted_column(self.column)
        cv = F.try_divide(measures.deviation(value), measures.mean(value))
        message = F.format_string(
            "the deviation of %s is %.2f times its mean", F.lit(self.column), cv
        )
        check_result = result(
            self.check_name,
            _status(cv <= self.max_cv, WARNING),
            cv,
            self.max_cv,
            message,
        )
        return F.array(
            F.when(
                cv.isNotNull() & (measures.min(value) < measures.max(value)),
                check_result,
            )
        )


@dataclass(frozen=True)
class Rule(NamedCheck):
    """A Spark SQL check in exactly one of five forms. The first three support merging per-day aggregate states.

    Attributes:
        forbids: A predicate that no row may match. Evaluates to true if none does; null is not a match.
        counts: A predicate. Evaluates to the number of matching rows.
        averages: An expression. Evaluates to its mean, ignoring nulls.
        aggregate: Any aggregate expression over the table. Evaluates to its value.
        query: A full SQL query over any warehouse tables. Evaluates to the first column of its first row.
        at_least: If this or ``below`` is set, the rule instead evaluates to whether the value is within those bounds.
        since: A time column and a parameter name from ``get_time_parameters``. Restricts the first three
            forms to rows at or after that time; only the partitions containing such rows are read.
    """

    forbids: str | None = None
    counts: str | None = None
    averages: str | None = None
    aggregate: str | None = None
    query: str | None = None
    at_least: float | None = None
    below: float | None = None
    since: tuple[str, str] | None = None

    def __post_init__(self) -> None:
        if [self.forbids, self.counts, self.averages, self.aggregate, self.query].count(
            None
        ) != 4:
            raise ValueError(
                f"Rule {self.name} needs exactly one of forbids, counts, averages, aggregate and query"
            )
        if self.since and (
            self.aggregate
            or self.query
            or len(self.since) != 2
            or self.since[1] not in _TIME_PARAMETER_NAMES
        ):
            raise ValueError(
                f"Rule {self.name}: since is a column and one of {_TIME_PARAMETER_NAMES}, and fits no aggregate or query"
            )

    @property
    def sql(self) -> str:
        return (
            self.forbids or self.counts or self.averages or self.aggregate or self.query
        )

    @property
    def is_mergeable(self) -> bool:
        return not (
            self.aggregate or self.query or self.since
        ) and depends_on_row_alone(self.sql)

    def per_row(self) -> Column:
        """Return the row-level expression of the first three forms; null for rows excluded by ``since``."""
        if self.since is None:
            return F.expr(self.sql)
        time_column, time_parameter = self.since
        return F.when(F.col(time_column) >= F.col(time_parameter), F.expr(self.sql))

    def results(self, df: DataFrame, now: datetime, measures: Measures) -> Column:
        """Build the rule's result array. For a ``query`` rule, ``df`` holds the query's first row."""
        metric = self._found(df, measures)
        rule_text = F.lit("the query" if self.query else self.sql.strip())
        if self.forbids or self.counts:
            message = F.format_string("%d rows have %s", metric, rule_text)
        else:
            message = F.format_string("%s gives %s", rule_text, metric.cast("string"))
        if conditions := self._tests(metric):
            status, value = self.grade(all_of(conditions), BooleanType())
        else:
            data_type = (
                with_time_parameters(df, now)
                .agg(self._found(df, Measures()))
                .schema[0]
                .dataType
            )
            status, value = self.grade(metric, data_type)
        return F.array(result(self.check_name, status, value, self.threshold, message))

    def _found(self, df: DataFrame, measures: Measures) -> Column:
        if self.aggregate or self.query:
            return (
                F.expr(self.aggregate)
                if self.aggregate
                else F.first(_quoted_column(df.columns[0]))
            )
        return (
            measures.mean(self.per_row())
            if self.averages
            else measures.count_if(self.per_row())
        )

    def _tests(self, metric: Column) -> list[Column]:
        conditions = [metric == 0] if self.forbids else []
        conditions += [] if self.at_least is None else [metric >= self.at_least]
        return conditions + ([] if self.below is None else [metric < self.below])

    @abstractmethod
    def grade(self, actual: Column, data_type: DataType) -> tuple[Column, Column]:
        """Return the status and metric value, given the rule's evaluated value and its data type."""


@dataclass(frozen=True)
class BusinessRule(Rule):
    """Fails unless the rule evaluates to ``expected``. True is treated as 1 and false as 0."""

    expected: bool | float | str = True
    prefix: ClassVar[str] = "business_rule"

    @property
    def threshold(self) -> float | None:
        return None if isinstance(self.expected, str) else float(self.expected)

    def grade(self, actual: Column, data_type: DataType) -> tuple[Column, Column]:
        value = _cast_to_double(actual, data_type)
        matches_expected = (
            actual.cast("string") == self.expected
            if self.threshold is None
            else value == self.threshold
        )
        return _status(matches_expected, FAIL), value


@dataclass(frozen=True)
class SqlCheck(Rule):
    """Passes on true or a positive number, fails on false or any other number, and warns otherwise."""

    prefix: ClassVar[str] = "sql_check"

    @property
    def threshold(self) -> float:
        return 1

    def grade(self, actual: Column, data_type: DataType) -> tuple[Column, Column]:
        value = _cast_to_double(actual, data_type)
        return F.when(value.isNull(), WARNING).otherwise(
            _status(value > 0, FAIL)
        ), F.zeroifnull(value)


def with_broken_rules(
    df: DataFrame, checks: Iterable[Check], now: datetime
) -> DataFrame:
    """Add ``broken_rules`` (names of the ``forbids`` rules a row violates) and ``violating`` (true if any)."""
    rules = [check for check in checks if isinstance(check, Rule) and check.forbids]
    broken_rule_names = F.array(
        *(F.when(rule.per_row(), rule.name) for rule in rules)
    ).cast("array<string>")
    violating = any_of(rule.per_row() for rule in rules)
    new_columns = {
        "violating": violating,
        "broken_rules": F.array_compact(broken_rule_names),
    }
    return (
        with_time_parameters(df, now)
        .withColumns(new_columns)
        .select(*df.columns, *new_columns)
    )


def _no_results() -> Column:
    return F.array().cast(f"array<{_RESULT_TYPE}>")


def _status(passed: Column, failure_status: str) -> Column:
    return F.when(passed, PASS).otherwise(failure_status)


def _cast_to_double(value: Column, data_type: DataType) -> Column:
    return (
        value if isinstance(data_type, BooleanType | NumericType) else F.lit(None)
    ).cast("double")


def _quoted_column(column: str) -> Column:
    """Reference a top-level column, backtick-quoting its name to escape special characters."""
    return F.col("`" + column.replace("`", "``") + "`")

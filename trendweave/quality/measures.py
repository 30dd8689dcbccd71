"""Aggregates used by quality checks, computed directly from rows or merged from daily partial states.

States are mergeable: counts and sums are added, minima and maxima are compared, and moments are combined
without catastrophic cancellation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


class Measures:
    """Aggregates over a table's rows."""

    def count(self, value: Column) -> Column:
        """Count the non-null values."""
        return F.count(value)

    def sum(self, value: Column) -> Column:
        return F.sum(value)

    def min(self, value: Column) -> Column:
        return F.min(value)

    def max(self, value: Column) -> Column:
        return F.max(value)

    def deviation(self, value: Column) -> Column:
        """Return the sample standard deviation."""
        return F.stddev_samp(value)

    def rows(self) -> Column:
        return self.count(F.lit(1))

    def count_if(self, condition: Column) -> Column:
        return self.count(F.when(condition, 1))

    def mean(self, value: Column) -> Column:
        return F.try_divide(self.sum(value).cast("double"), self.count(value))


class MergedMeasures(Measures):
    """Aggregates merged from daily states. Each call registers the partial aggregates it needs in ``states``."""

    def __init__(self):
        self.states: dict[str, Column] = {}
        self._names: dict[str, str] = {}

    def state(self, aggregate: Column) -> str:
        """Register a partial aggregate and return the name of its state column."""
        name = self._names.setdefault(repr(aggregate), f"state_{len(self._names)}")
        self.states[name] = aggregate
        return name

    def count(self, value: Column) -> Column:
        return F.expr(f"coalesce(sum({self.state(F.count(value))}), 0)")

    def sum(self, value: Column) -> Column:
        return F.sum(self.state(F.sum(value)))

    def min(self, value: Column) -> Column:
        return F.min(self.state(F.min(value)))

    def max(self, value: Column) -> Column:
        return F.max(self.state(F.max(value)))

    def deviation(self, value: Column) -> Column:
        """Return the sample standard deviation from the within-day and between-day sums of squares."""
        n, mean, variance = map(
            self.state, (F.count(value), F.avg(value.cast("double")), F.var_pop(value))
        )
        overall_mean = f"try_divide(sum({n} * {mean}), sum({n}))"
        daily_sum_sq = f"coalesce(day.{n} * (day.{variance} + pow(day.{mean} - {overall_mean}, 2)), 0)"
        sum_sq = f"aggregate(collect_list(struct({n}, {mean}, {variance})), 0D, (so_far, day) -> so_far + {daily_sum_sq})"
        return F.expr(f"if(sum({n}) > 1, sqrt({sum_sq} / (sum({n}) - 1)), NULL)")

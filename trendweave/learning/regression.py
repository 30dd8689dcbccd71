"""Ordinary least squares regression from covariances computed in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendweave.functions.logic import all_of
from trendweave.functions.statistics import TOLERANCE, clamp, has_variance
from trendweave.operators.relational import earliest_snapshot


def fit_least_squares(df: DataFrame, terms: Sequence[str], target: str) -> DataFrame:
    """Return ``coefficient``, ``row_count`` and ``r_squared`` for each ``term``, including the intercept.

    The input must not contain nulls. If the solution is not unique or the target is constant, the
    coefficients and ``r_squared`` are null, whereas Spark ML would pick one of the solutions.
    """
    columns = [*terms, target]
    num_columns = len(columns)
    target_index = len(terms)

    def get_cell(row: int, column: int) -> Column:
        return F.col(f"cell_{row}_{column}")

    linear_system = df.agg(
        F.count("*").alias("row_count"),
        all_of(has_variance(name) for name in columns).alias("solvable"),
        *(F.avg(name).alias(f"mean_{i}") for i, name in enumerate(columns)),
        *(F.var_pop(name).alias(f"variance_{i}") for i, name in enumerate(columns)),
        *(
            F.covar_pop(columns[min(i, j)], columns[max(i, j)]).alias(f"cell_{i}_{j}")
            for i in range(num_columns)
            for j in range(num_columns)
        ),
    )
    # Gauss-Jordan elimination leaves the slopes in the last column, above the residual variance.
    for pivot in range(target_index):
        updates = {
            "solvable": F.col("solvable")
            & (get_cell(pivot, pivot) > TOLERANCE * F.col(f"variance_{pivot}"))
        }
        for j in range(pivot + 1, num_columns):
            scaled = F.try_divide(get_cell(pivot, j), get_cell(pivot, pivot))
            for i in range(num_columns):
                updates[f"cell_{i}_{j}"] = (
                    scaled
                    if i == pivot
                    else get_cell(i, j) - get_cell(i, pivot) * scaled
                )
        linear_system = linear_system.withColumns(updates)

    slopes = {term: get_cell(i, target_index) for i, term in enumerate(terms)}
    intercept = F.col(f"mean_{target_index}") - sum(
        get_cell(i, target_index) * F.col(f"mean_{i}") for i in range(target_index)
    )
    coefficients = [
        F.struct(
            F.lit(term).alias("term"),
            F.when(F.col("solvable"), value).alias("coefficient"),
        )
        for term, value in {"intercept": intercept, **slopes}.items()
    ]
    r_squared = clamp(
        1
        - F.try_divide(
            get_cell(target_index, target_index), F.col(f"variance_{target_index}")
        ),
        0.0,
        1.0,
    )
    return linear_system.select(
        F.inline(F.array(*coefficients)),
        "row_count",
        F.when(F.col("solvable"), r_squared).alias("r_squared"),
    )


def engagement_regression(posts: DataFrame) -> DataFrame:
    """Regress log engagement at each post's earliest snapshot on the AI flag, sentiment and presence of a body."""
    engagement = F.greatest(
        F.col("score").cast("bigint") + F.col("num_comments"), F.lit(0)
    )
    terms = {
        "ai_related": F.col("ai_related").cast("double"),
        "sentiment": F.col("sentiment_score"),
        "has_body": F.coalesce(F.col("selftext") != "", F.lit(False)).cast("double"),
    }
    first_snapshots = earliest_snapshot(posts.withColumns(terms)).dropna(
        subset=["score", "num_comments"]
    )
    coefficients = fit_least_squares(
        first_snapshots.withColumn("target", F.log1p(engagement)), list(terms), "target"
    )
    return coefficients.withColumnRenamed("row_count", "post_count")

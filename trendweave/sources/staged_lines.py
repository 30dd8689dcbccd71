"""Parse CSV lines staged by external tools into a snapshot table's schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.feeds import Feed
from trendweave.functions.dates import utc_date
from trendweave.functions.logic import all_of
from trendweave.functions.parsing import parse_value
from trendweave.tables import conform_to_schema, to_ddl

GOOD, HEADER = "good", "header"

_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "misshapen"}


def parse_lines(lines_df: DataFrame, feed: Feed, now: datetime) -> DataFrame:
    """Parse each ``line`` into the feed's typed columns and add its validation result as ``verdict``.

    The verdict is ``good``, ``header`` or a rejection reason: ``null_line``, ``wrong_field_count``,
    ``empty_id``, or ``bad_<column>`` for the first column that fails to parse. Only empty fields are read
    as null, and values are not trimmed. ``extracted_at`` is ``staged_at``, falling back to ``now``.
    """
    column_names = [field.column for field in feed.fields]
    raw_values = {name: F.col("fields")[name] for name in column_names}
    verdict = (
        F.when(F.col("line").isNull(), "null_line")
        .when(
            (F.col("line") == "") | F.col("fields.misshapen").isNotNull(),
            "wrong_field_count",
        )
        .when(all_of(raw_values[name] == name for name in column_names), HEADER)
        .when(raw_values["id"].isNull(), "empty_id")
    )
    for name in column_names:
        verdict = verdict.when(
            raw_values[name].isNotNull() & F.col(name).isNull(), f"bad_{name}"
        )

    fields = F.from_csv(
        "line",
        to_ddl(dict.fromkeys([*column_names, "misshapen"], "string")),
        _CSV_OPTIONS,
    )
    extracted_at = F.coalesce("staged_at", F.lit(now))
    # The explode blocks predicate pushdown on the verdict, which would otherwise parse each line many times.
    return (
        lines_df.withColumn("fields", fields)
        .withColumns(
            {
                name: parse_value(raw_values[name], feed.table.columns[name])
                for name in column_names
            }
        )
        .withColumns({"extracted_at": extracted_at, "run_date": utc_date(extracted_at)})
        .withColumn("verdict", F.explode(F.array(verdict.otherwise(GOOD))))
        .drop("fields")
    )


def accepted_lines(parsed_df: DataFrame, feed: Feed, now: datetime) -> DataFrame:
    """Return the valid lines in the feed's table schema, with ``line_id`` as the first column."""
    return conform_to_schema(
        parsed_df.filter(F.col("verdict") == GOOD), feed.table, now, keep=("line_id",)
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines, excluding headers, with their rejection ``reason``."""
    rejected_df = parsed_df.filter(~F.col("verdict").isin(GOOD, HEADER))
    return rejected_df.select(
        "line_id", "run_date", F.col("verdict").alias("reason"), "line"
    )

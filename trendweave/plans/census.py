"""Warehouse profiling, used to verify an import or compare two warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.feeds import COINS, POSTS, REPOS
from trendweave.operators.relational import union_with_label
from trendweave.sources.warehouse import Warehouse
from trendweave.tables import WAREHOUSE_TABLES

# One column per feed that is updated by loads, so its sum serves as a checksum.
_CHECKSUM_COLUMNS = {POSTS: "score", REPOS: "stars", COINS: "market_cap_rank"}

# Row counts and the same checksums for clients that only see the published tables in their current database.
PUBLISHED_PROFILE_SQL = """
    SELECT :stage AS stage, * FROM (
        SELECT 'reddit_posts' AS table_name, count(*) AS row_count, count_if(ai_related) AS flagged_count,
               sum(score) AS measure_sum
        FROM reddit_posts
        UNION ALL
        SELECT 'github_repos', count(*), count_if(ai_related), sum(stars) FROM github_repos
        UNION ALL
        SELECT 'crypto_data', count(*), count_if(ai_related), sum(market_cap_rank) FROM crypto_data
        UNION ALL
        SELECT 'correlation_analysis', count(*),
               coalesce(sum(reddit_ai_posts_count + github_ai_repos_count + crypto_ai_projects_count), 0), NULL
        FROM correlation_analysis
        UNION ALL
        SELECT 'data_quality_metrics', count(*), NULL, NULL FROM data_quality_metrics
    )
"""


def profile_columns(warehouse: Warehouse) -> DataFrame:
    """Return the data type, row count and non-null count for each column of each table."""
    names = [table.name for table in WAREHOUSE_TABLES]
    return union_with_label(
        {name: _profile_table(warehouse.table(name)) for name in names}, "table_name"
    )


def profile_snapshots(warehouse: Warehouse) -> DataFrame:
    """Profile each snapshot table by day. ``row_count`` equals ``distinct_ids`` unless there are duplicates."""
    snapshots = {
        feed.table.name: warehouse.read(feed.table).select(
            "run_date",
            F.col("id").cast("string"),
            "ai_related",
            F.col(column).alias("measure"),
        )
        for feed, column in _CHECKSUM_COLUMNS.items()
    }
    return (
        union_with_label(snapshots, "table_name")
        .groupBy("table_name", "run_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_if("ai_related").alias("flagged_count"),
            F.sum("measure").alias("measure_sum"),
        )
    )


def count_stored_versions(warehouse: Warehouse, alias: str) -> DataFrame:
    """Count stored row versions, current or superseded, per snapshot table and day, in a column named ``alias``."""
    versions = {
        feed.table.name: warehouse.row_versions(feed.table).select("run_date")
        for feed in _CHECKSUM_COLUMNS
    }
    return (
        union_with_label(versions, "table_name")
        .groupBy("table_name", "run_date")
        .agg(F.count("*").alias(alias))
    )


def _profile_table(df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(name).alias("non_null_count"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))

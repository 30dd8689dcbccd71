"""Register warehouse tables in Spark's catalog, either by name for SQL access or temporarily for bucketing.

A published table is a view over a catalog table that covers all its part folders. The view filters on the
active parts, so a single ``ALTER VIEW`` switches readers from one load to the next. The view is pure
Spark SQL and does not depend on this library.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.operators.merge import INSERT_RANK, UPDATE_RANK, with_stored_ranks
from trendweave.sources.parts import CHANGES, PART, Part, days_with_changes
from trendweave.tables import Table, to_ddl

# Spark cannot bucket by a partition column, so bucketed tables store a copy of the date in their files.
_BUCKET_DATE = "bucket_date"
_FOLDER_GROUP = "folder_group"


def publish_table(
    spark: SparkSession, database: str, table: Table, folder: str, parts: Sequence[Part]
) -> None:
    """Publish the given parts of the table in ``folder`` as the view ``<database>.<table>``. Idempotent."""
    parts_table = f"`{validate_identifier(database)}`.`{table.name}_parts`"
    view = f"`{database}`.`{table.name}`"
    columns = f"{with_stored_ranks(table).stored_schema}, {PART} string"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {parts_table} ({columns}) USING parquet PARTITIONED BY ({table.partition}, {PART}) "
        f"LOCATION {_sql_string_literal(folder)} COMMENT {_sql_string_literal(folder)}"
    )
    if spark.catalog.getTable(parts_table).description != folder:
        raise ValueError(f"The database {database} already shows another warehouse")
    spark.sql(f"REPAIR TABLE {parts_table} SYNC PARTITIONS")
    # Replacing a view would drop it first, leaving it briefly unavailable.
    command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    spark.sql(f"{command} VIEW {view} AS {_rows(parts_table, table, parts)}")


def validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a name of letters, digits and underscores")
    return name


def bucket_id_expr(buckets: int) -> Column:
    """Return an expression for the bucket ID that ``write_bucketed`` assigns to a snapshot."""
    return F.pmod(F.hash("id", "run_date"), F.lit(buckets))


def write_bucketed(rows: DataFrame, folder: str, buckets: int) -> None:
    """Write snapshots partitioned by date and bucketed by key. Each task writes a file per date and bucket it holds."""
    with _temporary_table_name(rows.sparkSession) as name:
        writer = rows.withColumn(_BUCKET_DATE, F.col("run_date")).write.partitionBy(
            "run_date"
        )
        writer.bucketBy(buckets, "id", _BUCKET_DATE).sortBy("id").saveAsTable(
            name, "parquet", path=folder
        )


@contextmanager
def read_bucketed(
    spark: SparkSession,
    table: Table,
    root: str,
    groups: Sequence[Sequence[str]],
    buckets: int,
) -> Iterator[list[DataFrame]]:
    """Yield one bucketed DataFrame per group of folders under ``root``. Spark can join them without a shuffle."""
    columns = {
        _BUCKET_DATE if name == "run_date" else name: data_type
        for name, data_type in table.columns.items()
    }
    partition_specs = [
        f"PARTITION ({_FOLDER_GROUP} = {group_index}, {PART} = {part_index}) LOCATION {_sql_string_literal(folder)}"
        for group_index, folders in enumerate(groups)
        for part_index, folder in enumerate(folders)
    ]
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({to_ddl(columns)}) USING parquet PARTITIONED BY ({_FOLDER_GROUP} int, {PART} int) "
            f"CLUSTERED BY (id, {_BUCKET_DATE}) INTO {buckets} BUCKETS LOCATION {_sql_string_literal(root)}"
        )
        if partition_specs:
            spark.sql(f"ALTER TABLE {name} ADD {' '.join(partition_specs)}")
        df = spark.table(name).withColumnRenamed(_BUCKET_DATE, "run_date")
        yield [
            df.filter(F.col(_FOLDER_GROUP) == group_index).drop(_FOLDER_GROUP, PART)
            for group_index in range(len(groups))
        ]


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its files are not deleted."""
    name = f"trendweave_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _rows(parts_table: str, table: Table, parts: Sequence[Part]) -> str:
    """Build the table's merge-on-read query. On days with changes, only rows with affected keys are aggregated."""

    def build_from_clause(selected_parts: Iterable[Part]) -> str:
        names = ", ".join(
            f"'{part.day}/{part.name}'" if part.day else f"'{part.name}'"
            for part in selected_parts
        )
        return f"FROM {parts_table} WHERE concat_ws('/', string({table.partition}), {PART}) IN ({names or 'NULL'})"

    def build_merge_expr(column: str) -> str:
        # A null rank sorts lowest inside a struct, and ties keep the existing row.
        if column in table.refreshed:
            return f"max_by(`{column}`, struct({UPDATE_RANK}, NOT is_change))"
        return (
            f"`{column}`"
            if column in table.key
            else f"min_by(`{column}`, struct({INSERT_RANK}, is_change))"
        )

    changed_days = days_with_changes(parts)
    columns = ", ".join(f"`{column}`" for column in table.columns)
    unchanged_query = f"SELECT {columns} {build_from_clause(part for part in parts if part.day not in changed_days)}"
    if not changed_days:
        return unchanged_query
    base_from_clause = build_from_clause(
        part for part in parts if part.day in changed_days and part.kind != CHANGES
    )
    join_condition = " AND ".join(
        f"earlier.`{column}` <=> changes.`{column}`" for column in table.key
    )
    return f"""
        WITH earlier AS (SELECT *, false AS is_change {base_from_clause}),
             changes AS (SELECT *, true AS is_change {build_from_clause(part for part in parts if part.kind == CHANGES)})
        {unchanged_query}
        UNION ALL
        SELECT {columns} FROM earlier ANTI JOIN changes ON {join_condition}
        UNION ALL
        SELECT {", ".join(f"{build_merge_expr(column)} AS `{column}`" for column in table.columns)}
        FROM (SELECT * FROM earlier SEMI JOIN changes ON {join_condition} UNION ALL SELECT * FROM changes)
        GROUP BY {", ".join(f"`{column}`" for column in table.key)}
    """


def _sql_string_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"

"""The warehouse: a folder of date-partitioned Parquet tables; see ``parts`` for the layout.

A batch load rewrites only the affected partitions. A stream instead appends change parts, which are
merged on read until the partition is compacted. Each table supports one writer at a time and any
number of readers. External SQL clients read the tables through the catalog names registered by ``publish``.
"""

from __future__ import annotations

import json
import re
import threading
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendweave.operators.merge import (
    apply_changes,
    build_changes,
    combine_changes,
    merge_changes,
    with_stored_ranks,
)
from trendweave.operators.relational import one_row, union_all
from trendweave.runtime import scratch_folder
from trendweave.sources import catalog, parts
from trendweave.sources.files import FileSystemClient
from trendweave.sources.parts import ADDED, CHANGES, PART, WHOLE, Part
from trendweave.sources.user_functions import (
    UserFunction,
    find_referenced_names,
    resolve_function_dependencies,
)
from trendweave.tables import WAREHOUSE_TABLES, Table

SUPERSEDED_RETENTION = timedelta(hours=6)

# Stores a table's schema, so that the column types are known even when the table is empty.
_TABLE_DEFINITION_FILE = "_table.json"

_BUCKET_COLUMN = "stored_bucket"

# Compact a partition once it has the minimum number of change parts and they are larger than its base data,
# which bounds write amplification. Always compact once it reaches the maximum.
_MIN_CHANGE_PARTS, _MAX_CHANGE_PARTS = 4, 256

# Each merge task writes one file per date. Above this many dates, an extra shuffle avoids small files.
_MAX_DATES_PER_TASK = 16

# Temporary views and functions are session-scoped, so only one statement may bind names at a time.
_name_binding_lock = threading.RLock()


@dataclass(frozen=True)
class MergeCounts:
    """The number of keys a batch inserted and updated, and how many of those it flags as ``ai_related``."""

    inserted: int = 0
    updated: int = 0
    flagged: int = 0


class Warehouse:
    """The tables under ``root``, plus any attached external tables.

    Args:
        buckets: Number of key hash buckets per partition for newly created snapshot tables. Bucketing avoids
            shuffling existing rows during a merge. Aim for about 200 MB per bucket per day.
        keep_replaced: How long to retain a superseded partition version for in-flight readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int = 0,
        keep_replaced: timedelta = SUPERSEDED_RETENTION,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileSystemClient(spark)
        self._new_buckets = buckets
        self._keep_replaced = keep_replaced
        self._attached: dict[str, Callable[[], DataFrame]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, buckets: int = 0) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(spark, scratch_folder(spark, "warehouse"), buckets)

    @property
    def reports_folder(self) -> str:
        return f"{self.root}/_reports"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def attach(self, name: str, load_table: Callable[[], DataFrame]) -> None:
        """Register an external table by name. It is loaded lazily and never copied."""
        self._attached[name] = load_table

    def create(self, *tables: Table) -> None:
        """Create the tables if they do not exist."""
        for table in tables:
            if table.name in self._attached:
                raise ValueError(
                    f"{table.name} is attached from elsewhere and cannot be written"
                )
            if self._layout(table.name) is None:
                layout = {"columns": dict(table.columns), "partition": table.partition}
                layout |= {
                    "key": table.key,
                    "refreshed": table.refreshed,
                    "snapshots": table.snapshots,
                }
                layout |= {"buckets": self._new_buckets if table.snapshots else 0}
                self.files.write_new_text(
                    f"{self.path(table.name)}/{_TABLE_DEFINITION_FILE}",
                    json.dumps(layout, indent=2),
                )

    def exists(self, name: str) -> bool:
        return name in self._attached or self.files.exists(self.path(name))

    def names(self) -> list[str]:
        stored_names = (
            name
            for name in self.files.names_in(self.root)
            if re.fullmatch(r"[a-zA-Z]\w*", name)
        )
        return sorted({*stored_names, *self._attached})

    def definition(self, name: str) -> Table | None:
        """Return the definition of a table created here, or None for an attached table or user-added folder."""
        if name in self._attached or (layout := self._layout(name)) is None:
            return None
        del layout["buckets"]
        return next(
            (table for table in WAREHOUSE_TABLES if table.name == name),
            Table(name, **layout),
        )

    def parts(
        self, table: Table, partitions: Collection[date] | None = None
    ) -> list[Part]:
        """Return a table's active parts, optionally limited to ``partitions``."""
        return parts.get_active_parts(self._all_parts(table, partitions))

    def partitions(self, table: Table) -> set[date]:
        """Return a table's partition dates, including emptied ones. Only attached tables require a data scan."""
        if table.name in self._attached:
            return collect_partition_dates(self.read(table), table)
        return {part.day for part in self.parts(table) if part.day}

    def read(
        self, table: Table, partitions: Collection[date] | None = None
    ) -> DataFrame:
        """Read a table with its declared schema. If ``partitions`` is given, only those folders are listed."""
        if table.name in self._attached:
            base = self._attached[table.name]()
            return (
                base
                if partitions is None
                else base.filter(table.partition_column().isin(*partitions))
            )
        base, change_parts = _split_base_and_change_parts(self.parts(table, partitions))
        if not change_parts:
            return self._scan(table, base)
        changed_dates = parts.days_with_changes(change_parts)
        ranked_table = with_stored_ranks(table)
        existing_df = self._scan(
            ranked_table, [part for part in base if part.day in changed_dates]
        )
        merged_df = apply_changes(
            existing_df,
            combine_changes(self._scan(ranked_table, change_parts), table),
            table,
        )
        return self._scan(
            table, [part for part in base if part.day not in changed_dates]
        ).unionByName(merged_df)

    def row_versions(self, table: Table) -> DataFrame:
        """Read every row in a table's files, including superseded versions and pending changes."""
        return (
            self.spark.read.schema(table.stored_schema)
            .parquet(self.path(table.name))
            .select(*table.columns)
        )

    def greatest(self, table: Table, column: str) -> DataFrame:
        """Return the maximum of a numeric column in an append-only table, using only Parquet footer statistics."""
        session = self.spark.newSession()
        session.conf.set("spark.sql.sources.useV1SourceList", "")
        session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        return (
            session.read.schema(table.stored_schema)
            .parquet(self.path(table.name))
            .agg(F.max(column))
        )

    def stream(self, table: Table) -> DataFrame:
        """Read an append-only table, such as the quality log, as a stream."""
        reader = self.spark.readStream.schema(f"{table.stored_schema}, {PART} string")
        return reader.parquet(self.path(table.name)).select(*table.columns)

    def table(self, name: str) -> DataFrame:
        """Read any table by name, using its declared schema or inferring one for a user-added folder."""
        if name in self._attached:
            return self._attached[name]()
        table = self.definition(name)
        return self.read(table) if table else self.spark.read.parquet(self.path(name))

    def publish(self, database: str) -> None:
        """Register the five warehouse tables as ``<database>.<table>`` in the session catalog.

        After this, every writer to the warehouse refreshes the catalog entries as the last step of each write.
        """
        self.create(*WAREHOUSE_TABLES)
        for table in WAREHOUSE_TABLES:
            catalog.publish_table(
                self.spark, database, table, self._folder(table), self.parts(table)
            )
        self.files.make_folder(f"{self.root}/_published/{database}")

    def functions(self) -> dict[str, UserFunction]:
        """Return the UDFs defined in this warehouse, keyed by name."""
        definitions = self.files.read_latest(f"{self.root}/_functions") or []
        return {
            definition["name"]: UserFunction(**definition) for definition in definitions
        }

    def define(self, functions: Iterable[UserFunction]) -> None:
        """Persist UDFs for use in later SQL, rules and checks. If any fails to compile, none are saved."""
        all_functions = self.functions() | {
            function.name: function for function in functions
        }
        with self.names_bound(
            " ".join(f"{name}()" for name in all_functions), all_functions
        ):
            self.files.write_next(
                f"{self.root}/_functions",
                [asdict(function) for function in all_functions.values()],
            )

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run Spark SQL against the warehouse's tables and UDFs, binding each ``:name`` to its parameter value."""
        with self.names_bound(statement):
            return self.spark.sql(statement, args=dict(parameters or {}))

    @contextmanager
    def names_bound(
        self, sql: str, functions: Mapping[str, UserFunction] | None = None
    ) -> Iterator[None]:
        """Temporarily register the tables and UDFs referenced by ``sql`` for plans built inside the block.

        The session's existing views and functions are preserved.
        """
        required_functions = resolve_function_dependencies(
            sql, self.functions() if functions is None else functions
        )
        table_names = find_referenced_names(
            " ".join([sql, *(function.body for function in required_functions)]),
            self.names(),
        )
        tables = {name: self.table(name) for name in table_names}
        session_catalog = self.spark.catalog
        with ExitStack() as stack:
            if tables or required_functions:
                stack.enter_context(_name_binding_lock)
            for name, df in tables.items():
                if (
                    session_catalog.tableExists(name)
                    and session_catalog.getTable(name).isTemporary
                ):
                    stack.callback(self.spark.table(name).createTempView, name)
                stack.callback(session_catalog.dropTempView, name)
                df.createOrReplaceTempView(name)
            for function in required_functions:
                self.spark.sql(function.creation)
                stack.callback(
                    self.spark.sql, f"DROP TEMPORARY FUNCTION `{function.name}`"
                )
            yield

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        self.create(table)
        self._write(table, self._arranged(table, df), ADDED)

    def insert_missing(
        self, table: Table, df: DataFrame, partitions: Collection[date] | None = None
    ) -> None:
        """Insert only rows whose key is not in the table, so that reruns and resumed runs are idempotent.

        If given, ``partitions`` must cover all input rows, as existing keys are read only from those partitions.
        """
        if self.parts(table, partitions):
            df = df.join(self.read(table, partitions), list(table.key), "left_anti")
        self.append(table, df)

    def upsert(
        self,
        table: Table,
        batch_df: DataFrame,
        order_by: Sequence[str] = (),
        last_only: bool = False,
        partitions: Collection[date] | None = None,
        before_commit: Callable[[MergeCounts], None] = lambda counts: None,
    ) -> MergeCounts:
        """Upsert a batch with a single outer join, collecting counts during the write; see ``operators.merge.merge``.

        Args:
            partitions: The partitions affected by the batch. If omitted, the batch is read twice.
            before_commit: Called with the counts before readers can see the merge. A rerun after that point
                would produce different counts.
        """
        if table.snapshots and not order_by:
            raise ValueError(
                f"Records for {table.name} need an order, to be set against those that it has seen"
            )
        self.create(table)
        affected_dates = (
            collect_partition_dates(batch_df, table)
            if partitions is None
            else partitions
        )
        if not affected_dates:
            return MergeCounts()
        table, observation = _with_storage_columns(table), Observation()

        def get_counts() -> MergeCounts:
            return MergeCounts(*observation.get.values())

        with self._merge_sides(
            table, affected_dates, build_changes(batch_df, table, order_by, last_only)
        ) as join_pairs:
            merged_df = union_all(
                merge_changes(existing_df, changes_df, table)
                for existing_df, changes_df in join_pairs
            )
            if len(affected_dates) > _MAX_DATES_PER_TASK and not self._buckets(table):
                merged_df = _rebalance_by_date(table, merged_df)
            is_flagged = (
                F.col("change.ai_related")
                if "ai_related" in table.columns
                else F.lit(False)
            )
            count_conditions = (
                ~F.col("was_stored"),
                F.col("was_stored") & F.col("change").isNotNull(),
                is_flagged,
            )
            observed_df = merged_df.observe(
                observation, *map(F.count_if, count_conditions)
            )
            self._write(
                table,
                observed_df,
                WHOLE,
                affected_dates,
                lambda: before_commit(get_counts()),
            )
        return get_counts()

    def add_changes(self, table: Table, changes_df: DataFrame) -> None:
        """Append the output of ``build_changes`` for merge-on-read. Cost scales with batch size, not partition size.

        This is idempotent, so a failed writer can safely retry.
        """
        self.create(table)
        affected_dates = self._write(
            with_stored_ranks(table), _rebalance_by_date(table, changes_df), CHANGES
        )
        active_parts = self.parts(table, affected_dates)
        self.compact(
            table,
            [
                day
                for day in affected_dates
                if self._is_due([part for part in active_parts if part.day == day])
            ],
        )

    def compact(self, table: Table, partitions: Collection[date] | None = None) -> None:
        """Merge pending changes into the base data of ``partitions``, or of all partitions by default."""
        changed_dates = parts.days_with_changes(self.parts(table, partitions))
        self.rewrite(with_stored_ranks(table), changed_dates, lambda df: df)

    def rewrite(
        self,
        table: Table,
        partitions: Collection[date],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite partitions with ``transform`` applied to their rows. Each partition is replaced atomically."""
        self.create(table)
        if partitions:
            table = _with_storage_columns(table)
            self._write(
                table,
                self._arranged(table, transform(self.read(table, partitions))),
                WHOLE,
                partitions,
            )

    def expired(self, table: Table, retention: timedelta) -> list[str]:
        """Return folders superseded at least ``retention`` ago, plus staging folders left by incomplete writes.

        Only the table's writer may call this, since only it knows that no write is in progress.
        """
        all_parts = self._all_parts(table)
        cutoff = parts.next_stamp(all_parts) - retention / timedelta(milliseconds=1)
        expired_paths = [
            part.path
            for part, stamp in parts.get_superseded_stamps(all_parts).items()
            if stamp <= cutoff
        ]
        return expired_paths + self.files.matching(self._drafts_folder(table), "*")

    def free(self, table: Table, retention: timedelta) -> int:
        """Delete only the ``expired`` folders created by the current run, and return the number of bytes freed."""
        self._show_current_parts(table)
        return sum(map(self.files.remove_own, self.expired(table, retention)))

    def _layout(self, name: str) -> dict | None:
        if not self.files.exists(path := f"{self.path(name)}/{_TABLE_DEFINITION_FILE}"):
            return None
        if "buckets" not in (layout := json.loads(self.files.read_text(path))):
            raise ValueError(
                f"{self.path(name)} was written by version 0.1; import it into a new warehouse"
            )
        return layout

    def _buckets(self, table: Table) -> int:
        return self._layout(table.name)["buckets"] if table.snapshots else 0

    def _folder(self, table: Table) -> str:
        return self.files.qualified(self.path(table.name))

    def _drafts_folder(self, table: Table) -> str:
        return f"{self.root}/_drafts/{table.name}"

    def _all_parts(
        self, table: Table, partitions: Collection[date] | None = None
    ) -> list[Part]:
        if self._layout(table.name) is None:
            return []
        return parts.list_parts(
            self.files, self._folder(table), table.partition, partitions
        )

    def _scan(self, table: Table, selected_parts: Sequence[Part]) -> DataFrame:
        if not selected_parts:
            return one_row(
                self.spark, F.inline(F.lit(None).cast(f"array<struct<{table.schema}>>"))
            ).limit(0)
        reader = self.spark.read.schema(table.stored_schema).option(
            "basePath", selected_parts[0].table_folder
        )
        return table.own_columns(
            reader.parquet(*(part.path for part in selected_parts))
        )

    @contextmanager
    def _merge_sides(
        self, table: Table, partitions: Collection[date], changes_df: DataFrame
    ) -> Iterator[list[tuple[DataFrame, DataFrame]]]:
        """Yield (existing rows, changes) pairs that cover disjoint dates and can be joined independently.

        A bucketed join runs one task per bucket, however many dates it covers. Changes to a bucketed table
        are therefore staged with matching buckets and joined a few dates at a time, without shuffling existing rows.
        """
        if not (buckets := self._buckets(table)):
            yield [(self.read(table, partitions), changes_df)]
            return
        self.compact(table, partitions)
        with self.files.working_folder(self._drafts_folder(table)) as staging_folder:
            catalog.write_bucketed(
                self._arranged(table, changes_df), staging_folder, buckets
            )
            changed_dates = parts.list_partition_dates(
                self.files, staging_folder, table.partition
            )
            staged_paths = {
                f"{staging_folder}/{parts.partition_folder_name(table.partition, day)}": day
                for day in changed_dates
            }
            existing_paths = {
                part.path: part.day for part in self.parts(table, partitions)
            }
            max_partition_bytes = (
                self.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
            )
            groups = parts.group_folders_by_size(
                self.files, existing_paths | staged_paths, buckets * max_partition_bytes
            )
            existing_groups, staged_groups = (
                [[path for path in group if path in paths] for group in groups]
                for paths in (existing_paths, staged_paths)
            )
            with (
                catalog.read_bucketed(
                    self.spark, table, self._folder(table), existing_groups, buckets
                ) as existing_dfs,
                catalog.read_bucketed(
                    self.spark, table, staging_folder, staged_groups, buckets
                ) as staged_dfs,
            ):
                yield list(zip(existing_dfs, staged_dfs))

    def _arranged(self, table: Table, df: DataFrame) -> DataFrame:
        """Rebalance rows for writing, to bound task size and minimize the number of output files."""
        df = table.own_columns(df)
        buckets = self._buckets(table)
        if not buckets:
            return _rebalance_by_date(table, df)
        return _rebalance_by_date(
            table,
            df.withColumn(_BUCKET_COLUMN, catalog.bucket_id_expr(buckets)),
            _BUCKET_COLUMN,
        ).drop(_BUCKET_COLUMN)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        kind: str,
        overwrite_dates: Collection[date] = (),
        before_commit: Callable[[], None] = lambda: None,
    ) -> set[date]:
        """Write to a staging folder, then move each partition into the table as a new part. Return the dates written."""
        df = table.own_columns(df).withColumn(table.partition, table.partition_column())
        with self.files.working_folder(self._drafts_folder(table)) as staging_folder:
            if kind != CHANGES and (buckets := self._buckets(table)):
                catalog.write_bucketed(df, staging_folder, buckets)
            else:
                df.write.partitionBy(table.partition).parquet(
                    staging_folder, mode="append"
                )
            written_dates = parts.list_partition_dates(
                self.files, staging_folder, table.partition
            )
            # A row outside the expected partitions would overwrite an entire partition that was never read.
            if kind == WHOLE and not written_dates.issubset(overwrite_dates):
                raise ValueError(
                    f"A row for {table.name} lies outside the partitions being rewritten"
                )
            before_commit()
            existing_parts = self._all_parts(
                table, written_dates.union(overwrite_dates)
            )
            for emptied_date in {part.day for part in existing_parts} - written_dates:
                self.files.make_folder(
                    f"{staging_folder}/{parts.partition_folder_name(table.partition, emptied_date)}"
                )
                written_dates.add(emptied_date)
            folder = self._folder(table)
            stamp = parts.next_stamp(existing_parts)
            for day in written_dates:
                part = Part(folder, table.partition, day, stamp, kind)
                self.files.move(
                    f"{staging_folder}/{parts.partition_folder_name(table.partition, day)}",
                    part.path,
                )
        if kind == WHOLE:
            self.free(table, self._keep_replaced)
        else:
            self._show_current_parts(table)
        return written_dates

    def _show_current_parts(self, table: Table) -> None:
        for declared_table in (
            candidate for candidate in WAREHOUSE_TABLES if candidate.name == table.name
        ):
            for database in self.files.names_in(f"{self.root}/_published"):
                catalog.publish_table(
                    self.spark,
                    database,
                    declared_table,
                    self._folder(table),
                    self.parts(table),
                )

    def _is_due(self, partition_parts: Sequence[Part]) -> bool:
        base_parts, change_parts = _split_base_and_change_parts(partition_parts)
        if len(change_parts) < _MIN_CHANGE_PARTS:
            return False
        base_bytes, change_bytes = (
            sum(self.files.total_size(part.path) for part in group)
            for group in (base_parts, change_parts)
        )
        return change_bytes > base_bytes or len(change_parts) >= _MAX_CHANGE_PARTS


def collect_partition_dates(df: DataFrame, table: Table) -> set[date]:
    """Collect the distinct partition dates of ``table`` found in ``df``: at most one value per calendar day."""
    return {row[0] for row in df.select(table.partition_column()).distinct().collect()}


def _with_storage_columns(table: Table) -> Table:
    """Add rank columns to a snapshot table. Rewrites must preserve them, or a stale record could overwrite a newer one."""
    return with_stored_ranks(table) if table.snapshots else table


def _rebalance_by_date(table: Table, df: DataFrame, *extra_columns: str) -> DataFrame:
    """Rebalance by date, coalescing small partitions into one task and splitting large ones across several."""
    return df.withColumn(table.partition, table.partition_column()).hint(
        "rebalance", table.partition, *extra_columns
    )


def _split_base_and_change_parts(
    table_parts: Sequence[Part],
) -> tuple[list[Part], list[Part]]:
    return [part for part in table_parts if part.kind != CHANGES], [
        part for part in table_parts if part.kind == CHANGES
    ]

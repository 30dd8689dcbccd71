"""Incremental loading of landed responses into a warehouse in bounded batches, regardless of fetch time.

Each batch starts by writing a manifest of its files and commits by writing a receipt. A file listed in a
manifest is never picked up again, and the next run first resumes any manifest that has no receipt.
Merge counts are saved before the merge becomes visible, since a retry would find all of its keys stored.
As a result, every file is loaded and counted exactly once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.feeds import Feed
from trendweave.functions.dates import utc_date
from trendweave.runtime import checkpoint
from trendweave.sources.dataset import Dataset
from trendweave.sources.warehouse import MergeCounts, Warehouse, collect_partition_dates
from trendweave.tables import Table, to_ddl

FILES_PER_BATCH = 20_000

_FILE_COLUMNS = {"path": "string", "length": "bigint", "modified": "timestamp"}


@dataclass(frozen=True)
class FileBatch:
    """A batch of new or modified files, with their ``responses`` deduplicated against earlier batches."""

    number: int
    paths: list[str]
    responses: DataFrame


class IncrementalFileLoader:
    """One feed's way from a landing folder into a warehouse. No more than a batch's file names are ever collected."""

    def __init__(
        self,
        landing: Dataset,
        feed: Feed,
        warehouse: Warehouse,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        if files_per_batch < 1:
            raise ValueError("A batch must hold at least one file")
        self._landing = landing
        self._responses = feed.responses
        self._warehouse = warehouse
        self._files = warehouse.files
        self._files_per_batch = files_per_batch
        self._manifests = f"{warehouse.root}/_arrivals/{feed.responses.name}/manifests"
        self._counts = f"{warehouse.root}/_arrivals/{feed.responses.name}/counts"
        self._receipts = f"{warehouse.root}/_arrivals/{feed.responses.name}/receipts"
        self._taken = Table(
            f"_taken_{feed.responses.name}",
            {"request_seq": "bigint", "fetched_at": "timestamp", "batch": "int"},
            partition_value=lambda: utc_date("fetched_at"),
        )

    def batches(self) -> Iterator[FileBatch]:
        """Yield any interrupted batch, then new ones, oldest files first. Call ``settle`` on each before the next."""
        batch_number = self._files.count_matching(self._manifests, "*.parquet")
        if batch_number > self._files.count_matching(self._receipts, "*.json"):
            manifest_paths = self._files.read_table(self._manifest(batch_number))[
                "path"
            ].to_pylist()
            # A file that failed a strict run may have been removed since.
            yield self._batch(
                batch_number,
                [path for path in manifest_paths if self._files.exists(path)],
            )
        for listing_df in self._landing.listings(self._responses):
            for manifest in self._pages(listing_df):
                batch_number += 1
                self._files.write_new_table(self._manifest(batch_number), manifest)
                yield self._batch(batch_number, manifest["path"].to_pylist())

    def note_responses(self, batch: FileBatch) -> None:
        """Mark the batch's responses as processed so later batches skip redeliveries. Safe to call twice."""
        self._warehouse.append(
            self._taken, batch.responses.withColumn("batch", F.lit(batch.number))
        )

    def note_counts(self, batch: FileBatch, counts: MergeCounts) -> None:
        """Save the batch's merge counts, unless an earlier attempt already saved them."""
        if not self._files.exists(path := self._counts_of(batch)):
            self._files.write_new_text(path, json.dumps(asdict(counts)))

    def counts(self, batch: FileBatch) -> MergeCounts:
        """Return the first merge counts saved for the batch, or zeros if it had nothing to merge."""
        if not self._files.exists(path := self._counts_of(batch)):
            return MergeCounts()
        return MergeCounts(**json.loads(self._files.read_text(path)))

    def settle(self, batch: FileBatch, run_number: int, receipt: Mapping) -> None:
        """Commit a batch by writing its receipt. Call after its responses are marked as processed and merged."""
        self._files.write_new_text(
            f"{self._receipts}/{run_number}-{batch.number}.json", json.dumps(receipt)
        )

    def receipts(self, run_number: int) -> list[dict]:
        """Return the batch receipts for a run, including those from its earlier attempts."""
        paths = self._files.matching(self._receipts, f"{run_number}-*.json")
        return [json.loads(self._files.read_text(path)) for path in paths]

    def _pages(self, listing_df: DataFrame) -> Iterator[pa.Table]:
        """Yield pages of files not in any manifest, oldest first. A backlog is checkpointed to avoid relisting."""
        backlog_df = None
        while True:
            pending_df = self._unlisted(
                listing_df if backlog_df is None else backlog_df
            )
            if len(
                page := pending_df.orderBy("modified", "path")
                .limit(self._files_per_batch)
                .toArrow()
            ):
                yield page
            if len(page) < self._files_per_batch:
                return
            backlog_df = checkpoint(pending_df) if backlog_df is None else backlog_df

    def _manifest(self, batch_number: int) -> str:
        return f"{self._manifests}/{batch_number:09}.parquet"

    def _counts_of(self, batch: FileBatch) -> str:
        return f"{self._counts}/{batch.number}.json"

    def _unlisted(self, files_df: DataFrame) -> DataFrame:
        if not self._files.exists(self._manifests):
            return files_df
        manifests_df = self._warehouse.spark.read.schema(to_ddl(_FILE_COLUMNS)).parquet(
            self._manifests, pathGlobFilter="*.parquet"
        )
        return files_df.join(manifests_df, list(_FILE_COLUMNS), "left_anti")

    def _batch(self, batch_number: int, paths: list[str]) -> FileBatch:
        responses_df = self._landing.read_files(self._responses, paths)
        if batch_number > 1:
            processed_df = self._warehouse.read(
                self._taken, collect_partition_dates(responses_df, self._taken)
            )
            responses_df = responses_df.join(
                processed_df.filter(F.col("batch") < batch_number),
                "request_seq",
                "left_anti",
            )
        return FileBatch(batch_number, paths, responses_df)

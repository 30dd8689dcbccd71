"""A folder of input tables: landed responses, exported history and lookup tables."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from copy import copy
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.feeds import FEEDS, RESPONSE_COLUMNS, Feed, Snapshots
from trendweave.functions.dates import in_date_range
from trendweave.operators.relevance import KeywordRules
from trendweave.operators.sentiment import SentimentScorer
from trendweave.sources.files import FileSystemClient
from trendweave.sources.lexicon import default_lexicon
from trendweave.sources.payloads import read_response_files
from trendweave.sources.summaries import read_by_load_date
from trendweave.sources.warehouse import Warehouse
from trendweave.tables import LEXICON, Table

logger = logging.getLogger(__name__)

MAX_BYTES_PER_BATCH = 256 * 2**30
_MIN_BYTES_PER_TASK = 128 * 2**10
_FOLDERS_PER_LISTING = 32


class Dataset:
    """Tables stored as ``<folder>/<name>.parquet`` (a file or a folder) and read with explicit schemas.

    Responses may instead be stored one per file in a ``<name>.json`` folder; see ``read_response_files``.
    Exported snapshots have no relevance flag or sentiment score, so these are added on read. The folder
    may also be a warehouse, in which case its stored flags and scores are used unchanged.

    Args:
        scorer: Sentiment scorer for posts. Overrides the folder's lexicon.
        keywords: Rules for flagging rows. Overrides the built-in keywords.
        max_bytes_per_batch: Size limit for each streaming micro-batch. Remaining files wait for the next batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorer: SentimentScorer | None = None,
        keywords: KeywordRules = KeywordRules(),
        max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.keywords = keywords
        self._scorer = scorer
        self._max_bytes_per_batch = max_bytes_per_batch
        self._files = FileSystemClient(spark)
        self._as_warehouse = Warehouse(spark, folder)
        self._load_days: tuple[date, date | None] | None = None

    def with_rules(self, scorer: SentimentScorer, keywords: KeywordRules) -> Dataset:
        """Return a dataset over the same folder with the given scorer and keyword rules."""
        return Dataset(
            self.spark, self.folder, scorer, keywords, self._max_bytes_per_batch
        )

    def loaded_on(self, first: date, last: date | None = None) -> Dataset:
        """Return a copy that filters snapshot rows to a load date or date range; see ``read_by_load_date``."""
        filtered_dataset = copy(self)
        filtered_dataset._load_days = first, last
        return filtered_dataset

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return (
            self._is_exported(table)
            or self._is_raw(table)
            or self._as_warehouse.exists(table.name)
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table as stored, without enrichment."""
        if self._is_raw(table):
            return read_response_files(self.spark.read, self._raw_path(table))
        date_range = self._load_days if table.snapshots else None
        if not self._is_exported(table) and self._as_warehouse.definition(table.name):
            return (
                read_by_load_date(self._as_warehouse, table, *date_range)
                if date_range
                else self._as_warehouse.read(table)
            )
        use_warehouse_path = not self._is_exported(table) and self._as_warehouse.exists(
            table.name
        )
        path = (
            self._as_warehouse.path(table.name)
            if use_warehouse_path
            else self.path(table)
        )
        df = self._shared_out(
            self.spark.read.schema(table.exported_schema).parquet(path), table
        )
        return (
            df.filter(in_date_range("extracted_at", *date_range)) if date_range else df
        )

    def listings(self, table: Table) -> Iterator[DataFrame]:
        """Yield DataFrames of the ``path``, ``length`` and ``modified`` time of a table's files, without opening them.

        Spark holds file listings in memory, so a table partitioned into folders like ``landed=2024-01-30``
        is listed a few partitions at a time.
        """
        location = self._raw_path(table) if self._is_raw(table) else self.path(table)
        folders = self._files.matching(location, "[^_.]*=*")
        if not folders or len(folders) != self._files.count_matching(
            location, "[^_.]*"
        ):
            folders = [location]
        for start in range(0, len(folders), _FOLDERS_PER_LISTING):
            files_df = self.spark.read.load(
                folders[start:][:_FOLDERS_PER_LISTING],
                "binaryFile",
                recursiveFileLookup=True,
            )
            yield files_df.select(
                "path", "length", F.col("modificationTime").alias("modified")
            )

    def read_files(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Read a subset of the files returned by ``listings``."""
        if self._is_raw(table):
            return read_response_files(self.spark.read, list(paths))
        return self._shared_out(
            self.spark.read.schema(table.exported_schema).parquet(*paths), table
        )

    def stream(self, table: Table) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        if not self._files.exists(self.folder):
            raise FileNotFoundError(f"There is no folder {self.folder} to watch")
        # Files moved into the folder keep their original modification time and must not be skipped as too old.
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=self._max_bytes_per_batch, maxFileAge="36500d"
        )
        if self._is_raw(table):
            return read_response_files(reader, self._raw_path(table))
        # A glob pattern lets the path refer to a single file, or to one that does not exist yet.
        pattern = f"{self.folder}/{{{table.name}}}.parquet"
        return self._shared_out(
            reader.schema(table.exported_schema).parquet(pattern), table
        )

    @property
    def scorer(self) -> SentimentScorer:
        """The sentiment scorer. By default it uses the folder's lexicon, falling back to the built-in one."""
        if self._scorer is None:
            self._scorer = SentimentScorer.of(self._lexicon())
        return self._scorer

    def scored(self, posts: DataFrame, flagged_only: bool = False) -> DataFrame:
        """Add ``sentiment_score`` to ``posts`` if missing. Scoring is the most expensive step, so filter first."""
        if "sentiment_score" in posts.columns:
            return posts
        return self.scorer.score(
            posts, only=F.col("ai_related") if flagged_only else None
        )

    def snapshot(self, feed: Feed, scored: bool = False) -> DataFrame:
        """Read a feed's snapshots with ``ai_related`` and, optionally for posts, ``sentiment_score``."""
        df = self.read(feed.table)
        if "ai_related" not in df.columns:
            df = self.keywords.flag(df, feed)
        return self.scored(df) if scored and feed.scored else df

    def snapshots(self, scored: bool = False) -> Snapshots:
        return {feed: self.snapshot(feed, scored) for feed in FEEDS}

    def with_flagged_posts_scored(self) -> Snapshots:
        """Read all feeds' snapshots, scoring only flagged posts, for metrics that ignore other posts' sentiment."""
        return {
            feed: self.scored(df, True) if feed.scored else df
            for feed, df in self.snapshots().items()
        }

    def as_stored(self) -> Snapshots:
        """Read all feeds' snapshots without enrichment."""
        return {feed: self.read(feed.table) for feed in FEEDS}

    def by_name(self, *tables: Table) -> dict[str, DataFrame]:
        return {table.name: self.read(table) for table in tables}

    def _shared_out(self, rows: DataFrame, table: Table) -> DataFrame:
        """Repartition a single-file table for parallel parsing, since it may be one row group read by one task.

        A table stored as a folder of files is already read in parallel and is never repartitioned here.
        """
        file_size = self._files.file_size(self.path(table)) if table.unparsed else 0
        num_partitions = min(
            self.spark.sparkContext.defaultParallelism, file_size // _MIN_BYTES_PER_TASK
        )
        return rows.repartition(num_partitions) if num_partitions > 1 else rows

    def _is_exported(self, table: Table) -> bool:
        return self._files.exists(self.path(table))

    def _is_raw(self, table: Table) -> bool:
        return table.columns == RESPONSE_COLUMNS and self._files.exists(
            self._raw_path(table)
        )

    def _raw_path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.json"

    def _lexicon(self) -> DataFrame:
        if self.has(LEXICON):
            return self.read(LEXICON)
        logger.warning(
            "%s has no %s; using the built-in lexicon", self.folder, LEXICON.name
        )
        return default_lexicon(self.spark)

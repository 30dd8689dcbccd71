"""How the operators hand Arrow batches to Python tasks, and how they join short lists to wide tables."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.runtime import ship_package

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 4 * 2**20
MAX_BROADCAST_BYTES = 16 * 2**20

_INFERENCE_CHUNK_BYTES = 2**20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_tasks(spark: SparkSession) -> None:
    """Ship this package, and have Spark send batches no larger than a chunk, unless the session sets their size.

    By default a batch holds up to 64 MB, of which both the JVM and Python keep several copies off the heap.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        # A batch ends with the row that passes the limit, so leave room for that row.
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, CHUNK_BYTES * 31 // 32)


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """``mapInArrow`` after ``prepare_tasks``."""

    def mapped(batches: Batches) -> Batches:
        yield from work(batches)
        _release_memory()

    prepare_tasks(rows.sparkSession)
    return rows.mapInArrow(mapped, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """``applyInArrow`` likewise. A group is held in memory, so the caller must have bounded its size."""
    prepare_tasks(rows.sparkSession)
    return rows.groupBy(*keys).applyInArrow(lambda table: work(table), schema)


def stream_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[Batches], Batches],
    schema: str,
) -> DataFrame:
    """``applyInArrow`` for groups of any size, which ``work`` gets a batch at a time."""

    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return work(batches)

    prepare_tasks(rows.sparkSession)
    return rows.groupBy(*keys).applyInArrow(streamed, schema)


def apply_text_udf(
    text: Column | str, judge: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """A column of what ``judge``, a method of a model of bounded size, makes of each chunk of texts."""
    spark = SparkSession.active()
    prepare_tasks(spark)
    shared = spark.sparkContext.broadcast(judge)

    def in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    shared.value(texts[span])
                    for span in slice_texts(texts, _INFERENCE_CHUNK_BYTES)
                ]
            )
        _release_memory()

    in_chunks.__name__ = judge.__name__
    return F.arrow_udf(in_chunks, result_type)(text_or_empty(text))


def _release_memory() -> None:
    """Hand freed memory back as a task ends. Workers are reused, and the next task may need another allocator's."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Have Spark free the shuffle files of each action in the block as it ends, and not at some later collection."""
    before = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, before)


def text_or_empty(text: Column | str) -> Column:
    """A text that Arrow's kernels accept: null is empty, and broken UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def get_column_type(rows: DataFrame, column: str) -> str:
    return rows.schema[column].dataType.simpleString()


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a run of items into spans whose sizes fit ``budget``. A larger item is a span by itself."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + budget, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, budget: int = CHUNK_BYTES) -> Iterator[slice]:
    """Spans of whole texts of about ``budget`` bytes, which is what bounds a task's working memory."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), budget)


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], budget: int = CHUNK_BYTES
) -> Batches:
    """The batches cut by ``text_spans`` of their ``text`` column."""
    for batch in batches:
        for span in slice_texts(batch["text"], budget):
            yield batch[span]


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each of the consecutive runs of these lengths, for whole numbers. An empty run gives 0."""
    return np.diff(offsets_of(values)[offsets_of(lengths)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes ``start .. start + length - 1`` of all runs, one after another."""
    offsets = offsets_of(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets_of(lengths), pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists, one after another, and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Mark checkpointed ``rows`` for a broadcast join if they measure at most ``max_bytes``.

    Larger ones are joined by a shuffle, in which adaptive execution splits hot keys.
    """
    size = rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return (
        F.broadcast(rows) if size <= max_bytes else rows.hint("rebalance").hint("merge")
    )

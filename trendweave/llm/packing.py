"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

See Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
"""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendweave.llm.tasks import (
    Batches,
    map_batches,
    offsets_of,
    concat_ranges,
    chunk_text_batches,
    text_or_empty,
    get_column_type,
)
from trendweave.llm.tokenizing import Encoder, encoder_for

MAX_OPEN_BINS = 256

_ID_TYPE = np.dtype("<u4")
_SEQUENCE_BITS = 36


class BestFit:
    """Online bin packer that assigns each item to the open bin with the least free space that fits it.

    Bit f of a bitset is set if some open bin has f units free, so the best fit is the lowest set bit at or above
    the item's size. If a new bin is needed while ``open_bins`` bins are open, the fullest one is closed.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._vacancies = open_bins
        self._free_sizes = 0
        self._bins_by_free: dict[int, list[int]] = {}
        self.bins_used = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin, and return the bin id and the item's offset in that bin."""
        if fit_mask := self._free_sizes >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if not self._vacancies:
                self._take(_lowest_set_bit(self._free_sizes))
            free_space = self._capacity
            bin_id = self.bins_used
            self.bins_used += 1
        if remaining := free_space - size:
            self._bins_by_free.setdefault(remaining, []).append(bin_id)
            self._free_sizes |= 1 << remaining
            self._vacancies -= 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._free_sizes ^= 1 << free_space
        self._vacancies += 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = 2_048,
    end_id: int = 0,
    open_bins: int = MAX_OPEN_BINS,
    by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each and pack them into sequences of ``capacity`` tokens.

    Only documents longer than a sequence are split. Returns one row per piece: the id, ``piece`` (zero-based),
    ``start`` in its document, ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``sequence_id`` and ``offset`` in that sequence.

    Each partition is packed in one pass, with no shuffle or lookahead: each piece is permanently assigned
    to one of at most ``open_bins`` open sequences before the next is seen. The layout therefore depends on input
    order, so pass rows read from files or a checkpoint to keep task retries deterministic.

    Null or empty text yields only ``end_id``. Duplicate rows are packed separately, and null ids are
    preserved. Ties between equally full sequences go to the most recently updated. Empty input yields no rows.

    Args:
        tokenizer_file: A ``tokenizers`` JSON file. It only needs to be readable on the driver.
        by_word: Encode each distinct word once; see ``WordEncoder``.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    input_df = documents.select(
        F.col(id_column).alias("id"),
        text_or_empty(text_column).alias("text"),
        F.spark_partition_id().alias("part"),
    )
    pack_fn = partial(
        _pack_partition,
        definition=definition,
        by_word=by_word,
        capacity=capacity,
        end_id=end_id,
        open_bins=open_bins,
    )
    schema = f"id {get_column_type(input_df, 'id')}, part int, piece int, length long, ids binary, bin long, offset long"
    return map_batches(input_df, pack_fn, schema).select(
        F.col("id").alias(id_column),
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        "length",
        "ids",
        (F.shiftleft(F.col("part").cast("long"), _SEQUENCE_BITS) + F.col("bin")).alias(
            "sequence_id"
        ),
        "offset",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, the concatenated ``ids`` and the start ``offsets`` of its pieces."""
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return grouped_df.select(
        "sequence_id", token_ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _pack_partition(
    batches: Batches,
    definition: Broadcast,
    by_word: bool,
    capacity: int,
    end_id: int,
    open_bins: int,
) -> Batches:
    packer = BestFit(capacity, open_bins)
    encoder = encoder_for(definition.value, by_word)
    for chunk in chunk_text_batches(batches):
        pieces = _tokenize_and_split(chunk, encoder, capacity, end_id)
        bin_ids, offsets = zip(*map(packer.place, pieces["length"].to_numpy().tolist()))
        yield pieces.append_column("bin", pa.array(bin_ids)).append_column(
            "offset", pa.array(offsets)
        )


def _tokenize_and_split(
    chunk: pa.RecordBatch, encoder: Encoder, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids, token_counts = encoder.encode(chunk["text"])
    ids = np.insert(ids, np.cumsum(token_counts), end_id).astype(_ID_TYPE, copy=False)
    token_counts = token_counts + 1
    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(capacity, token_counts[doc_indices] - piece_indices * capacity)
    byte_offsets = (offsets_of(lengths) * _ID_TYPE.itemsize).astype(np.int32)
    return pa.record_batch(
        {
            "id": chunk["id"].take(doc_indices),
            "part": chunk["part"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(lengths),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
            ),
        }
    )

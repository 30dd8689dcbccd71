"""One shard of an n-gram model, stored as a trie of Elias-Fano sequences and 8-bit quantised probabilities.

Level k has one node per (k+1)-gram, in sorted order. ``pointers`` holds the child range of each node
in the previous level. ``words`` holds word ids relative to their context: each range is offset by the
last value before it, so the whole level is non-decreasing. See Pibiri and Venturini,
"Efficient Data Structures for Massive N-Gram Datasets" (SIGIR 2017).

Probabilities use interpolated absolute discounting: P(w | h) = share(h w) + backoff(h) P(w | h'),
where share is the discounted probability and h' is h without its first word.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs

from trendweave.llm import elias_fano
from trendweave.llm.elias_fano import EliasFano
from trendweave.llm.sorting import find_runs, stable_sort
from trendweave.llm.tasks import offsets_of

# Codebook from byte to probability: 1 down to 1e-16, then 0. Log-scale resolution is finest at high probabilities.
PROBABILITIES = np.append(10 ** (-16 * np.linspace(0, 1, 255) ** 2), 0)
CERTAIN, IMPOSSIBLE = 0, 255

_NO_NODE = -1


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map each probability to the nearest one-byte code on a logarithmic scale."""
    bin_edges = np.sqrt(PROBABILITIES[:-1] * PROBABILITIES[1:])
    return np.searchsorted(-bin_edges, -probabilities, side="right").astype(np.uint8)


class SparseBytes:
    """A sparse byte array, stored as a bitmap, the most common value and the values that differ from it.

    Many values are identical because most contexts occur only once.
    """

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        fill_value = np.bincount(values).argmax().astype(np.uint8)
        parts = (
            np.int64(len(values)),
            np.packbits(values != fill_value),
            fill_value,
            values[values != fill_value],
        )
        return b"".join(part.tobytes() for part in parts)

    def __init__(self, buffer):
        bitmap_size = -(-np.frombuffer(buffer, np.int64, count=1)[0] // 8)
        bitmap, self._values = np.split(
            np.frombuffer(buffer, np.uint8, offset=8), [bitmap_size]
        )
        is_stored = np.unpackbits(bitmap)
        self._ranks = np.cumsum(is_stored, dtype=np.int32) * is_stored

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._values[self._ranks[positions]]


@dataclass(frozen=True)
class Shard:
    """A trie's serialized ``sections``, and the count mass ``freed`` per hot word by discounting this shard's bigrams."""

    sections: dict[str, bytes]
    freed: np.ndarray


def build_trie(
    ngrams: np.ndarray,
    counts: np.ndarray,
    num_frequent: int,
    hot_counts: np.ndarray,
    discounts: Sequence[float],
) -> Shard:
    """Build a trie of the n-grams and all their prefixes.

    Args:
        ngrams: Word ids of shape (order, n). The top ``num_frequent`` words use their rank; all other ids are negative.
        counts: Occurrence count of each n-gram. The input may contain duplicate n-grams.
        hot_counts: Corpus-wide counts of the hot words, the few top-ranked words whose n-grams are spread across
            all shards. For any other first word in this shard, all of its n-grams are co-located here.
        discounts: The discount for a count of 1, 2, and so on. The last one applies to all higher counts.
    """
    rare_ids = np.sort(pd.unique(ngrams[ngrams < 0]))
    vocab_size = num_frequent + len(rare_ids)
    shard = Shard(
        {"frequent": np.int64(num_frequent).tobytes(), "rare": rare_ids.tobytes()},
        np.zeros(len(hot_counts)),
    )
    if not len(counts):
        return shard
    nodes = np.zeros(len(counts), np.int64)
    context_counts = np.ones(1)
    rare_index = pd.Index(rare_ids)
    for level, ids in enumerate(ngrams):
        keys, sort_order = stable_sort(
            nodes * vocab_size + _to_local_ids(ids, num_frequent, rare_index)
        )
        starts, nodes = find_runs(keys, sort_order)
        parents, words = np.divmod(keys.take(starts), vocab_size)
        node_counts = np.bincount(nodes, counts).astype(np.int64)
        pointers = offsets_of(np.bincount(parents))
        shard.sections[f"pointers{level}"] = elias_fano.encode(pointers)
        shard.sections[f"words{level}"] = elias_fano.encode(
            words + offsets_of(words[pointers[1:] - 1])[parents]
        )
        if level == 0:
            hot_ids = words[words < len(hot_counts)]
            shard.sections["counts"] = elias_fano.encode(
                offsets_of(node_counts * (words >= num_frequent))
            )
            node_counts[: len(hot_ids)] = hot_counts[hot_ids]
        else:
            node_discounts = np.asarray(discounts)[
                np.minimum(node_counts, len(discounts)) - 1
            ]
            backoff_mass = np.bincount(parents, node_discounts)
            discounted_probs = quantise(
                (node_counts - node_discounts) / context_counts[parents]
            )
            backoffs = quantise(backoff_mass / context_counts)
            if level == 1:
                # A hot word's backoff weight depends on all shards, so it is aggregated and applied elsewhere.
                shard.freed[hot_ids], backoffs[: len(hot_ids)] = (
                    backoff_mass[: len(hot_ids)],
                    CERTAIN,
                )
            shard.sections[f"shares{level}"] = SparseBytes.encode(discounted_probs)
            shard.sections[f"backoffs{level - 1}"] = SparseBytes.encode(backoffs)
        context_counts = node_counts
    return shard


def _to_local_ids(
    ids: np.ndarray, num_frequent: int, rare_index: pd.Index
) -> np.ndarray:
    """Map word ids to dense local ids: frequent words, then the shard's rare words, then one id for unknown words."""
    local_ids = ids.copy()
    rare_positions = np.flatnonzero(ids < 0)
    rare_codes = rare_index.get_indexer(ids[rare_positions])
    local_ids[rare_positions] = num_frequent + np.where(
        rare_codes < 0, len(rare_index), rare_codes
    )
    return local_ids


def write(shard: Shard, uri: str) -> None:
    """Write the sections as a single-row Arrow file. The write is atomic, so task retries are safe."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    batch = pa.record_batch(
        {
            name: pa.array([content], pa.large_binary())
            for name, content in shard.sections.items()
        }
    )
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


class Trie:
    """Reader for a stored shard. Local files are memory-mapped; object store files are downloaded in full."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_filesystem(uri)
        with (
            pa.memory_map(path)
            if filesystem.type_name == "local"
            else filesystem.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        sections = {name: batch[name][0].as_buffer() for name in batch.column_names}
        self._frequent = int(np.frombuffer(sections.pop("frequent"), np.int64)[0])
        self._rare = pd.Index(np.frombuffer(sections.pop("rare"), np.int64))
        self._levels = {
            name: (
                SparseBytes(content)
                if name.startswith(("shares", "backoffs"))
                else EliasFano(content)
            )
            for name, content in sections.items()
        }

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the statistics of each n-gram and its prefixes, in the layout of ``unseen_ngram_stats``."""
        order, num_ngrams = ngrams.shape
        stats = unseen_ngram_stats(order, num_ngrams)
        if not self._levels:
            return stats
        # Routed n-grams arrive in runs with the same first word. Adjacent n-grams with a common prefix share one search.
        nodes = np.zeros(1, np.int64)
        prefix_ids = np.zeros(num_ngrams, np.int64)
        is_run_start = np.arange(num_ngrams) == 0
        for level, ids in enumerate(ngrams):
            is_run_start[1:] |= ids[1:] != ids[:-1]
            run_starts = np.flatnonzero(is_run_start)
            local_ids = _to_local_ids(ids.take(run_starts), self._frequent, self._rare)
            nodes = self._descend(level, nodes, prefix_ids.take(run_starts), local_ids)
            prefix_ids = np.cumsum(is_run_start) - 1
            for row, values in self._facts_of(level, np.maximum(nodes, 0)).items():
                stats[row] = np.where(nodes == _NO_NODE, stats[row, :1], values).take(
                    prefix_ids
                )
        return stats

    def _descend(
        self,
        level: int,
        parent_nodes: np.ndarray,
        parent_idx: np.ndarray,
        local_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the child node for each word, or ``_NO_NODE``. ``parent_idx`` locates its parent in ``parent_nodes``."""
        pointers = self._levels[f"pointers{level}"]
        words = self._levels[f"words{level}"]
        # A ``_NO_NODE`` parent yields an empty range.
        starts = pointers[np.maximum(parent_nodes, 0)]
        stops = pointers[parent_nodes + 1]
        bases = words[np.maximum(starts - 1, 0)] * (starts > 0)
        targets = local_ids + bases.take(parent_idx)
        starts = starts.take(parent_idx)
        stops = stops.take(parent_idx)
        positions = words.successors(targets, starts, stops)
        found = (positions < stops) & (
            words[np.minimum(positions, len(words) - 1)] == targets
        )
        return np.where(found, positions, _NO_NODE)

    def _facts_of(self, level: int, nodes: np.ndarray) -> dict[int, np.ndarray]:
        """Return the stored statistics of the given nodes of a level, keyed by their row in ``unseen_ngram_stats``."""
        if level == 0:
            stats = {
                0: self._levels["counts"][nodes + 1] - self._levels["counts"][nodes]
            }
        else:
            stats = {2 * level: self._levels[f"shares{level}"][nodes]}
        if f"backoffs{level}" in self._levels:
            stats[2 * level + 1] = self._levels[f"backoffs{level}"][nodes]
        return stats


def unseen_ngram_stats(order: int, num_ngrams: int) -> np.ndarray:
    """Return the default statistics for ``num_ngrams`` unseen n-grams, one per column.

    Row 0 is the first word's count if that word is rare. Row 2k + 1 is the quantised backoff weight of the
    first k + 1 words, and row 2k (k > 0) is their quantised discounted probability.
    """
    stats = np.full((2 * order - 1, num_ngrams), CERTAIN, np.int64)
    stats[0], stats[2::2] = 0, IMPOSSIBLE
    return stats

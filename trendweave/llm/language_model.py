"""A corpus-wide n-gram language model, stored as sharded Elias-Fano tries on shared storage.

All n-grams are counted, with no pruning. The model does not need to fit on one machine: shard size is
fixed and the shard count grows with the corpus. Scoring routes n-grams to their shards to look up their
probabilities. Only a bounded table of the most frequent words is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from trendweave.llm import ngram_trie
from trendweave.llm.ngram_messages import (
    END,
    START,
    ShardLayout,
    RoutedNgrams,
    distinct,
    pack,
    pack_ngrams,
    hash_tokens,
    unpack,
    unpack_ngrams,
)
from trendweave.llm.ngram_trie import PROBABILITIES, Trie, quantise
from trendweave.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    offsets_of,
    shuffles_released,
    slice_by_size,
    stream_groups,
    chunk_text_batches,
    text_or_empty,
)
from trendweave.runtime import checkpoint, scratch_folder
from trendweave.sources.files import FileSystemClient

_ADDITIVE_COUNT = 0.1
_LOOKUP_BATCH_SIZE = 2**16
_MAX_UNMERGED_COUNTS = 2**21
_NGRAMS_PER_MESSAGE_GROUP = 2**19
_SHARDS_PER_TASK = 4
# To avoid skew, a word's n-grams are spread across all shards if they would exceed this fraction of one shard.
_SPREAD_THRESHOLD = 1 / 16
_MESSAGE_SCHEMA = "shard long, chunk long, digest long, size long, body binary, ids array<long>, lengths binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("shard", "chunk", "digest", "size"), pa.int64())
    | {"body": pa.binary(), "ids": pa.list_(pa.int64()), "lengths": pa.binary()}
)
# Sentinel shard id for context messages, which carry the state a sender needs to process its replies.
_NO_SHARD = -1
_SALTED_SHARD_KEYS = ("shard", "lane")


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model. Its tries are stored in ``folder``, which Arrow must be able to read on every executor.

    Attributes:
        spread_backoffs: Backoff weights of the words spread across shards, which no single shard can compute.
        tokens: Number of training tokens, including one end token per text.
        vocabulary: Number of distinct training tokens.
    """

    folder: str
    layout: ShardLayout
    spread_backoffs: np.ndarray
    discounts: Sequence[float]
    tokens: int
    vocabulary: int

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        text_column: str = "text",
        order: int = 3,
        discounts: Sequence[float] = (0.9, 1.4, 1.9),
        tokens_per_shard: int = 2**20,
        max_frequent_words: int = 2**20,
        fan_out: int = 2_048,
    ) -> LanguageModel:
        """Train a model on all n-grams in the corpus. Text is split on ASCII whitespace and A-Z is lowercased.

        Null text is treated as empty, and duplicate rows are counted each time. A model trained on
        empty input assigns probability 1 to every token.

        Args:
            discounts: Smoothing discounts for counts of 1, 2, and so on. Each must be less than its count.
            tokens_per_shard: Controls memory use per task. Does not affect what the model learns.
            max_frequent_words: Size limit of the broadcast word table. Does not affect what the model learns.
            fan_out: Shard count above which n-grams are routed through relay stages. Relaying keeps the
                work linear in the corpus size, at the cost of an extra shuffle in each direction. Does not
                affect what the model learns.
        """
        if min(order, fan_out) < 2 or not all(
            0 < discount < count for count, discount in enumerate(discounts, 1)
        ):
            raise ValueError(
                "Order and fan-out must be at least 2, and each discount must lie between 0 and its count"
            )
        spark = documents.sparkSession
        fs = FileSystemClient(spark)
        folder = scratch_folder(spark, "language-model")
        fs.make_folder(folder)
        with shuffles_released(spark):
            texts = documents.select(text_or_empty(text_column).alias("text"))
            partial_counts = map_batches(texts, _count_words, "word long, count long")
            word_counts = checkpoint(
                partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
            )
            layout, num_tokens, vocab_size = _plan_layout(
                word_counts, order, tokens_per_shard, max_frequent_words, fan_out
            )
            discount_mass = _write_tries(texts, layout, discounts, fs.uri(folder))
        spread_counts = layout.counts[: layout.spread]
        backoffs = np.divide(
            discount_mass,
            spread_counts,
            out=np.ones(layout.spread),
            where=discount_mass > 0,
        )
        return cls(
            fs.uri(folder),
            layout,
            PROBABILITIES[quantise(backoffs)],
            discounts,
            num_tokens,
            vocab_size,
        )

    def score(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's integer id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``score`` is the log10 probability of the full text, including its end token. ``base_score`` is a
        baseline from a unigram model with add-0.1 smoothing. Null or empty text is scored as a single end
        token. Duplicate rows and null ids are preserved, and empty input returns no rows.

        The input should be read from files or a checkpoint so that row order is deterministic. If a retried
        task reads its rows in a different order, the job fails rather than mixing results from both attempts.
        """
        spark = documents.sparkSession
        model = spark.sparkContext.broadcast(self)
        rows = documents.select(
            F.col(id_column).cast("long").alias("id"),
            text_or_empty(text_column).alias("text"),
            F.monotonically_increasing_id().alias("row"),
        )
        messages = map_batches(
            rows, partial(_emit_lookup_requests, model=model), _MESSAGE_SCHEMA
        )
        sender_keys = ["chunk", "digest"]
        for input_width, width in pairwise(self.layout.widths):
            partitioned = _partition_for_relays(
                messages, self.layout, input_width, F.col("digest"), sender_keys
            )
            messages = map_batches(
                partitioned,
                partial(_relay_requests, model=model, width=width),
                _MESSAGE_SCHEMA,
            )
        requests = _repartition_messages(
            messages.withColumn(
                "lane", _compute_salt(messages, self.layout, 1, F.col("digest"))
            ),
            self.layout,
        )
        messages = stream_groups(
            requests,
            _SALTED_SHARD_KEYS,
            partial(_serve_lookup_requests, model=model),
            _MESSAGE_SCHEMA,
        )
        for _ in self.layout.widths[1:]:
            messages = map_groups(
                _repartition_messages(messages, self.layout, sender_keys),
                sender_keys,
                _relay_replies,
                _MESSAGE_SCHEMA,
            )
        schema = "id long, n_tokens long, n_known long, base_score double, score double"
        scores = map_groups(
            _repartition_messages(messages, self.layout, sender_keys),
            sender_keys,
            partial(_score_chunk, model=model),
            schema,
        )
        return scores.withColumnRenamed("id", id_column)

    def token_probabilities(
        self, first_word_ids: np.ndarray, stats: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the training count and probability of the token following each of ``first_word_ids``.

        ``stats`` holds the trie lookup results for the windows starting at those words; see ``unseen_ngram_stats``.
        """
        first_word_counts = np.where(
            first_word_ids < 0,
            stats[0],
            self.layout.counts[np.maximum(first_word_ids, 0)],
        )
        # Each end token picks up the count of the next text's start token, which has the same count.
        counts = np.roll(first_word_counts, -1)
        pseudocount = self.discounts[0] * self.vocabulary / (self.vocabulary + 1)
        probabilities = np.ones(len(counts))
        if self.tokens:
            probabilities = (
                np.maximum(counts - self.discounts[0], 0) + pseudocount
            ) / self.tokens
        probabilities *= np.append(self.spread_backoffs, 1)[
            first_word_ids.clip(-1, self.layout.spread)
        ]
        in_text = np.ones(len(counts), bool)
        for lag in range(self.layout.order - 1):
            backoff, discounted_prob = (
                np.roll(PROBABILITIES[stats[2 * lag + row]], lag) for row in (1, 2)
            )
            probabilities = np.where(
                in_text, discounted_prob + backoff * probabilities, probabilities
            )
            in_text &= np.roll(first_word_ids != START, lag)
        return counts, probabilities


def _task_count(rows: DataFrame, layout: ShardLayout) -> tuple[int, bool]:
    """Return the task count for a message shuffle, and whether it exceeds the session's shuffle partitions."""
    configured = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    required = layout.shards // _SHARDS_PER_TASK
    return max(configured, required), required > configured


def _repartition_messages(
    messages: DataFrame, layout: ShardLayout, keys: Sequence[str] = _SALTED_SHARD_KEYS
) -> DataFrame:
    num_tasks, exceeds_default = _task_count(messages, layout)
    return (
        messages.repartition(num_tasks, *keys)
        if exceeds_default
        else messages.repartition(*keys)
    )


def _compute_salt(
    messages: DataFrame, layout: ShardLayout, width: int, sender: Column
) -> Column:
    """Return a salt that splits a destination across several tasks when needed to keep all tasks busy."""
    num_salts = math.ceil(2 * _task_count(messages, layout)[0] * width / layout.shards)
    return F.when(F.col("shard") == _NO_SHARD, sender).otherwise(sender % num_salts)


def _partition_for_relays(
    messages: DataFrame,
    layout: ShardLayout,
    width: int,
    sender: Column,
    order: Sequence[str] = (),
) -> DataFrame:
    """Repartition and sort messages addressed to ranges of ``width`` shards for the next relay stage."""
    partitioned = _repartition_messages(
        messages.withColumn("lane", _compute_salt(messages, layout, width, sender)),
        layout,
    )
    return partitioned.sortWithinPartitions("shard", *order).drop("lane")


def _group_messages(batches: Batches) -> Iterator[list[dict]]:
    """Yield groups of consecutive messages with the same destination, each with about one chunk's worth of n-grams."""
    group, size = [], 0
    for message in (message for batch in batches for message in batch.to_pylist()):
        if group and (
            message["shard"] != group[0]["shard"] or size >= _NGRAMS_PER_MESSAGE_GROUP
        ):
            yield group
            group, size = [], 0
        group.append(message)
        size += (
            _NGRAMS_PER_MESSAGE_GROUP
            if message["shard"] == _NO_SHARD
            else message["size"]
        )
    if group:
        yield group


def _count_words(batches: Batches) -> Batches:
    for chunk in chunk_text_batches(batches):
        hashes, counts = np.unique(hash_tokens(chunk["text"])[0], return_counts=True)
        yield pa.record_batch(
            {"word": np.append(hashes, END), "count": np.append(counts, len(chunk))}
        )


def _plan_layout(
    word_counts: DataFrame,
    order: int,
    tokens_per_shard: int,
    max_frequent_words: int,
    fan_out: int,
) -> tuple[ShardLayout, int, int]:
    """Return the shard layout, total token count and vocabulary size for the given word counts."""
    bit_length = F.length(F.bin("count")).alias("bits")
    histogram = (
        word_counts.groupBy(bit_length)
        .agg(F.count("*").alias("words"), F.sum("count").alias("tokens"))
        .collect()
    )
    num_tokens, vocab_size = (
        sum(row[field] for row in histogram) for field in ("tokens", "words")
    )
    min_bits = next(
        bits
        for bits in range(2, 65)
        if sum(row.words for row in histogram if row.bits >= bits) <= max_frequent_words
    )
    frequent = word_counts.filter(
        (bit_length >= min_bits) | (F.col("word") == END)
    ).toArrow()
    ranked = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    hashes = ranked["word"].to_numpy()
    counts = ranked["count"].to_numpy()
    num_texts, hashes, counts = (
        counts[hashes == END].sum(),
        hashes[hashes != END],
        counts[hashes != END],
    )
    layout = ShardLayout(
        order=order,
        shards=max(1, math.ceil(num_tokens / tokens_per_shard)),
        hashes=np.append([START, END], hashes),
        counts=np.append([num_texts, num_texts], counts),
        spread=2 + int((counts > tokens_per_shard * _SPREAD_THRESHOLD).sum()),
        fan_out=fan_out,
    )
    return layout, num_tokens, vocab_size


def _write_tries(
    texts: DataFrame, layout: ShardLayout, discounts: Sequence[float], folder: str
) -> np.ndarray:
    """Write a trie for every shard, including empty ones, and return the total discount mass of each spread word."""
    spark = texts.sparkSession
    broadcast_layout = spark.sparkContext.broadcast(layout)
    schema = "shard long, size long, body binary"
    messages = map_batches(
        texts, partial(_count_ngrams, layout=broadcast_layout), schema
    )
    for input_width, width in pairwise(layout.widths):
        # All of a task's messages to a destination share a salt, so a retry can safely batch them differently.
        partitioned = _partition_for_relays(
            messages, layout, input_width, F.spark_partition_id()
        )
        messages = map_batches(
            partitioned,
            partial(_relay_counts, layout=broadcast_layout, width=width),
            schema,
        )
    empty_body = F.lit(pack(np.zeros((layout.order + 1, 0), np.int64)))
    build_fn = partial(
        _build_trie, layout=broadcast_layout, discounts=discounts, folder=folder
    )
    all_shards = messages.drop("size").union(
        spark.range(layout.shards).select("id", empty_body)
    )
    shard_mass = stream_groups(
        _repartition_messages(all_shards, layout, ["shard"]),
        ["shard"],
        build_fn,
        "word long, freed double",
    )
    totals = (
        shard_mass.groupBy("word")
        .agg(F.round(F.sum("freed"), 6).alias("freed"))
        .toArrow()
    )
    return np.bincount(
        totals["word"].to_numpy(), totals["freed"].to_numpy(), minlength=layout.spread
    )


def _count_ngrams(batches: Batches, layout: Broadcast) -> Batches:
    for chunk in chunk_text_batches(batches):
        windows = layout.value.windows(*layout.value.word_ids(chunk["text"]))
        yield _build_count_messages(layout.value.route(windows, layout.value.widths[0]))


def _relay_counts(batches: Batches, layout: Broadcast, width: int) -> Batches:
    for group in _group_messages(batches):
        ngram_counts = np.hstack([unpack_ngrams(message["body"]) for message in group])
        yield _build_count_messages(
            layout.value.route(ngram_counts[:-1], width), ngram_counts[-1]
        )


def _build_count_messages(
    routed: RoutedNgrams, counts: np.ndarray | None = None
) -> pa.RecordBatch:
    ngram_counts = np.vstack(
        [routed.ngrams, np.bincount(routed.places, counts).astype(np.int64, copy=False)]
    )
    return pa.RecordBatch.from_pylist(_build_messages(routed, ngram_counts))


def _build_messages(
    routed: RoutedNgrams, rows: np.ndarray, **sender: int
) -> list[dict]:
    return [
        {
            "shard": shard,
            "size": span.stop - span.start,
            "body": pack_ngrams(rows[:, span]),
            **sender,
        }
        for shard, span in routed.by_shard()
    ]


def _build_trie(
    batches: Batches, layout: Broadcast, discounts: Sequence[float], folder: str
) -> Batches:
    """Build and write one shard's trie, and yield the discount mass of its spread words.

    Counts are merged incrementally, so memory scales with the shard's distinct n-grams rather than its input size.
    """
    parts, num_unmerged = [], 0
    for batch in batches:
        shard = batch["shard"][0].as_py()
        for body in batch["body"]:
            parts.append(unpack_ngrams(body.as_py()))
            num_unmerged += parts[-1].shape[1]
            if num_unmerged > max(_MAX_UNMERGED_COUNTS, parts[0].shape[1]):
                parts = [_merged(np.hstack(parts))]
                num_unmerged = 0
    ngram_counts, parts = np.hstack(parts), None
    counts = layout.value.counts
    trie = ngram_trie.build_trie(
        ngram_counts[:-1],
        ngram_counts[-1],
        len(counts),
        counts[: layout.value.spread],
        discounts,
    )
    ngram_trie.write(trie, _trie_path(folder, shard))
    yield pa.record_batch(
        {"word": np.flatnonzero(trie.freed), "freed": trie.freed[trie.freed > 0]}
    )


def _merged(ngram_counts: np.ndarray) -> np.ndarray:
    ngrams, inverse_indices = distinct(ngram_counts[:-1])
    return np.vstack(
        [ngrams, np.bincount(inverse_indices, ngram_counts[-1]).astype(np.int64)]
    )


def _trie_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard}.arrow"


def _emit_lookup_requests(batches: Batches, model: Broadcast) -> Batches:
    """Emit each text chunk's distinct n-grams as one request per destination, plus a context message with its words."""
    layout = model.value.layout
    for chunk in chunk_text_batches(batches):
        word_ids, lengths = layout.word_ids(chunk["text"])
        routed = layout.route(layout.windows(word_ids, lengths), layout.widths[0])
        context = {
            "body": pack(word_ids[None]),
            "lengths": pack(lengths[None]),
            "ids": chunk["id"].to_pylist(),
        }
        yield _build_requests(
            routed, context, chunk["row"][0].as_py(), repr(context["ids"]).encode()
        )


def _build_requests(
    routed: RoutedNgrams, context: dict, chunk_id: int, digest_input: bytes
) -> pa.RecordBatch:
    sender = {"chunk": chunk_id, "digest": xxh3_64_intdigest(digest_input) >> 1}
    context_message = (
        context | sender | {"shard": _NO_SHARD, "size": len(routed.shards)}
    )
    return pa.RecordBatch.from_pylist(
        [context_message, *_build_messages(routed, routed.ngrams, **sender)],
        _MESSAGE_ARROW_SCHEMA,
    )


def _relay_requests(batches: Batches, model: Broadcast, width: int) -> Batches:
    """Merge and forward each group of requests as a new sender, recording who requested which n-grams."""
    for group in _group_messages(batches):
        if group[0]["shard"] == _NO_SHARD:
            yield pa.RecordBatch.from_pylist(group, _MESSAGE_ARROW_SCHEMA)
            continue
        routed = model.value.layout.route(
            np.hstack([unpack_ngrams(message["body"]) for message in group]), width
        )
        requesters = pack(
            np.array(
                [
                    [message[field] for message in group]
                    for field in _MESSAGE_ARROW_SCHEMA.names[:4]
                ]
            )
        )
        yield _build_requests(
            routed,
            {"body": pack(routed.places[None]), "lengths": requesters},
            group[0]["chunk"],
            requesters,
        )


def _relay_replies(messages: pa.Table) -> pa.Table:
    """Split lookup results among the original requesters. An upstream sender's lone context message passes through."""
    if messages["shard"].to_pylist() == [_NO_SHARD]:
        return messages
    context, stats = _merge_replies(messages)
    shards, chunks, digests, sizes = unpack(context["lengths"])
    bodies = [
        pack(part)
        for part in np.hsplit(
            stats.take(unpack(context["body"])[0], axis=1), np.cumsum(sizes)[:-1]
        )
    ]
    return pa.table(
        [shards, chunks, digests, sizes, bodies, *[pa.nulls(len(sizes))] * 2],
        schema=_MESSAGE_ARROW_SCHEMA,
    )


def _merge_replies(messages: pa.Table) -> tuple[dict, np.ndarray]:
    """Return a sender's context message and its n-gram statistics in request order."""
    context, *replies = messages.sort_by("shard").to_pylist()
    if context["shard"] != _NO_SHARD or context["size"] != sum(
        reply["size"] for reply in replies
    ):
        raise RuntimeError(
            "A repeated task read other rows than before. Score rows from files or a checkpoint"
        )
    return context, np.hstack([unpack(reply["body"]) for reply in replies])


def _serve_lookup_requests(batches: Batches, model: Broadcast) -> Batches:
    """Replace the n-grams in one shard's requests with their statistics from the shard's trie."""
    trie = None
    for batch in batches:
        messages, shard = (
            batch.select(_MESSAGE_ARROW_SCHEMA.names),
            batch["shard"][0].as_py(),
        )
        if shard == _NO_SHARD:
            yield messages
            continue
        trie = trie or Trie(_trie_path(model.value.folder, shard))
        sizes = messages["size"].to_numpy()
        for span in slice_by_size(sizes, _LOOKUP_BATCH_SIZE):
            stats = trie.look_up(
                np.hstack(
                    [unpack_ngrams(body) for body in messages["body"][span].to_pylist()]
                )
            )
            bodies = [
                pack(part) for part in np.hsplit(stats, np.cumsum(sizes[span])[:-1])
            ]
            yield messages[span].set_column(
                _MESSAGE_ARROW_SCHEMA.get_field_index("body"), "body", pa.array(bodies)
            )


def _score_chunk(messages: pa.Table, model: Broadcast) -> pa.Table:
    context, stats = _merge_replies(messages)
    layout, (lengths,) = model.value.layout, unpack(context["lengths"])
    windows = layout.windows(unpack(context["body"])[0], lengths)
    stats = stats.take(layout.route(windows, layout.widths[0]).places, axis=1)
    counts, probabilities = model.value.token_probabilities(windows[0], stats)
    unigram_probs = (counts + _ADDITIVE_COUNT) / (
        model.value.tokens + _ADDITIVE_COUNT * (model.value.vocabulary + 1)
    )
    per_token = {
        "n_known": (counts > 0) * 1,
        "base_score": np.log10(unigram_probs),
        "score": np.log10(probabilities),
    }
    totals = {
        name: np.add.reduceat(values, offsets_of(lengths + 1)[:-1])
        for name, values in per_token.items()
    }
    return pa.table(
        {"id": pa.array(context["ids"], pa.int64()), "n_tokens": lengths + 1} | totals
    )

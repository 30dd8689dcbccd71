"""A text classifier that scores overlapping windows with a GRU and max-pools their logits.

A word's input vector is the sum of its word embedding and its character n-gram embeddings, so inflected
and misspelled forms are recognised too. Labels apply to whole texts: each training step backpropagates
through only the highest-scoring window of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendweave.llm import gru
from trendweave.llm.optimiser import Adam
from trendweave.llm.tasks import offsets_of, concat_ranges
from trendweave.llm.words import (
    TokenizedTexts,
    to_utf8_bytes,
    hash_words,
    plain,
    split_words,
)

_NGRAM_LENGTHS = (4, 5, 6)
_FEATURE_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_VOCABULARY_CHUNK_BYTES = 2**16
_WINDOW_BATCH_SIZE = 512
_PRIOR_COUNT = 2.0
_EVIDENCE_SCALE = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    Attributes:
        window: Number of words per window.
        stride: Number of words between the starts of consecutive windows.
        texts_per_common_word: Number of minority-class texts required per frequent word that is embedded
            for context. Embedding more words would only overfit those texts.
        max_features: Maximum number of additional words and n-grams to embed, ranked by label association.
        min_significance: Minimum G statistic for those features. The default corresponds to p = 0.001.
    """

    window: int = 64
    stride: int = 48
    embedding_size: int = 16
    units: int = 8
    texts_per_common_word: int = 50
    max_features: int = 30_000
    min_significance: float = 10.83
    steps: int = 150
    texts_per_step: int = 48
    rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class WindowClassifier:
    """A fitted classifier. ``features`` are the hashes of the words and n-grams that have ``embeddings``."""

    settings: TrainingConfig
    features: np.ndarray
    embeddings: np.ndarray
    weights: gru.Weights

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, settings: TrainingConfig
    ) -> WindowClassifier:
        """Train on texts with boolean labels. Texts without words are skipped; both classes must remain."""
        tokens = split_words(plain(texts))
        rng = np.random.default_rng(settings.seed)
        features, log_ratios = _select_features(tokens, labels, settings)
        embeddings = rng.normal(
            0, 0.01, (len(features), settings.embedding_size)
        ).astype(np.float32)
        # Initialise with naive Bayes log-likelihood ratios so that early steps select the relevant windows.
        embeddings[:, 0] = _EVIDENCE_SCALE * log_ratios
        weights = gru.init_weights(settings.embedding_size, settings.units, rng)
        model = cls(settings, features, embeddings, weights)
        model._train(tokens, labels, rng)
        return model

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window logit, assuming equal class priors, or -inf if it has no words."""
        tokens = split_words(plain(texts))
        vectors = self._word_vectors(*self._known_features(tokens.vocabulary))
        text_ids, starts, lengths = self._windows(tokens.lengths)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(
            max_logits,
            text_ids,
            self._window_logits(vectors, tokens.codes, starts, lengths),
        )
        return max_logits

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_rows"}

    @cached_property
    def _rows(self) -> np.ndarray:
        rows = np.full(2**_FEATURE_BITS, -1, np.int32)
        rows[self.features] = np.arange(len(self.features))
        return rows

    def _known_features(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding row indices, concatenated in vocabulary order, and the row count per word."""
        matches = []
        for word_ids, hashes in _hashed_features(vocabulary):
            rows = self._rows[hashes]
            matches.append((word_ids[rows >= 0], rows[rows >= 0]))
        word_ids, rows = np.hstack(matches)
        return rows[np.argsort(word_ids, kind="stable")], np.bincount(
            word_ids, minlength=len(vocabulary)
        )

    def _word_vectors(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _scatter_add(
            np.repeat(np.arange(len(counts)), counts),
            self.embeddings[rows],
            len(counts),
        )

    def _windows(
        self, text_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's text index, global word offset and length. A text's last window aligns to its end."""
        window = self.settings.window
        stride = self.settings.stride
        last_starts = np.maximum(text_lengths - window, 0)
        counts = (-(-last_starts // stride) + 1) * (text_lengths > 0)
        text_ids = np.repeat(np.arange(len(text_lengths)), counts)
        starts = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * stride, last_starts[text_ids]
        )
        return (
            text_ids,
            offsets_of(text_lengths)[text_ids] + starts,
            np.minimum(text_lengths, window)[text_ids],
        )

    def _window_logits(
        self,
        vectors: np.ndarray,
        codes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        logits = np.empty(len(starts))
        length_order = np.argsort(lengths, kind="stable")
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = length_order[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            word_ids, mask = _pad_windows(codes, starts[batch], lengths[batch])
            logits[batch] = gru.forward(
                self.weights, vectors.take(word_ids, axis=0), mask
            ).logits
        return logits

    def _train(
        self, tokens: TokenizedTexts, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        rows, counts = self._known_features(tokens.vocabulary)
        row_starts = offsets_of(counts)
        text_starts = offsets_of(tokens.lengths)
        ids_by_class = [
            np.flatnonzero((labels == label) & (tokens.lengths > 0))
            for label in (False, True)
        ]
        # A large epsilon keeps the embeddings of rare features from overfitting individual texts.
        gru_optimiser = Adam(self.weights)
        embedding_optimiser = Adam({"embeddings": self.embeddings}, epsilon=0.05)
        for step in range(self.settings.steps):
            batch = np.concatenate(
                [
                    rng.choice(ids, self.settings.texts_per_step // 2)
                    for ids in ids_by_class
                ]
            )
            lengths = tokens.lengths[batch]
            word_ids, codes = np.unique(
                tokens.codes[concat_ranges(text_starts[batch], lengths)],
                return_inverse=True,
            )
            batch_rows = rows[concat_ranges(row_starts[word_ids], counts[word_ids])]
            weight_grads, vector_grads = self._gradients(
                self._word_vectors(batch_rows, counts[word_ids]),
                codes,
                lengths,
                labels[batch],
            )
            embedding_grads = _scatter_add(
                batch_rows,
                np.repeat(vector_grads, counts[word_ids], axis=0),
                len(self.embeddings),
            )
            learning_rate = self.settings.rate * min(
                1.0, 2 - 2 * step / self.settings.steps
            )
            gru_optimiser.step(weight_grads, learning_rate)
            embedding_optimiser.step({"embeddings": embedding_grads}, learning_rate)

    def _gradients(
        self,
        vectors: np.ndarray,
        codes: np.ndarray,
        text_lengths: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[gru.Weights, np.ndarray]:
        """Return cross-entropy gradients for the weights and word vectors, using each text's top-scoring window."""
        text_ids, starts, lengths = self._windows(text_lengths)
        ranked_windows = np.lexsort(
            (-self._window_logits(vectors, codes, starts, lengths), text_ids)
        )
        top_windows = ranked_windows[
            np.searchsorted(text_ids, np.arange(len(text_lengths)))
        ]
        word_ids, mask = _pad_windows(codes, starts[top_windows], lengths[top_windows])
        output = gru.forward(self.weights, vectors[word_ids], mask, remember=True)
        weight_grads, input_grads = gru.backward(
            self.weights, output, (gru.sigmoid(output.logits) - labels) / len(labels)
        )
        return weight_grads, _scatter_add(
            word_ids[mask], input_grads[mask], len(vectors)
        )


def _pad_windows(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return padded word ids of shape (timesteps, windows) and a mask of the non-padding positions."""
    timesteps = np.arange(lengths.max())[:, None]
    return codes[starts + np.minimum(timesteps, lengths - 1)], timesteps < lengths


def _scatter_add(indices: np.ndarray, vectors: np.ndarray, size: int) -> np.ndarray:
    """Sum ``vectors`` by target index into an array with ``size`` rows."""
    return np.stack(
        [np.bincount(indices, column, size) for column in vectors.T],
        axis=1,
        dtype=np.float32,
    )


def _hashed_features(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word ids and feature hashes, first for whole words and then for their byte n-grams in chunks."""
    yield np.arange(len(vocabulary)), _truncate_hashes(hash_words(vocabulary))
    space, empty = (pa.scalar(value, vocabulary.type) for value in (" ", ""))
    content, lengths = to_utf8_bytes(
        pc.binary_join_element_wise(empty, vocabulary, empty, space)
    )
    byte_windows = np.ndarray(
        len(content), "<u8", content.tobytes() + bytes(8), strides=1
    )
    byte_to_word = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    ends = np.cumsum(lengths)
    for start in range(0, len(content), _VOCABULARY_CHUNK_BYTES):
        chunk = slice(start, start + _VOCABULARY_CHUNK_BYTES)
        word_ids = byte_to_word[chunk]
        packed_bytes = byte_windows[chunk].copy()
        remaining_bytes = ends[word_ids] - start - np.arange(len(word_ids))
        for length in _NGRAM_LENGTHS:
            mask = remaining_bytes >= length
            yield word_ids[mask], _truncate_hashes(
                (packed_bytes[mask] & np.uint64(256**length - 1)) * _HASH_MULTIPLIER
            )


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)


def _select_features(
    tokens: TokenizedTexts, labels: np.ndarray, settings: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Select the features to embed and return them with their positive-class log-likelihood ratios."""
    doc_freqs = np.zeros((2, len(tokens.vocabulary)), np.float32)
    for label, codes in zip(
        labels.astype(int), np.split(tokens.codes, np.cumsum(tokens.lengths)[:-1])
    ):
        doc_freqs[label, codes] += 1
    counts = np.zeros((2, 2**_FEATURE_BITS), np.float32)
    for word_ids, hashes in _hashed_features(tokens.vocabulary):
        for label in (0, 1):
            np.add.at(counts[label], hashes, doc_freqs[label, word_ids])

    candidates = np.flatnonzero(counts.any(axis=0))
    class_shares = doc_freqs.sum(axis=1, keepdims=True, dtype=float) / doc_freqs.sum(
        dtype=float
    )
    observed = counts[:, candidates].astype(float)
    g_stats = 2 * (
        observed
        * np.log(np.maximum(observed, 1) / (class_shares * observed.sum(axis=0)))
    ).sum(axis=0)
    top_indices = np.argsort(-g_stats, kind="stable")[: settings.max_features]
    significant_features = candidates[
        top_indices[g_stats[top_indices] >= settings.min_significance]
    ]
    num_common_words = (
        min(labels.sum(), (~labels).sum()) // settings.texts_per_common_word
    )
    common_words = tokens.vocabulary.take(
        np.argsort(-doc_freqs.sum(axis=0), kind="stable")[:num_common_words]
    )
    features = np.union1d(
        significant_features, _truncate_hashes(hash_words(common_words))
    )
    log_rates = np.log(counts[:, features] / class_shares + _PRIOR_COUNT)
    return features, (log_rates[1] - log_rates[0]) * np.isin(
        features, significant_features
    )

"""Count tokens for SentencePiece BPE models by applying the heap-based merging of ``token_counts`` to characters."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from trendweave.llm.tasks import apply_text_udf
from trendweave.llm.token_counts import Merges

# SentencePiece represents a space as U+2581.
_WORD = re.compile("▁*[^▁]+|▁+")
_REMEMBERED_WORDS = 400_000
_LONGEST_REMEMBERED = 64


@dataclass(frozen=True)
class PieceCounter:
    """Token counter for a BPE model with byte fallback. Excludes BOS and EOS tokens and treats ``<s>`` as plain text.

    Attributes:
        alphabet: The single-character tokens. Any other character falls back to one token per byte.
        normaliser: The SentencePiece model, used only for text normalisation.
    """

    merges: Merges
    alphabet: frozenset[str]
    normaliser: SentencePieceProcessor

    @classmethod
    def from_file(cls, model_file: str | Path) -> PieceCounter:
        """Load a counter from a ``.model`` file, which only needs to be readable on the driver.

        Raises ``ValueError`` if the model has no byte fallback, if a token spans two words, or if the computed counts
        differ from the model's own on its tokens and token pairs, as with unigram models and user-defined symbols.
        """
        model = SentencePieceProcessor(model_file=str(model_file))
        ids = range(model.vocab_size())
        reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        ranks = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        merges = Merges.of_tokens(
            {token: ranks[score] for token, score in scores.items()}
        )
        counter = cls(
            merges, frozenset(token for token in scores if len(token) == 1), model
        )

        tokens = list(scores)
        validation_texts = [*tokens, *map("".join, zip(tokens, reversed(tokens)))]
        counts = (counter._merged(model.normalize(text)) for text in validation_texts)
        is_supported = any(map(model.is_byte, ids)) and all(
            map(_WORD.fullmatch, tokens)
        )
        if not is_supported or list(counts) != list(
            map(len, model.encode(validation_texts, num_threads=1))
        ):
            raise ValueError(
                f"{model_file} is not a plain BPE model with byte fallback"
            )
        return counter

    def count(self, text: Column | str) -> Column:
        """Return the token count of the text, without truncation, or 0 if it is null or empty.

        Each row is counted independently with no shuffle, so duplicate rows get the same count.
        """
        # Use a fresh counter so that this instance's cache is not serialized to the executors.
        return apply_text_udf(
            text,
            PieceCounter(self.merges, self.alphabet, self.normaliser).token_counts,
            "long",
        )

    def token_counts(self, texts: pa.Array) -> pa.Array:
        count_cached = self._remembered

        def count_tokens(text: str) -> int:
            words = map(re.Match.group, _WORD.finditer(self.normaliser.normalize(text)))
            return sum(
                (
                    count_cached(word)
                    if len(word) <= _LONGEST_REMEMBERED
                    else self._merged(word)
                )
                for word in words
            )

        return pa.array([count_tokens(text.as_py()) for text in texts], pa.int64())

    @cached_property
    def _remembered(self) -> Callable[[str], int]:
        return lru_cache(_REMEMBERED_WORDS)(self._merged)

    def _merged(self, word: str) -> int:
        unknown_chars = "".join(
            character for character in word if character not in self.alphabet
        )
        return (
            self.merges.count(word) + len(unknown_chars.encode()) - len(unknown_chars)
        )

"""Count byte-level BPE tokens without computing token ids.

Each piece (pre-token) starts as a linked list of its bytes, with adjacent pairs in a heap ordered by rank.
The lowest-ranked pair is merged until none remain. The token count is the byte count minus the merge count.
"""

from __future__ import annotations

import itertools
import json
import re
import sys
from base64 import b64decode
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers.pre_tokenizers import ByteLevel

from trendweave.llm.tasks import offsets_of, apply_text_udf, segment_sums
from trendweave.llm.words import to_utf8_bytes

# Symbol ids are code points, followed by a tombstone for symbols removed by a merge, then the merge results.
_GONE = sys.maxunicode + 1
_FIRST_MERGED = sys.maxunicode + 2
_SYMBOL_BITS, _PLACE_BITS = 24, 32
_WINDOW = 4_096

_REMEMBERED_STRETCHES = 600_000
_LONGEST_REMEMBERED = 64

_SPLITTER = ByteLevel(add_prefix_space=False)
# A piece boundary depends on fewer than this many following characters.
_LOOKAHEAD = 4

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(ascii_letters.encode()))
_IS_OTHER_ASCII = (_BYTES < 0x80) & ~_IS_LETTER
_IS_SPACE = np.isin(_BYTES, list(whitespace.encode()))
# In UTF-8, every non-ASCII whitespace character starts with one of these four bytes.
_IS_NON_SPACE_START = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


class Merges:
    """BPE merge rules, lowest rank first. With explicit ``ranks``, several pairs may share a rank."""

    def __init__(
        self, pairs: Iterable[Sequence[str]], ranks: Iterable[int] | None = None
    ):
        symbol_ids: dict[str, int] = {}

        def get_symbol_id(text: str) -> int:
            return (
                ord(text)
                if len(text) == 1
                else symbol_ids.setdefault(text, _FIRST_MERGED + len(symbol_ids))
            )

        self._ranks: dict[int, int] = {}
        self._results: dict[int, int] = {}
        for rank, (left, right) in zip(
            itertools.count() if ranks is None else ranks, pairs
        ):
            pair = get_symbol_id(left) << _SYMBOL_BITS | get_symbol_id(right)
            self._ranks[pair], self._results[pair] = rank, get_symbol_id(left + right)

    @classmethod
    def of_tokens(cls, ranks: Mapping[str, int]) -> Merges:
        """Derive merges from a vocabulary. Two tokens merge if their concatenation is a token, using its rank."""
        splits = (
            (token[:index], token[index:])
            for token in ranks
            for index in range(1, len(token))
        )
        pairs = [
            (left, right) for left, right in splits if left in ranks and right in ranks
        ]
        return cls(pairs, (ranks[left + right] for left, right in pairs))

    def count(self, piece: str, window: int = _WINDOW) -> int:
        """Count the tokens in a piece encoded as one character per symbol. On ties, the leftmost pair merges first.

        A piece longer than ``window`` is processed one window at a time, with the same result.
        """
        return (
            len(piece) - self._merged(piece)[1]
            if len(piece) <= window
            else self._count_in_windows(piece, window)
        )

    def _count_in_windows(self, piece: str, window: int) -> int:
        """Count tokens in overlapping windows to keep the heap and linked list small.

        Each window starts at a token boundary near the end of the previous one. The first merge across that
        boundary would also occur with the two adjacent tokens in isolation, so the boundary is valid if no
        such merge occurs. Otherwise, the previous window is retried at twice the size.
        """
        # Each entry is (start of the preceding token, start of the window, number of tokens before the window).
        window_stack = [(0, 0, 0)]
        while True:
            previous_token_start, window_start, token_count = window_stack[-1]
            bounds = self._token_bounds(
                piece, window_start, min(window_start + window, len(piece))
            )
            if window_start not in self._token_bounds(
                piece, previous_token_start, bounds[1]
            ):
                window_stack.pop()
                window *= 2
            elif bounds[-1] == len(piece):
                return token_count + len(bounds) - 1
            else:
                accepted_count = len(bounds) * 15 // 16
                window_stack.append(
                    (
                        bounds[accepted_count - 1],
                        bounds[accepted_count],
                        token_count + accepted_count,
                    )
                )

    def _token_bounds(self, piece: str, start: int, stop: int) -> list[int]:
        symbols, _ = self._merged(piece[start:stop])
        return [pos for pos, symbol in enumerate(symbols, start) if symbol != _GONE] + [
            stop
        ]

    def _merged(self, piece: str) -> tuple[list[int], int]:
        """Apply all merges and return the resulting symbols, each at its start position, and the merge count."""
        size, get_rank = len(piece), self._ranks.get
        # One sentinel serves both ends: it follows the last symbol and, as index -1, precedes the first.
        symbols = [*map(ord, piece), _GONE]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = [
            rank << _PLACE_BITS | pos
            for pos in range(size - 1)
            if (rank := get_rank(symbols[pos] << _SYMBOL_BITS | symbols[pos + 1]))
            is not None
        ]
        heapify(heap)
        merge_count = 0
        while heap:
            rank, pos = divmod(heappop(heap), 1 << _PLACE_BITS)
            right_pos = next_pos[pos]
            if (
                get_rank(pair := symbols[pos] << _SYMBOL_BITS | symbols[right_pos])
                != rank
            ):
                continue
            symbols[pos], symbols[right_pos] = self._results[pair], _GONE
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            merge_count += 1
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (
                    rank := get_rank(symbols[left] << _SYMBOL_BITS | symbols[right])
                ) is not None:
                    heappush(heap, rank << _PLACE_BITS | left)
        return symbols, merge_count


@dataclass(frozen=True)
class TokenCounter:
    """Counts the tokens a byte-level BPE tokenizer would produce, without BOS/EOS tokens, truncation or padding.

    Attributes:
        special: Special tokens, each counted as one token wherever it appears in a text.
    """

    merges: Merges
    special: tuple[str, ...] = ()

    @classmethod
    def from_file(cls, tokenizer_file: str | Path) -> TokenCounter:
        """Load a ``tokenizers`` JSON file, which only needs to be accessible on the driver.

        Raises ``ValueError`` for anything other than a plain byte-level BPE tokenizer.
        """
        definition = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(definition):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in definition["model"]["merges"]
        )
        return cls(
            Merges(pairs),
            tuple(token["content"] for token in definition["added_tokens"]),
        )

    @classmethod
    def from_ranks(
        cls, rank_file: str | Path, special: Sequence[str] = ()
    ) -> TokenCounter:
        """Load a ``tiktoken`` file, which has a Base64-encoded token and its rank on each line.

        The format does not specify a pre-tokenization pattern, so ``ByteLevel`` is used. For a vocabulary
        trained with another pattern, the counts will differ from those of its own tokenizer.
        """
        byte_to_char = _build_byte_to_char_map()
        lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        ranks = {
            b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
            for token, rank in lines
        }
        merges = Merges.of_tokens(ranks)
        if any(merges.count(token) > 1 for token in ranks):
            raise ValueError(f"{rank_file} has tokens that no merges lead to")
        return cls(merges, tuple(special))

    def count(self, text: Column | str) -> Column:
        """Return the token count of the full text, regardless of length. Null or empty text counts as 0.

        Rows are processed independently as they are read, so duplicates get the same count and there is no shuffle.
        """
        return apply_text_udf(text, self.token_counts, "long")

    def token_counts(self, texts: pa.Array) -> pa.Array:
        if not self.special:
            return pa.array(self._ordinary_counts(texts))
        parts = pc.split_pattern_regex(
            texts, "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        )
        part_counts = pc.list_value_length(parts).to_numpy()
        return pa.array(
            segment_sums(self._ordinary_counts(pc.list_flatten(parts)), part_counts)
            + part_counts
            - 1
        )

    @cached_property
    def _remembered(self) -> dict[str, int]:
        """Cache of token counts for the first segments a worker sees, which include all the frequent ones."""
        return {}

    def _ordinary_counts(self, texts: pa.Array) -> np.ndarray:
        segments, segments_per_text = _split_segments(texts)
        encoded = segments.dictionary_encode()
        cache = self._remembered

        def count_and_cache(segment: str) -> int:
            token_count = sum(map(self.merges.count, _pre_tokenize(segment)))
            if (
                len(cache) < _REMEMBERED_STRETCHES
                and len(segment) <= _LONGEST_REMEMBERED
            ):
                cache[segment] = token_count
            return token_count

        distinct_segments = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [
                cache.get(segment) or count_and_cache(segment)
                for segment in distinct_segments
            ],
            np.int64,
        )
        return segment_sums(counts[encoded.indices.to_numpy()], segments_per_text)


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into word-like segments, returning the segments and the segment count per text.

    Splits occur only at guaranteed token boundaries: after a run of ASCII letters, and before the last
    character of a whitespace run that is not at the end of its text.
    """
    utf8_bytes, lengths = to_utf8_bytes(texts)
    text_offsets = offsets_of(lengths)
    is_boundary = np.zeros(len(utf8_bytes) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[:-2] |= (
        _IS_SPACE[utf8_bytes[:-1]]
        & _IS_NON_SPACE_START[utf8_bytes[1:]]
        & ~is_boundary[1:-1]
    )
    is_boundary[1:-1] |= _IS_LETTER[utf8_bytes[:-1]] & _IS_OTHER_ASCII[utf8_bytes[1:]]
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(utf8_bytes)
    )
    return segments, np.diff(np.searchsorted(boundaries, text_offsets))


def _pre_tokenize(segment: str, window: int = _WINDOW) -> Iterator[str]:
    """Pre-tokenize a segment, yielding pieces encoded as one character per byte.

    The pre-tokenizer uses on the order of a hundred bytes of memory per input byte, so it runs on one window
    at a time. A piece that reaches the end of a window is a run of a single character class, so the next
    window can resume from inside it.
    """
    start, pending_parts = 0, []
    while start < len(segment):
        pieces = _SPLITTER.pre_tokenize_str(segment[start : start + window])
        is_last = start + window >= len(segment)
        if complete_pieces := [
            (piece, stop)
            for piece, (_, stop) in pieces
            if is_last or stop <= window - _LOOKAHEAD
        ]:
            yield "".join([*pending_parts, complete_pieces[0][0]])
            yield from (piece for piece, _ in complete_pieces[1:])
            start = start + complete_pieces[-1][1]
            pending_parts = []
        else:
            ((part, _),) = _SPLITTER.pre_tokenize_str(
                segment[start : start + window - 2 * _LOOKAHEAD]
            )
            pending_parts.append(part)
            start += window - 2 * _LOOKAHEAD


def _build_byte_to_char_map() -> dict[int, int]:
    """Build the ``ByteLevel`` byte map. Visible Latin-1 bytes are unchanged; the rest get code points from 256."""
    invisible_bytes = (
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    )
    return dict(zip(invisible_bytes, itertools.count(256)))


def _is_plain_byte_level(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += map(
        model.get,
        ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"),
    )
    options += (
        token[option]
        for token in definition["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    )
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(options)
    )

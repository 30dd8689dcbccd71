"""Batch tokenization and word hashing with Arrow and NumPy kernels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from trendweave.llm.tasks import offsets_of

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)

# A short word and its length pack into two 64-bit integers. Mask n keeps the first n bytes of that pair.
_SHORT_BYTES = 15
_SHORT_MASKS = (np.tri(_SHORT_BYTES + 1, k=-1, dtype=np.uint8) * 255).view("<u8")


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of dictionary-encoded texts: ``codes`` index ``vocabulary``, and text i has ``lengths[i]`` words."""

    codes: np.ndarray
    vocabulary: pa.Array
    lengths: np.ndarray


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts into matches of ``WORD_PATTERN``."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = pc.list_flatten(word_lists).dictionary_encode()
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    return TokenizedTexts(encoded.indices.to_numpy(), encoded.dictionary, lengths)


def split_and_hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ``WORD_PATTERN`` match in non-null texts, and the word count per text.

    This is cheaper than ``split_words``: no vocabulary is built, and hashing of short words is vectorised.
    """
    empty, space = pa.array(["", " "], texts.type)
    content, text_sizes = to_utf8_bytes(
        pc.binary_join_element_wise(empty, texts, space)
    )
    padded = content.tobytes() + b" " * (_SHORT_BYTES + 1)
    byte_values = np.frombuffer(padded, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]
    prefixes = (
        np.ndarray(len(content), f"V{_SHORT_BYTES + 1}", padded, strides=1)[starts]
        .view("<u8")
        .reshape(-1, 2)
    )
    prefixes &= _SHORT_MASKS.take(sizes, axis=0, mode="clip")
    hashes = mix64(
        mix64(prefixes[:, 0])
        + (prefixes[:, 1] | sizes.view(np.uint64) << np.uint64(56))
    )
    long_idx = np.flatnonzero(sizes > _SHORT_BYTES)
    long_words = (
        padded[start : start + size]
        for start, size in zip(starts[long_idx].tolist(), sizes[long_idx].tolist())
    )
    hashes[long_idx] = np.fromiter(
        map(xxh3_64_intdigest, long_words), np.uint64, len(long_idx)
    )
    return hashes, np.diff(np.searchsorted(starts, offsets_of(text_sizes)))


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the byte length of each."""
    list_array = pa.LargeListArray.from_arrays(
        [0, len(texts)], texts.cast(pa.large_binary())
    )
    joined = pc.binary_join(list_array, pa.scalar(b"", pa.large_binary()))[
        0
    ].as_buffer()
    return np.frombuffer(joined, np.uint8), pc.binary_length(texts).to_numpy().astype(
        np.int64
    )


def plain(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each non-alphanumeric ASCII character with a space."""
    content, lengths = to_utf8_bytes(pc.utf8_lower(texts))
    normalised = content.tobytes().translate(_PUNCTUATION_TO_SPACE)
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets_of(lengths)), pa.py_buffer(normalised)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to distribute 64-bit values uniformly."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values

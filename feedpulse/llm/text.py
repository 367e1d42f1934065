"""Vectorized character folding, tokenization and shingling of text batches with NumPy."""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedpulse.llm.arrays import (
    Ragged,
    split_by_weight,
    hash64,
    lengths_to_offsets,
    concat_ranges,
)

# Process texts in slices of this size to bound memory usage regardless of batch size.
SLICE_BYTES = 1 << 18

# Maps a character to its normalized code, or to 0 for a word separator. "\n" must map to 0.
Fold = Callable[[str], int]


def fold_ascii(character: str) -> int:
    """Map ASCII whitespace to 0 and any other character to a nonzero code, lowercasing A-Z."""
    if character in " \t\n\v\f\r":
        return 0
    return 1 + ord(character.lower() if character.isascii() else character)


def fold_alphanumeric(character: str) -> int:
    """Map Unicode letters, marks and numbers to a case-folded code point, and all else to 0."""
    return (
        ord(character.casefold()[0])
        if unicodedata.category(character)[0] in "LMN"
        else 0
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[list[str]]:
    """Yield whole texts, about ``slice_bytes`` at a time. Null becomes "", invalid UTF-8 U+FFFD."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    for start, stop in split_by_weight(
        pc.binary_length(raw).to_numpy() + 1, slice_bytes
    ):
        yield [value.decode(errors="replace") for value in raw[start:stop].to_pylist()]


def extract_symbols(texts: list[str], fold: Fold) -> Ragged:
    """Return the folded character codes of each text, followed by one separator."""
    code_points = np.frombuffer(
        ("\n".join(texts) + "\n").encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    lookup = np.zeros(code_points.max() + 1, np.uint32)
    lookup[code_points] = 1
    unique_code_points = np.flatnonzero(lookup)
    lookup[unique_code_points] = [
        fold(chr(code_point)) for code_point in unique_code_points
    ]
    return Ragged(
        lookup.take(code_points), lengths_to_offsets([len(text) + 1 for text in texts])
    )


@dataclass(frozen=True)
class Words:
    """64-bit word hashes for each text, with offsets into the concatenated symbol array."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray


def tokenize_words(texts: list[str], fold: Fold) -> Words:
    symbols = extract_symbols(texts, fold)
    boundaries = np.flatnonzero(np.diff(symbols.values != 0, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    hashes = np.empty(0, np.uint64)
    if len(starts):
        # Multiply each symbol by a pseudorandom weight for its position in the word. Trailing
        # separators are zero and do not affect the sum.
        strides = np.diff(starts, append=len(symbols.values))
        terms = hash64(np.arange(strides.max())).take(
            concat_ranges(np.zeros_like(starts), strides)
        )
        terms *= symbols.values[starts[0] :]
        hashes = hash64(
            np.diff(np.cumsum(terms)[ends - starts[0]], prepend=np.uint64(0))
        )
    offsets = np.searchsorted(starts, symbols.offsets)
    return Words(Ragged(hashes, offsets), starts, ends, symbols.offsets)


def hash_shingles(words: Words, width: int) -> Ragged:
    """Hash each ``width``-word shingle. A shorter text with at least one word gets one hash."""
    sums = sliding_sums(words.hashes, hash64(np.arange(width)) | np.uint64(1))
    return Ragged(hash64(sums.values), sums.offsets)


def sliding_sums(lists: Ragged, weights: np.ndarray) -> Ragged:
    """Return the weighted sum of each ``len(weights)`` sliding window, zero-padding short lists."""
    lengths, padding = lists.lengths, len(weights) - 1
    starts = lengths_to_offsets(lengths + padding)
    padded = np.zeros(starts[-1] + padding, weights.dtype)
    padded[concat_ranges(starts[:-1], lengths)] = lists.values
    sums = sum(padded[i : i + starts[-1]] * weight for i, weight in enumerate(weights))
    counts = np.maximum(lengths - padding, np.minimum(lengths, 1))
    return Ragged(sums[concat_ranges(starts[:-1], counts)], lengths_to_offsets(counts))

"""License notice detection using patience alignment.

Anchors are words that occur exactly once in both a text range and a notice. The longest subsequence
of anchors with the same order on both sides is kept, and the gaps between them are aligned
recursively. Coverage is the fraction of the notice's words that are aligned.

Few words are unique in a long document, so alignment runs on candidate windows. A match must share
a minimum number of word bigrams with its notice, and these are looked up for a whole batch at once.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from feedpulse.llm.arrays import HashIndex, Ragged, lengths_to_offsets
from feedpulse.llm.frames import make_text_udf, with_fields
from feedpulse.llm.license_notices import STANDARD_NOTICES, Notice
from feedpulse.llm.text import fold_alphanumeric, hash_shingles, tokenize_words

_LICENSES_SCHEMA = (
    "licenses array<struct<license: string, start: long, end: long, coverage: double>>"
)
_SLICE_BYTES = 1 << 20


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = STANDARD_NOTICES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add ``licenses``: the license, span and coverage of each notice found in ``text``, in order.

    The aligned words must include the notice's keywords and cover at least ``min_coverage`` of both
    the notice and the span. Matching ignores case and punctuation. Spans are end-exclusive code
    point offsets. When matches overlap, the one with the best score (aligned words minus missing
    and inserted words) is kept; ties go to the earlier entry in ``notices``.

    Null or empty text yields an empty list. All rows and other columns are preserved; an existing
    ``licenses`` column is overwritten.
    """
    scanner = _Scanner(notices, Fraction(str(min_coverage)))
    scan_udf = make_text_udf(
        lambda texts: [scanner.scan(texts)], _LICENSES_SCHEMA, _SLICE_BYTES
    )
    return with_fields(docs, scan_udf("text"))


def patience_alignment(text: Sequence, notice: Sequence) -> list[tuple[int, int]]:
    """Return index pairs of matching words, increasing in both ``text`` and ``notice``."""
    aligned = []
    gaps = [(0, len(text), 0, len(notice))]
    while gaps:
        text_lo, text_hi, notice_lo, notice_hi = gaps.pop()
        text_index, notice_index = _unique_word_positions(
            text, text_lo, text_hi
        ), _unique_word_positions(notice, notice_lo, notice_hi)
        anchors = _longest_increasing_subsequence(
            [
                (text_index[word], notice_index[word])
                for word in text_index
                if word in notice_index
            ]
        )
        if not anchors:
            # With no anchors, fall back to aligning the gap's common prefix and suffix.
            while (
                text_lo < text_hi
                and notice_lo < notice_hi
                and text[text_lo] == notice[notice_lo]
            ):
                aligned.append((text_lo, notice_lo))
                text_lo, notice_lo = text_lo + 1, notice_lo + 1
            while (
                text_lo < text_hi
                and notice_lo < notice_hi
                and text[text_hi - 1] == notice[notice_hi - 1]
            ):
                text_hi, notice_hi = text_hi - 1, notice_hi - 1
                aligned.append((text_hi, notice_hi))
            continue
        aligned += anchors
        for text_pos, notice_pos in [*anchors, (text_hi, notice_hi)]:
            if text_lo < text_pos and notice_lo < notice_pos:
                gaps.append((text_lo, text_pos, notice_lo, notice_pos))
            text_lo, notice_lo = text_pos + 1, notice_pos + 1
    return sorted(aligned)


def _unique_word_positions(words: Sequence, start: int, stop: int) -> dict:
    positions = {}
    for pos in range(start, stop):
        positions[words[pos]] = None if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos is not None}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


class _Match(NamedTuple):
    """A notice match, ordered best first. ``first`` and ``last`` are word indices in the text."""

    penalty: int
    notice: int
    first: int
    last: int
    coverage: float


class _Scanner:
    def __init__(self, notices: Sequence[Notice], min_coverage: Fraction):
        self.licenses = [notice.license for notice in notices]
        self.min_coverage = min_coverage
        words = tokenize_words([notice.text for notice in notices], fold_alphanumeric)
        key_words = tokenize_words(
            [notice.key_words for notice in notices], fold_alphanumeric
        )
        self.words = [hashes.tolist() for hashes in words.hashes]
        self.key_words = [set(hashes.tolist()) for hashes in key_words.hashes]
        self.pairs = hash_shingles(words, 2)
        self.index = HashIndex(self.pairs.values)

        # Each missing or inserted word breaks at most one bigram of aligned words.
        self.needed = [math.ceil(min_coverage * len(hashes)) for hashes in self.words]
        self.seeds = [
            3 * min_aligned - 1 - len(hashes) - math.floor(min_aligned / min_coverage)
            for min_aligned, hashes in zip(self.needed, self.words)
        ]
        if min(self.seeds, default=1) < 1:
            raise ValueError(
                "a notice is too short for this coverage to be sure of finding it"
            )

    def scan(self, texts: list[str]) -> list[list[tuple]]:
        words = tokenize_words(texts, fold_alphanumeric)
        matches = [set() for _ in texts]
        for notice_id, text_id, window_start in self._windows(hash_shingles(words, 2)):
            matches[text_id].update(
                self._align(words.hashes[text_id], notice_id, window_start)
            )

        def format_match(text_id: int, match: _Match) -> tuple:
            word_offset = words.hashes.offsets[text_id]
            text_start = words.text_starts[text_id]
            start = words.starts[word_offset + match.first]
            end = words.ends[word_offset + match.last]
            return (
                self.licenses[match.notice],
                start - text_start,
                end - text_start,
                match.coverage,
            )

        return [
            [format_match(text_id, match) for match in _remove_overlaps(text_matches)]
            for text_id, text_matches in enumerate(matches)
        ]

    def _windows(self, bigrams: Ragged) -> Iterator[tuple[int, int, int]]:
        """Yield (notice, text, start word) indices for windows with enough matching bigrams."""
        positions, entries = self.index.matches(bigrams.values)
        notices = self.pairs.owners(entries)
        counts = np.bincount(notices, minlength=len(self.words))
        hits_by_notice = Ragged(
            np.argsort(notices, kind="stable"), lengths_to_offsets(counts)
        )
        for notice_id, hits in enumerate(hits_by_notice):
            min_hits = self.seeds[notice_id]
            max_span = len(self.words[notice_id]) // self.min_coverage
            if len(hits) >= min_hits:
                spans = (
                    positions[hits[min_hits - 1 :]]
                    - positions[hits[: len(hits) - min_hits + 1]]
                )
                dense_hits = hits[np.convolve(spans < max_span, np.ones(min_hits)) > 0]
                text_ids = bigrams.owners(positions[dense_hits])
                notice_positions = entries[dense_hits] - self.pairs.offsets[notice_id]
                window_starts = (
                    positions[dense_hits] - bigrams.offsets[text_ids] - notice_positions
                )
                for text_id, window_start in set(
                    zip(text_ids.tolist(), window_starts.tolist())
                ):
                    yield notice_id, text_id, window_start

    def _align(
        self, text: np.ndarray, notice_id: int, window_start: int
    ) -> Iterator[_Match]:
        """Align a notice-length window, then retry with padding unless it matched in full."""
        words = self.words[notice_id]
        for padding in (0, len(words) // self.min_coverage - len(words)):
            start = max(window_start - padding, 0)
            window = text[start : max(window_start + len(words) + padding, 0)].tolist()
            positions = _trim_isolated_ends(
                [pos for pos, _ in patience_alignment(window, words)]
            )
            if len(positions) < self.needed[notice_id]:
                continue
            span = positions[-1] - positions[0] + 1
            is_dense = len(positions) >= self.min_coverage * span
            if is_dense and self.key_words[notice_id] <= {
                window[pos] for pos in positions
            }:
                penalty = (
                    (len(words) - len(positions))
                    + (span - len(positions))
                    - len(positions)
                )
                coverage = len(positions) / len(words)
                yield _Match(
                    penalty,
                    notice_id,
                    start + positions[0],
                    start + positions[-1],
                    coverage,
                )
                if coverage == 1:
                    return


def _trim_isolated_ends(positions: list[int], max_gap: int = 3) -> list[int]:
    """Drop an isolated first or last aligned word, likely a spurious match outside the notice."""
    if len(positions) > 1 and positions[1] - positions[0] > max_gap:
        positions = positions[1:]
    if len(positions) > 1 and positions[-1] - positions[-2] > max_gap:
        positions = positions[:-1]
    return positions


def _remove_overlaps(matches: set[_Match]) -> list[_Match]:
    selected, covered_positions = [], set()
    for match in sorted(matches):
        span = range(match.first, match.last + 1)
        if covered_positions.isdisjoint(span):
            selected.append(match)
            covered_positions.update(span)
    return sorted(selected, key=lambda match: match.first)

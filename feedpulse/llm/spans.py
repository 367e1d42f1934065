"""Column expressions that find and replace text spans within a row, using built-in functions.

Spark can extract regex matches but not their offsets, and its substring scans from the start of
the string on every call. These expressions stay fast on long texts with many spans.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

CONTEXT_CHARS = 40

# Appending to an array copies it, so prefix scans are computed in blocks of this size.
_BLOCK_SIZE = 128


class Finder(NamedTuple):
    """A regex for one ``kind`` of span. ``clue`` names a prefilter that every match passes."""

    kind: str
    clue: str
    pattern: str


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array, with 0 as the initial value."""

    def scan(items: Column, initial: Column) -> Column:
        def accumulate(acc: Column, x: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), x)))

        return aggregate(items, array(initial), accumulate)

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(1), size(items) + 1, lit(_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, _BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, lit(0), combine))
        initial_values = F.slice(scan(totals, lit(0)), 1, size(blocks))
        return flatten(
            zip_with(
                blocks, initial_values, lambda a, b: F.slice(scan(a, b), 2, _BLOCK_SIZE)
            )
        )

    return let(let(values, split_into_blocks), scan_blocks)


def find_spans(text: Column, finders: Sequence[Finder], flags: Column) -> Column:
    """Return all matches in ``text`` as an array of ``kind, start, end, value, before, after``.

    Each finder's matches are leftmost and non-overlapping. Offsets are in code points and
    end-exclusive. ``before`` and ``after`` hold the context, truncated at the finder's adjacent
    matches. A finder runs only if its prefilter flag is true in the ``flags`` struct.
    """

    def run_finder(finder: Finder) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = split(text, finder.pattern).alias("gaps")
            matches = struct(
                lit(finder.kind).alias("kind"), values.alias("values"), gaps
            )
            return when(size(values) > 0, matches)

        values = regexp_extract_all(text, lit(finder.pattern), 0)
        return when(flags[finder.clue], let(values, with_gaps))

    def to_spans(matches: Column) -> Column:
        values, gaps = matches["values"], matches["gaps"]

        def build_span(end: Column, i: Column) -> Column:
            return struct(
                matches["kind"].alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            )

        offset_deltas = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(prefix_scan(offset_deltas, lambda acc, x: acc + x), build_span)

    return flatten(
        transform(F.filter(array(*map(run_finder, finders)), isnotnull), to_spans)
    )


def running_max_ends(spans: Column) -> Column:
    """Return 0 followed by the running maximum of the end offsets of the sorted ``spans``."""
    return concat(
        array(lit(0)), prefix_scan(spans["end"], lambda acc, x: greatest(acc, x))
    )


def replace_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Replace each of the sorted ``spans`` in ``text``; overlapping spans share one replacement."""
    # Decoding strips a leading byte-order mark, so prepend one to keep each segment intact.
    byte_order_mark = lit("\ufeff".encode("utf-32-be"))

    def rebuild(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(byte_order_mark, segment), "UTF-32")

        def render_span(span: Column, i: Column) -> Column:
            prefix = slice_text(max_ends[i], span["start"])
            return when(
                span["start"] >= max_ends[i], concat(prefix, replacement_fn(span))
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, render_span), ""), suffix)

    # UTF-32 uses four bytes per code point, so segments can be sliced without scanning the text.
    utf32 = encode(text, "UTF-32")
    rebuilt = let(
        utf32,
        lambda raw: let(
            running_max_ends(spans), lambda max_ends: rebuild(raw, max_ends)
        ),
    )
    return when(size(spans) > 0, rebuilt).otherwise(text)

"""Vectorized formatting of conversations as training text with a loss mask.

Each turn has five segments: three delimiters, the role and the text. Segment lengths are converted
to cumulative offsets and then to scatter indices, which are used to copy each column's bytes into
one preallocated Arrow buffer. This avoids string concatenation entirely.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedpulse.llm.arrays import split_by_weight, lengths_to_offsets, concat_ranges
from feedpulse.llm.frames import broadcast_if_small, with_fields, materialize_to_parquet
from feedpulse.llm.text import SLICE_BYTES

ESCAPE = "\\"
TRAINED_ROLES = ("assistant",)
BLOCK_TURNS, PIECE_BYTES = 4096, 8 << 20

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_SEGMENTS, _TEXT_SEGMENT = 5, 3
_PIECE_SCHEMA = (
    "n_turns long, text string, loss_spans array<struct<start: long, end: long>>"
)
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Template:
    """Chat template: turn delimiters and other ``reserved`` tokens that are escaped in content.

    In roles and texts, backslashes are doubled and a backslash is inserted after the first
    character of each control token. Unescaping drops each backslash and keeps the next character.
    """

    role_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self):
        for token in (*self.controls, self.role_end, self.turn_end):
            overlaps = any(
                token.endswith(token[:size]) for size in range(1, len(token))
            )
            if len(token) < 2 or ESCAPE in token or overlaps:
                raise ValueError(
                    f"{token!r} is too short, has a backslash or overlaps itself"
                )

    @property
    def controls(self) -> list[str]:
        delimiters = (self.role_start, self.role_end, self.turn_end)
        return [*(delimiter.strip() for delimiter in delimiters), *self.reserved]

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, ESCAPE, ESCAPE * 2)
        for token in self.controls:
            texts = pc.replace_substring(texts, token, token[0] + ESCAPE + token[1:])
        return texts

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and text of each turn in ``formatted``."""
        *turns, remainder = formatted.split(self.turn_end)
        if remainder:
            raise ValueError("the last turn does not end")
        for turn in turns:
            role, delimiter, text = turn[len(self.role_start) :].partition(
                self.role_end
            )
            if not (delimiter and turn.startswith(self.role_start)):
                raise ValueError("a turn lacks its role")
            yield unescape(role), unescape(text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_chats(
    turns: DataFrame,
    template: Template = Template(),
    trained_roles: tuple[str, ...] = TRAINED_ROLES,
    block_turns: int = BLOCK_TURNS,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) as training text.

    Returns ``conv_id, block, piece, n_turns, text, loss_spans``. Loss spans are half-open code
    point ranges covering the text of ``trained_roles``. A typical conversation produces one row.
    Large ones are distributed across tasks in blocks of ``block_turns`` turn numbers, then split at
    turn boundaries into pieces of about ``piece_bytes``. Sort by block and piece to reassemble.

    Null roles and texts become empty strings, and invalid UTF-8 becomes U+FFFD. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows are preserved. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored. Empty input produces empty output.
    """
    window = Window.partitionBy("conv_id", "block").orderBy("said")
    size = _turn_bytes(template)
    byte_offset = (
        F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, 0)) - size
    )
    pieces = (
        _assign_blocks(turns, block_turns)
        .withColumn("piece", floor(byte_offset / piece_bytes))
        .groupBy("conv_id", "block", "piece")
        .agg(sort_array(collect_list("said")).alias("turns"))
    )

    @arrow_udf(_PIECE_SCHEMA)
    def assemble(chats: pa.Array) -> pa.Array:
        return _assemble(chats, template, trained_roles)

    return with_fields(pieces, assemble("turns")).drop("turns")


def _assign_blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """Return ``conv_id``, ``block`` and ``said``, a sortable struct of turn, role and text."""
    max_long = lit(np.iinfo(np.int64).max)
    turn = coalesce(col("turn").cast("long"), max_long)
    role, text = (make_valid_utf8(coalesce(name, lit(""))) for name in ("role", "text"))
    return turns.select(
        "conv_id",
        call_function("div", turn, lit(block_turns)).alias("block"),
        struct(turn.alias("turn"), role.alias("role"), text.alias("text")).alias(
            "said"
        ),
    )


def _turn_bytes(template: Template) -> Column:
    return (
        octet_length("said.role") + octet_length("said.text") + len(template.turn_end)
    )


def _assemble(
    chats: pa.ListArray, template: Template, trained_roles: tuple[str, ...]
) -> pa.Array:
    turns = chats.flatten()
    turn_offsets = lengths_to_offsets(chats.value_lengths().to_numpy())
    columns = [
        pa.repeat(template.role_start, len(turns)),
        template.escape(turns.field("role")),
        pa.repeat(template.role_end, len(turns)),
        template.escape(turns.field("text")),
        pa.repeat(template.turn_end, len(turns)),
    ]

    def compute_segment_offsets(len_fn) -> np.ndarray:
        return lengths_to_offsets(
            np.column_stack([len_fn(column) for column in columns]).ravel()
        )

    byte_offsets = compute_segment_offsets(pc.binary_length)
    buffer = pa.allocate_buffer(byte_offsets[-1])
    for segment, column in enumerate(columns):
        _scatter(
            column, byte_offsets[segment:-1:_SEGMENTS], np.frombuffer(buffer, np.uint8)
        )
    text_offsets = pa.py_buffer(byte_offsets[turn_offsets * _SEGMENTS])
    texts = pa.LargeStringArray.from_buffers(len(chats), text_offsets, buffer).cast(
        pa.string()
    )

    char_offsets = compute_segment_offsets(pc.utf8_length)
    loss_turns = np.flatnonzero(
        pc.is_in(turns.field("role"), pa.array(trained_roles, pa.string()))
    )
    span_offsets = np.searchsorted(loss_turns, turn_offsets)
    chat_starts = np.repeat(
        char_offsets[turn_offsets[:-1] * _SEGMENTS], np.diff(span_offsets)
    )
    bounds = [
        char_offsets[loss_turns * _SEGMENTS + _TEXT_SEGMENT + i] - chat_starts
        for i in (0, 1)
    ]
    spans = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
    )
    fields = [np.diff(turn_offsets), texts, spans]
    return pa.StructArray.from_arrays(fields, ["n_turns", "text", "loss_spans"])


def _scatter(strings: pa.Array, target_offsets: np.ndarray, target: np.ndarray) -> None:
    """Copy each string to its offset in ``target``, in slices to keep the index arrays small."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    source = np.frombuffer(data or b"", np.uint8)
    lengths = np.diff(offsets)
    for start, stop in split_by_weight(lengths, SLICE_BYTES):
        indices = concat_ranges(target_offsets[start:stop], lengths[start:stop])
        target[indices] = source[offsets[start] : offsets[stop]]


def chat_digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Parse the output of ``format_chats`` and compute digests for each conversation.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text in the loss spans. SHA-256 is sequential, so all pieces
    of a large conversation stream through one task, which holds one batch in memory at a time.
    """
    sorted_df = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "piece"
    )
    return _digest_sorted_partitions(sorted_df, template)


def round_trip_digests(
    turns: DataFrame,
    template: Template = Template(),
    trained_roles: tuple[str, ...] = TRAINED_ROLES,
    block_turns: int = BLOCK_TURNS,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Return the same rows as ``chat_digests(format_chats(...))`` with about half the shuffle.

    An initial scan finds conversations that may be split. Only their pieces need a second shuffle;
    all other conversations are parsed in the task that formatted them.
    """
    may_split = (F.min("block") < F.max("block")) | (
        F.sum(_turn_bytes(template)) > piece_bytes
    )
    chats = _assign_blocks(turns, block_turns).groupBy(col("conv_id").alias("cut_id"))
    split_ids = materialize_to_parquet(
        chats.agg(may_split.alias("is_cut")).where("is_cut").select("cut_id")
    )
    split_ids = broadcast_if_small(split_ids, split_ids.count())
    turns = turns.select("conv_id", "turn", "role", "text")

    def format_subset(join_type: str) -> DataFrame:
        subset = turns.join(
            split_ids, col("conv_id").eqNullSafe(col("cut_id")), join_type
        )
        return format_chats(subset, template, trained_roles, block_turns, piece_bytes)

    unsplit_digests = _digest_sorted_partitions(format_subset("left_anti"), template)
    return unsplit_digests.union(chat_digests(format_subset("left_semi"), template))


def _digest_sorted_partitions(formatted: DataFrame, template: Template) -> DataFrame:
    """Compute digests of conversations whose pieces are contiguous and sorted in one partition."""
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece for batch in batches for piece in batch.to_pylist())
        chats = groupby(pieces, lambda piece: piece["conv_id"])
        digests = (
            {"conv_id": conv_id, **_digest(group, template)} for conv_id, group in chats
        )
        while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return formatted.select("conv_id", "text", "loss_spans").mapInArrow(
        digest_partition, schema
    )


def _digest(pieces: Iterable[dict], template: Template) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for piece in pieces:
        counts["formatted_chars"] += len(piece["text"])
        for role, text in template.parse(piece["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in piece["loss_spans"]:
            text = unescape(piece["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }

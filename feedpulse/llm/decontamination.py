"""Detect benchmark items in documents using size-partitioned MinHash containment search.

An item has almost no Jaccard similarity to a document a thousand times its size, so plain MinHash
would miss it. As in LSH Ensemble (Zhu et al., 2016), items are therefore partitioned by size, in
powers of two, and each partition scans the documents in windows of about its items' size.

A shingle shared by an item of size q and a window of size w is the minimum of both with probability
at least 1 / (q + w). With containment t, a MinHash thus matches in some window with probability at
least t * q / (q + w), regardless of where the shingles occur. The signature length is derived from
that bound. Candidates are verified against the shingles of the whole document.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    monotonically_increasing_id,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
)

from feedpulse.functions.columns import evaluate_once
from feedpulse.llm.arrays import (
    HashIndex,
    Ragged,
    distinct,
    find,
    hash64,
    lengths_to_offsets,
    concat_ranges,
)
from feedpulse.llm.frames import (
    make_text_udf,
    scratch_tables,
    with_fields,
    materialize_to_parquet,
)
from feedpulse.llm.text import Words, fold_alphanumeric, hash_shingles, tokenize_words

_LEAKS_SCHEMA = "leaks array<struct<item_id: long, containment: double>>"
# Smaller windows only increase the match probability; larger ones would be mostly padding.
_MAX_WINDOW_SIZE = 64
_SLICE_BYTES = 1 << 20
# Upper bounds on index size: per MinHash, and per item excluding its hashes and shingles.
_BYTES_PER_HASH, _BYTES_PER_ITEM = 44, 64
# Each key sets three bits in one Bloom filter word. These shifts select the bits and the word.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12), 18


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """Add a ``leaks`` column of the ``items`` (item_id, text) contained in ``text``, sorted by id.

    A text contains an item if it has at least ``threshold`` of the item's distinct shingles of
    ``width`` words. Words are case-insensitive alphanumeric runs. An item with fewer words must
    occur in full. Reported containments are exact; the false negative probability per pair is at
    most ``miss_rate``.

    Item shingles and signatures are computed on the executors. If their index fits in
    ``block_bytes``, it is broadcast and the documents are scanned once with no shuffle. Otherwise
    the signatures are joined, which scans the documents three times regardless of the item count.

    Texts and items that are null or have no words match nothing, as does an empty benchmark. Items
    with the same id are reported once, with their highest containment. All rows and other columns
    are preserved; an existing ``leaks`` column is replaced.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and width > 0):
        raise ValueError(
            "threshold and miss_rate must be fractions, and width positive"
        )

    # A window is at most twice the size of its items, so q / (q + w) is at least a third.
    multipliers = _minhash_multipliers(
        math.ceil(math.log(miss_rate) / math.log(1 - threshold / 3))
    )
    with scratch_tables(docs.sparkSession) as materialize:
        signed = materialize(
            _compute_item_signatures(
                items, width, Fraction(str(threshold)), multipliers
            )
        )
        item_bytes = 8 * F.size("shingles").cast("long") + _BYTES_PER_HASH * len(
            multipliers
        )
        size_classes = (
            signed.groupBy("width", "window")
            .agg(F.sum(item_bytes + _BYTES_PER_ITEM))
            .collect()
        )
        if sum(class_bytes for _, _, class_bytes in size_classes) <= block_bytes:
            index = _ItemIndex(signed.toArrow(), multipliers)
            search_udf = make_text_udf(
                lambda texts: [index.search(texts)], _LEAKS_SCHEMA, _SLICE_BYTES
            )
            return with_fields(docs, search_udf("text"))

        windows_by_width = defaultdict(list)
        content_hash = sha2("text", 256)
        for item_width, window, _ in size_classes:
            windows_by_width[item_width].append(window)
        texts = docs.filter(isnotnull("text")).select(
            content_hash.alias("content"), "text"
        )
        candidates = materialize(
            _join_candidates(texts, signed, windows_by_width, multipliers, block_bytes)
        )
        leaks_by_text = materialize_to_parquet(
            _verify_candidates(candidates, texts, signed, list(windows_by_width))
        )

    keyed_docs = docs.select(struct("*").alias("doc"), content_hash.alias("content"))
    leaks = coalesce("leaks", array())
    joined = keyed_docs.join(leaks_by_text, "content", "left")
    return joined.select(col("doc").withField("leaks", leaks).alias("doc")).select(
        "doc.*"
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **search_options) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_leaks`` reports no leaks, unchanged."""
    packed = docs.select("text", struct("*").alias("doc"))
    return (
        find_leaks(packed, items, **search_options)
        .filter(F.size("leaks") == 0)
        .select("doc.*")
    )


def _minhash_multipliers(num_hashes: int) -> np.ndarray:
    """Return odd multipliers, each defining a permutation of the 32-bit shingle hashes."""
    return hash64(np.arange(num_hashes)).astype(np.uint32) | np.uint32(1)


def _compute_item_signatures(
    items: DataFrame, width: int, threshold: Fraction, multipliers: np.ndarray
) -> DataFrame:
    """Compute the size class, shingles and MinHash signature of each item.

    Drops items with no words and adds a surrogate key, ``item``.
    """

    def compute_signatures(texts: list[str]) -> list:
        words = tokenize_words(texts, fold_alphanumeric)
        shingles = hash_shingles(words, width)
        shingle_sets = [distinct(shingles[i]) for i in range(len(texts))]
        hashes = shingles.values.astype(np.uint32)
        non_empty = shingles.lengths > 0
        signatures = np.zeros((len(multipliers), len(texts)), np.uint32)
        for minhashes, multiplier in zip(signatures, multipliers):
            minhashes[non_empty] = np.minimum.reduceat(
                hashes * multiplier, shingles.offsets[:-1][non_empty]
            )
        return [
            np.minimum(words.hashes.lengths, width),
            [min(1 << len(s).bit_length(), _MAX_WINDOW_SIZE) for s in shingle_sets],
            [math.ceil(threshold * len(s)) for s in shingle_sets],
            [s.view(np.int64) for s in shingle_sets],
            list(signatures.T.astype(np.int64, order="C")),
        ]

    schema = "width long, window long, needed long, shingles array<long>, signature array<long>"
    df = items.select(col("item_id").cast("long"), "text")
    df = (
        with_fields(df, make_text_udf(compute_signatures, schema)("text"))
        .filter("needed > 0")
        .drop("text")
    )
    return df.withColumn("item", monotonically_increasing_id())


def _join_candidates(
    texts: DataFrame,
    signed: DataFrame,
    windows_by_width: dict[int, list[int]],
    multipliers: np.ndarray,
    max_filter_bytes: int,
) -> DataFrame:
    """Return candidate ``content, item`` pairs where a window and an item share a MinHash.

    Documents produce several MinHashes per word. A Bloom filter drops most non-matching ones before
    the shuffle, with no false negatives.
    """

    def compute_item_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item, width, window = (
                np.repeat(batch[name].to_numpy(), len(multipliers))
                for name in ("item", "width", "window")
            )
            hash_indices = np.tile(np.arange(len(multipliers)), len(batch))
            keys = _keys(
                width, window, hash_indices, batch["signature"].flatten().to_numpy()
            )
            yield pa.record_batch([item, keys.view(np.int64)], ["item", "key"])

    signatures = signed.select("item", "width", "window", "signature")
    item_keys = signatures.mapInArrow(compute_item_keys, "item long, key long")
    bloom = _build_bloom_filter(
        item_keys, min(4 * len(multipliers) * signed.count(), max_filter_bytes)
    )

    def compute_window_keys(texts: list[str]) -> list:
        words = tokenize_words(texts, fold_alphanumeric)
        keys_by_text = [set() for _ in texts]
        for width, windows in windows_by_width.items():
            for hash_idx, window, text_indices, minhashes in _window_minhashes(
                hash_shingles(words, width), windows, multipliers
            ):
                keys = _keys(width, window, np.array([hash_idx]), minhashes)
                hits = np.flatnonzero(_might_contain(bloom, keys))
                candidate_keys = keys[hits].view(np.int64).tolist()
                for text_idx, key in zip(
                    text_indices[hits % len(text_indices)], candidate_keys
                ):
                    keys_by_text[text_idx].add(key)
        return [[sorted(key_set) for key_set in keys_by_text]]

    text_keys = with_fields(
        texts,
        make_text_udf(compute_window_keys, "keys array<long>", _SLICE_BYTES)("text"),
    )
    text_keys = text_keys.select("content", explode("keys").alias("key"))
    return (
        text_keys.join(item_keys.hint("merge"), "key")
        .select("content", "item")
        .distinct()
    )


def _keys(width, window, hash_indices: np.ndarray, minhashes: np.ndarray) -> np.ndarray:
    """Hash size class, hash index and MinHash to 64-bit keys. Collisions only add candidates."""
    size_class = width * 2 * _MAX_WINDOW_SIZE + window
    return hash64(hash64(size_class << 32 | hash_indices) ^ minhashes.astype(np.uint64))


def _build_bloom_filter(keys: DataFrame, num_bytes: int) -> np.ndarray:
    """Build a Bloom filter of about ``num_bytes`` over the ``key`` column, as 64-bit words."""
    words = np.zeros(max(1, num_bytes // 8), np.int64)
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {n}) & 63))" for n in _BIT_SHIFTS
        )
    )
    word_idx = (shiftrightunsigned("key", _WORD_SHIFT) % len(words)).alias("place")
    nonzero_words = keys.groupBy(word_idx).agg(bit_or(bit_mask).alias("bits")).toArrow()
    words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint64)


def _might_contain(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    words = bloom[(keys >> np.uint64(_WORD_SHIFT)) % np.uint64(len(bloom))]
    all_bits_set = np.ones(len(keys), np.uint64)
    for shift in _BIT_SHIFTS:
        all_bits_set &= words >> (keys >> np.uint64(shift) & np.uint64(63))
    return all_bits_set


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, signed: DataFrame, widths: list
) -> DataFrame:
    """Return ``content, leaks`` for the ``candidates`` that meet the containment threshold."""

    def compute_shingles(texts: list[str]) -> list:
        words = tokenize_words(texts, fold_alphanumeric)
        by_width = [hash_shingles(words, width) for width in widths]
        by_text = (
            np.concatenate([shingles[i] for shingles in by_width])
            for i in range(len(texts))
        )
        return [[distinct(shingles).view(np.int64) for shingles in by_text]]

    candidate_texts = texts.join(
        candidates.select("content").distinct(), "content", "left_semi"
    )
    candidate_texts = candidate_texts.dropDuplicates(["content"])
    candidate_texts = with_fields(
        candidate_texts, make_text_udf(compute_shingles, "present array<long>")("text")
    ).drop("text")
    return (
        candidates.join(signed.drop("signature").hint("merge"), "item")
        .join(candidate_texts.hint("merge"), "content")
        .withColumn(
            "shared", evaluate_once(F.size(array_intersect("present", "shingles")))
        )
        .filter(col("shared") >= col("needed"))
        .groupBy("content", "item_id")
        .agg(F.max(col("shared") / F.size("shingles")).alias("containment"))
        .groupBy("content")
        .agg(sort_array(collect_list(struct("item_id", "containment"))).alias("leaks"))
    )


class _Partition:
    """The MinHash signatures of items of similar size, with an index per hash function."""

    def __init__(self, members: np.ndarray, signatures: np.ndarray):
        self.members = members
        self.indexes = [HashIndex(minhashes) for minhashes in signatures[members].T]


class _ItemIndex:
    """In-memory index of item signatures, partitioned by shingle width and then by window size."""

    def __init__(self, signed: pa.Table, multipliers: np.ndarray):
        self.factors = multipliers
        self.ids = signed["item_id"].to_pylist()
        self.needed = signed["needed"].to_numpy()
        self.sets = Ragged(
            pc.list_flatten(signed["shingles"]).to_numpy().view(np.uint64),
            lengths_to_offsets(pc.list_value_length(signed["shingles"]).to_numpy()),
        )
        signatures = pc.list_flatten(signed["signature"]).to_numpy().astype(np.uint32)
        signatures = signatures.reshape(-1, len(multipliers))

        size_classes = defaultdict(list)
        for item_idx, row in enumerate(signed.select(["width", "window"]).to_pylist()):
            size_classes[row["width"], row["window"]].append(item_idx)
        self.partitions: dict[int, dict[int, _Partition]] = defaultdict(dict)
        for (width, window), item_indices in size_classes.items():
            self.partitions[width][window] = _Partition(
                np.array(item_indices), signatures
            )

    def search(self, texts: list[str]) -> list[list[tuple]]:
        words = tokenize_words(texts, fold_alphanumeric)
        leaks_by_text = [{} for _ in texts]
        for text_idx, item_idx, containment in sorted(
            self._contained(words), key=lambda hit: hit[2]
        ):
            leaks_by_text[text_idx][self.ids[item_idx]] = containment
        return [
            sorted(leaks.items(), key=lambda leak: (leak[0] is not None, leak))
            for leaks in leaks_by_text
        ]

    def _contained(self, words: Words) -> Iterator[tuple[int, int, float]]:
        for width, partitions in self.partitions.items():
            shingles = hash_shingles(words, width)
            text_indices, item_indices = np.divmod(
                _find_candidates(shingles, partitions, self.factors), 1 << 32
            )
            candidates = Ragged(
                item_indices,
                np.searchsorted(text_indices, np.arange(len(shingles) + 1)),
            )
            for text_idx in distinct(text_indices):
                item_sets = self.sets.take(candidates[text_idx])
                _, present = find(np.sort(shingles[text_idx]), item_sets.values)
                overlaps = np.add.reduceat(
                    present, item_sets.offsets[:-1], dtype=np.int64
                )
                for item_idx, overlap, size in zip(
                    candidates[text_idx], overlaps, item_sets.lengths
                ):
                    if overlap >= self.needed[item_idx]:
                        yield text_idx, item_idx, overlap / size


def _window_minhashes(
    shingles: Ragged, windows: Collection[int], multipliers: np.ndarray
) -> Iterator[tuple]:
    """Yield ``(hash_idx, window, text_indices, minhashes)`` per hash function and window size.

    There is one MinHash per window; entry ``i`` is from text ``text_indices[i % len(text_indices)]``.
    """
    # Pad each text to a whole number of windows by repeating its last shingle.
    max_window = max(windows)
    window_counts = -(-shingles.lengths // max_window)
    text_indices = np.repeat(np.arange(len(shingles)), window_counts)
    positions = concat_ranges(
        shingles.offsets[:-1], window_counts * max_window
    ).reshape(-1, max_window)
    # One column per largest window; taking the minimum of each pair of rows doubles the window size.
    positions = np.minimum(
        positions.T, shingles.offsets[text_indices + 1] - 1, order="C"
    )
    hash_matrix = shingles.values.astype(np.uint32).take(positions)

    for hash_idx, multiplier in enumerate(multipliers):
        minhashes = hash_matrix * multiplier
        for window in sorted(windows):
            while len(minhashes) * window > max_window:
                minhashes = np.minimum(minhashes[::2], minhashes[1::2])
            yield hash_idx, window, text_indices, minhashes.ravel()


def _find_candidates(
    shingles: Ragged, partitions: dict[int, _Partition], multipliers: np.ndarray
) -> np.ndarray:
    """Return sorted ``text << 32 | item`` index pairs where a window and item share a MinHash."""
    pairs = np.empty(0, np.int64)
    for hash_idx, window, text_indices, minhashes in _window_minhashes(
        shingles, partitions, multipliers
    ):
        hits, members = partitions[window].indexes[hash_idx].matches(minhashes)
        if len(hits):
            matched_pairs = (
                text_indices[hits % len(text_indices)] << 32
                | partitions[window].members[members]
            )
            pairs = distinct(np.append(pairs, matched_pairs))
    return pairs

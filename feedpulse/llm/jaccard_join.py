"""Group near-duplicate documents with an exact Jaccard self-join on word shingles.

No step drops a matching pair or materializes one row per pair:

1. Deduplicate documents with identical shingle sets.
2. Filter on each set's extended prefix, a fraction of its shingles. A set whose extended prefix is
   almost entirely unique cannot match another, which prunes most of a corpus.
3. Order the shingles of the remaining sets by exact frequency. Sets that share a prefix shingle are
   assigned to a common cell.
4. Split large cells into tiles of bounded size. Each tile is joined using set-relation skipping and
   returns one row per linked set: its link count and the minimum id it is connected to.
"""

import hashlib
import math
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from feedpulse.llm.arrays import Ragged, distinct, lengths_to_offsets
from feedpulse.llm.frames import (
    broadcast_if_small,
    make_text_udf,
    scratch_tables,
    shuffle_partitions,
    with_fields,
    materialize_to_parquet,
)
from feedpulse.llm.set_relations import similar_sets
from feedpulse.llm.text import fold_ascii, hash_shingles, sliding_sums, tokenize_words
from feedpulse.operators.links import connected_components
from feedpulse.operators.lookup import skew_aware_join

# Prefixes are extended by a margin of 1/20 of the set size, plus 8. Any margin gives exact results;
# a larger one shuffles more data in step 2 but produces fewer false positives.
_MARGIN_DIVISOR, _MARGIN_BASE = 20, 8


def jaccard_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    chunk_sets: int = 1024,
    chunk_shingles: int = 400_000,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` per document in ``docs`` (doc_id, text).

    Text is split on ASCII whitespace, with A to Z lowercased. A document's set is its distinct
    shingles of ``width`` words, compared by 64-bit hash; a shorter document is a single shingle.
    Two documents are linked if their Jaccard similarity is at least ``threshold``.
    ``component_id`` is the minimum id in the connected component, and ``n_links`` is the number of
    other documents linked directly. A task joins two chunks of about ``chunk_sets`` sets and
    ``chunk_shingles`` shingles at a time, regardless of group size.

    A text that is null or has no words has an empty set and no links. Rows with a null id are
    dropped. Rows that share an id are treated as one document, represented by their largest set.
    Other columns are ignored, and empty input gives empty output.
    """
    if not (0 < threshold <= 1 and width > 0):
        raise ValueError("threshold must be above 0 and at most 1, and width positive")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    spark = docs.sparkSession
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    texts = docs_with_id.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_key"), "text"
    )

    def get_extended_prefix_length(size: int) -> int:
        return (
            size
            - math.ceil(min_similarity * size)
            + size // _MARGIN_DIVISOR
            + _MARGIN_BASE
        )

    with scratch_tables(spark) as materialize:
        with scratch_tables(spark) as materialize_prefixes:
            prefixes = materialize_prefixes(
                _shingle_sets(texts, width, get_extended_prefix_length)
            )
            largest_set = F.max(struct("size", "digest", "text_key")).alias("set")
            doc_sets = materialize(
                prefixes.groupBy("doc_id").agg(largest_set).select("doc_id", "set.*")
            )
            sets = materialize(_distinct_sets(doc_sets))
            deduped_prefixes = _representative_rows(sets.hint("merge"), prefixes)
            candidates = materialize(
                _filter_by_prefix_overlap(deduped_prefixes, sets, min_similarity)
            )
        candidate_texts = _representative_rows(
            broadcast_if_small(candidates, candidates.count()), texts
        )
        full_sets = materialize(
            _shingle_sets(candidate_texts, width, lambda size: size)
        )
        cells = materialize(
            _assign_cells(
                full_sets, materialize(_shared_shingles(full_sets)), min_similarity
            )
        )
        linked = materialize(
            _join_tiles(
                _build_tiles(full_sets, cells, chunk_sets, chunk_shingles),
                min_similarity,
            )
        )

        roots = connected_components(linked.select("doc_id", "root")).toDF(
            "doc_id", "root"
        )
        components_by_digest = (
            sets.join(
                linked.groupBy("doc_id").agg(F.sum("links").alias("links")),
                "doc_id",
                "left",
            )
            .join(roots, "doc_id", "left")
            .select(
                "digest",
                coalesce("root", "doc_id").alias("root"),
                (col("copies") - 1 + coalesce("links", lit(0))).alias("links"),
            )
        )
        return materialize_to_parquet(
            doc_sets.join(components_by_digest, "digest", "left").select(
                "doc_id",
                col("size").alias("n_shingles"),
                coalesce("root", "doc_id").alias("component_id"),
                coalesce("links", lit(0)).alias("n_links"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each group found by ``jaccard_groups``, unchanged.

    Among rows that share an id, the longest text is kept. All rows with a null id are kept.
    """
    groups = jaccard_groups(docs, width, threshold)
    duplicates = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    docs_with_id = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("doc")
    )
    longest_first = Window.partitionBy("doc_id").orderBy(
        octet_length("doc.text").desc(), "doc.text"
    )
    deduped = (
        docs_with_id.join(duplicates, "doc_id", "left_anti")
        .withColumn("place", row_number().over(longest_first))
        .filter(col("place") == 1)
    )
    return deduped.select("doc.*").union(docs.filter(col("doc_id").isNull()))


def _shingle_sets(
    texts: DataFrame, width: int, prefix_length: Callable[[int], int]
) -> DataFrame:
    """Compute each text's set ``size``, ``digest`` and first ``prefix_length(size)`` shingles.

    A shingle's most significant byte decreases as its words get longer. Sorted sets thus start with
    their longest shingles, which approximates rarest-first order before frequencies are known.
    """

    def compute_shingles(batch: list[str]) -> list:
        words = tokenize_words(batch, fold_ascii)
        hashes = hash_shingles(words, width)
        word_lengths = Ragged(words.ends - words.starts, words.hashes.offsets)
        shingle_lengths = np.minimum(
            sliding_sums(word_lengths, np.ones(width, np.int64)).values, 255
        )
        sort_keys = (127 - shingle_lengths) << 56 | (
            hashes.values >> np.uint64(8)
        ).view(np.int64)
        sets = [distinct(shingles) for shingles in Ragged(sort_keys, hashes.offsets)]
        prefixes = [shingles[: prefix_length(len(shingles))] for shingles in sets]
        return [
            [len(shingles) for shingles in sets],
            [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
            pa.ListArray.from_arrays(
                lengths_to_offsets([*map(len, prefixes)]), np.concatenate(prefixes)
            ),
        ]

    shingle_udf = make_text_udf(
        compute_shingles, "size long, digest binary, shingles array<long>"
    )
    return with_fields(texts, shingle_udf("text")).drop("text")


def _distinct_sets(doc_sets: DataFrame) -> DataFrame:
    """Deduplicate non-empty sets, keeping the minimum id and the number of ``copies`` of each."""
    return (
        doc_sets.filter(col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("doc_id"),
            min_by("text_key", "doc_id").alias("text_key"),
            count("*").alias("copies"),
        )
    )


def _representative_rows(sets: DataFrame, df: DataFrame) -> DataFrame:
    """Select the row of ``df`` that represents each of ``sets``, with its number of ``copies``."""
    join_keys = ["doc_id", "text_key"]
    return df.join(sets.select(*join_keys, "copies"), join_keys).dropDuplicates(
        join_keys
    )


def _min_overlap(size: Column, min_similarity: Fraction) -> Column:
    """Return the minimum overlap for a match, which is also the minimum size of a matching set."""
    rounded_up = size * min_similarity.numerator + (min_similarity.denominator - 1)
    return call_function("div", rounded_up, lit(min_similarity.denominator))


def _filter_by_prefix_overlap(
    prefixes: DataFrame, sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Keep the ``sets`` whose extended prefix shares enough shingles with others to allow a match.

    In each of two linked sets, the first k shared shingles fall within the first m + k positions,
    where m is the most shingles that the other set may lack. Their extended prefixes therefore
    share at least as many shingles as the smaller margin, or their entire overlap.
    """

    def get_margin(size: Column) -> Column:
        return floor(size / _MARGIN_DIVISOR) + _MARGIN_BASE

    unique_counts = (
        prefixes.select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
    size = col("size")
    min_overlap = _min_overlap(size, min_similarity)
    num_shared = least(size, size - min_overlap + get_margin(size)) - coalesce(
        "private", lit(0)
    )
    is_candidate = num_shared >= least(get_margin(min_overlap), min_overlap)
    return (
        sets.join(unique_counts, "doc_id", "left").filter(is_candidate).drop("private")
    )


def _shared_shingles(sets: DataFrame) -> DataFrame:
    """Return the shingles that occur in multiple sets, with their frequency in ``holders``.

    Shingles that occur in exactly the same sets form an equivalence ``class``.
    """
    return (
        sets.select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), bit_xor(xxhash64("doc_id")).alias("class"))
        .filter(col("holders") > 1)
    )


def _assign_cells(
    sets: DataFrame, shared_shingles: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return ``doc_id, size, cell`` assignments such that any two linked sets share a cell.

    Shingle classes are ordered rarest first, so boilerplate only appears in the prefixes of sets
    that contain little else. Linked sets share a class in their prefixes, and the cell id is the
    minimum id of the sets with that class in their prefix. The many classes of a group of near
    duplicates therefore map to only a few cells.
    """
    exploded = sets.select("doc_id", "size", explode("shingles").alias("shingle"))
    classes = (
        exploded.join(shared_shingles, "shingle")
        .groupBy("doc_id", "size", "holders", "class")
        .count()
    )
    # A class starts within the prefix if it and the more frequent classes reach the minimum overlap.
    most_frequent_first = Window.partitionBy("doc_id").orderBy(
        desc("holders"), desc("class")
    )
    prefixes = classes.withColumn(
        "suffix", F.sum("count").over(most_frequent_first)
    ).filter(col("suffix") >= _min_overlap(col("size"), min_similarity))
    cells = (
        prefixes.groupBy("class")
        .agg(F.min("doc_id").alias("cell"), count("*").alias("sets"))
        .filter(col("sets") > 1)
    )
    return (
        skew_aware_join(prefixes, cells, "class")
        .select("doc_id", "size", "cell")
        .distinct()
    )


def _build_tiles(
    sets: DataFrame, cells: DataFrame, chunk_sets: int, chunk_shingles: int
) -> DataFrame:
    """Hash-partition cells into chunks and emit each set once per tile (a pair of chunks)."""
    load_factor = greatest(count("*") / chunk_sets, F.sum("size") / chunk_shingles)
    chunk_counts = cells.groupBy("cell").agg(ceil(load_factor).alias("chunks"))
    cells_by_doc = (
        skew_aware_join(cells, chunk_counts, "cell")
        .groupBy("doc_id")
        .agg(collect_list(struct("cell", "chunks")).alias("visits"))
    )
    chunk_id = pmod(xxhash64("doc_id"), col("chunks"))
    return (
        sets.join(broadcast_if_small(cells_by_doc, cells.count()), "doc_id")
        .select("*", inline("visits"))
        .withColumn("other", explode(sequence(lit(0), col("chunks") - 1)))
        .select(
            "cell",
            least(chunk_id, "other").alias("left"),
            greatest(chunk_id, "other").alias("right"),
            chunk_id.alias("chunk"),
            F.filter("visits.cell", lambda cell: cell < col("cell")).alias(
                "earlier_cells"
            ),
            "doc_id",
            "copies",
            "shingles",
        )
    )


def _join_tiles(tiles: DataFrame, min_similarity: Fraction) -> DataFrame:
    def sort_and_join(tile: pa.Table) -> pa.Table:
        return _join_tile(tile.sort_by("doc_id"), min_similarity)

    # Tiles are compute-heavy for their size, so AQE must not coalesce the partitions.
    tile_keys = ["cell", "left", "right"]
    repartitioned = tiles.repartition(
        shuffle_partitions(tiles.sparkSession), *tile_keys
    )
    return repartitioned.groupBy(*tile_keys).applyInArrow(
        sort_and_join, "doc_id long, root long, links long"
    )


def _join_tile(tile: pa.Table, min_similarity: Fraction) -> pa.Table:
    """Join a tile's two chunks, counting each link once, in the lowest cell that has both sets."""
    ids, copies, chunk_ids = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "chunk")
    )
    left = tile["left"][0].as_py()
    right = tile["right"][0].as_py()
    shingles = tile["shingles"].combine_chunks()
    sets = Ragged(
        shingles.flatten().to_numpy(),
        lengths_to_offsets(shingles.value_lengths().to_numpy()),
    )
    earlier_cell_masks = _bit_masks(tile["earlier_cells"].to_pylist())

    roots = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    for set_idx, matches in similar_sets(
        sets, np.flatnonzero(chunk_ids == left), min_similarity
    ):
        matches = matches[
            matches > set_idx if left == right else chunk_ids[matches] == right
        ]
        if earlier_cell_masks[set_idx]:
            matches = matches[
                earlier_cell_masks[matches] & earlier_cell_masks[set_idx] == 0
            ]
        link_counts[set_idx] += copies[matches].sum()
        link_counts[matches] += copies[set_idx]
        if np.any(roots[matches] != roots[set_idx]):
            merged_roots = np.append(roots[matches], roots[set_idx])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return pa.table({"doc_id": ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _bit_masks(lists: list[list]) -> np.ndarray:
    """Encode each list as a bitmask with one bit per value, so masks intersect when lists do."""
    bit_positions = {}
    masks = [
        sum(
            1 << bit_positions.setdefault(value, len(bit_positions)) for value in values
        )
        for values in lists
    ]
    return np.array(masks, object)

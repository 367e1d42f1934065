"""Exact top-k inner-product search with an impact-ordered, score-at-a-time index.

Each non-zero component of a vector is a posting. A segment groups the postings with the same
dimension, sign and quantization level, and assigns them a single impact. Queries process the
segments from the highest level down, adding impacts to a per-vector accumulator.

For each level, the index stores the norm of every vector's residual, which by Cauchy-Schwarz bounds
the difference between the accumulator and the true score. A query terminates only when these bounds
exclude all but a few vectors from its top k. Those candidates are rescored in exact integer
arithmetic.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from feedpulse.llm.arrays import Ragged, run_starts
from feedpulse.llm.frames import shuffle_partitions, materialize_to_parquet
from feedpulse.operators.ranking import top_n_per_key

_LEVELS_PER_DOUBLING = 4
# Queries are processed in batches of this size to amortize segment reads.
_QUERIES_PER_PASS = 128
# Rescoring one vector in this many costs about as much as reading one more level.
_RESCORE_SHARE = 64


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize ``embeddings`` (vec_id, embedding) to ``vec_id, vector`` using ``floor(scale * x)``.

    Rows are dropped if their id or vector is null, if a component is null or not finite, or if the
    vector's norm is so large that its scores could overflow 64 bits.
    """
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    # A null component makes the sum null, and Spark orders NaN above every number.
    fits_int64 = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < 2.0**62
    valid_embeddings = embeddings.filter(col("vec_id").isNotNull() & fits_int64)
    vector = transform(scaled, lambda component: floor(component))
    return valid_embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))


def build_index(
    vectors: DataFrame, location: str | None = None, shard_rows: int = 8192
) -> DataFrame:
    """Index ``vectors`` (vec_id, vector) and write one row per shard to ``location``.

    Each shard holds about ``shard_rows`` vectors. Sharding is by id hash, so identical vectors are
    spread across shards. Duplicate rows are indexed once.
    """
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))

    def build_shard(table: pa.Table) -> pa.Table:
        shard = Shard.build(
            table["vec_id"].to_numpy(), _to_matrix(table["vector"].combine_chunks())
        )
        return pa.table({"shard": table["shard"][:1], "content": [shard.to_bytes()]})

    sharded = _assign_buckets(vectors, "shard", num_shards).repartition(
        num_shards, "shard"
    )
    return materialize_to_parquet(
        sharded.groupBy("shard").applyInArrow(
            build_shard, "shard long, content binary"
        ),
        location,
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = 4096
) -> DataFrame:
    """Return the top ``k`` inner products per query as ``query_id, rank, vec_id, score``.

    ``queries`` has the output schema of ``quantize_embeddings``. Each block of about ``block_rows``
    queries is searched against each shard in a task. A query never matches its own id, ties go to
    the smaller id, and all candidates are returned if there are fewer than ``k``. Shorter vectors
    are zero-padded. Queries with the same id share one ranking. The result is empty if there are no
    queries or no vectors.
    """
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    query_blocks = (
        _assign_buckets(queries, "block", num_blocks)
        .groupBy("block")
        .agg(collect_list(struct("vec_id", "vector")).alias("queries"))
        .withColumn("shard", _explode_range_inclusive(last_shard))
    )
    shards = index.withColumn("block", _explode_range_inclusive(num_blocks - 1))
    # Tiles are compute-heavy for their size, so AQE must not coalesce the partitions.
    join_keys = ["shard", "block"]
    num_partitions = shuffle_partitions(index.sparkSession)
    tiles = shards.repartition(num_partitions, *join_keys).join(
        query_blocks.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, block in zip(batch["content"], batch["queries"]):
                yield from _search_tile(
                    Shard.from_bytes(content.as_py()), block.values, k
                )

    shard_results = tiles.mapInArrow(
        search_tiles, "query_id long, vec_id long, score long"
    )
    top_k = top_n_per_key(
        shard_results, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _explode_range_inclusive(end: int) -> Column:
    return explode(sequence(lit(0), lit(end).cast("long")))


def _assign_buckets(vectors: DataFrame, bucket_col: str, num_buckets: int) -> DataFrame:
    bucket = pmod(xxhash64("vec_id"), num_buckets)
    return vectors.select("vec_id", "vector").distinct().withColumn(bucket_col, bucket)


def _to_matrix(vectors: pa.ListArray, num_columns: int | None = None) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``num_columns``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), num_columns or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :num_columns]


@dataclass(frozen=True)
class Shard:
    """Index over a subset of the vectors. Segments are numbered from the highest level down."""

    ids: np.ndarray
    vectors: np.ndarray
    postings: np.ndarray
    segment_starts: np.ndarray
    segment_dimensions: np.ndarray
    segment_impacts: np.ndarray
    level_starts: np.ndarray
    # Upper bound on the residual norm (vector minus accumulated impacts), by [levels read, vector].
    remainders: np.ndarray

    @staticmethod
    def build(ids: np.ndarray, vectors: np.ndarray) -> "Shard":
        rows, dimensions = np.nonzero(vectors)
        values = vectors[rows, dimensions].astype(float)
        levels = (_LEVELS_PER_DOUBLING * np.log2(np.abs(values))).astype(np.int64)
        segment_keys = (dimensions - levels * vectors.shape[1]) * 2 + (values < 0)
        order = np.argsort(segment_keys, kind="stable")
        rows = rows[order]
        values = values[order]
        starts = run_starts(segment_keys[order])
        lengths = np.diff(starts, append=len(rows))
        impacts = (np.add.reduceat(values, starts) / lengths).astype(np.float32)
        level_starts = np.append(run_starts(levels[order[starts]]), len(starts))
        segment_starts = np.append(starts, len(rows))

        # Sum read levels (rounding errors) and unread ones (full values) separately to avoid cancellation.
        level_indices = np.repeat(
            np.arange(len(level_starts) - 1), np.diff(segment_starts[level_starts])
        )
        squared_errors, squared_values = np.zeros((2, len(level_starts), len(ids)))
        np.add.at(
            squared_errors,
            (level_indices + 1, rows),
            (values - np.repeat(impacts, lengths)) ** 2,
        )
        np.add.at(squared_values, (level_indices, rows), values**2)
        residual_norms = np.sqrt(
            squared_errors.cumsum(axis=0) + squared_values[::-1].cumsum(axis=0)[::-1]
        )
        # Accumulators are float32, so widen the bounds to cover the rounding error of every addition.
        residual_norms += (
            residual_norms[0] * (vectors.shape[1] + 8) * 2 * np.finfo(np.float32).eps
        )
        return Shard(
            ids,
            vectors.astype(np.min_scalar_type(-1 - np.abs(vectors).max(initial=0))),
            rows.astype(np.min_scalar_type(len(ids))),
            segment_starts,
            dimensions[order[starts]],
            impacts,
            level_starts,
            residual_norms.astype(np.float32),
        )

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @staticmethod
    def from_bytes(content: bytes) -> "Shard":
        return Shard(**np.load(io.BytesIO(content)))

    def possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield each query's index, its top-``k`` candidate rows and the number of postings read."""
        segments = Ragged(self.postings.astype(np.intp), self.segment_starts)
        query_norms = np.maximum(np.linalg.norm(queries, axis=1), 1)
        weights = np.ascontiguousarray(queries.T / query_norms, np.float32)
        scores = np.where(
            self.ids[:, None] == query_ids, np.float32(-np.inf), np.float32(0)
        )
        active = np.arange(len(queries))
        max_candidates = max(2 * k, len(self.ids) // _RESCORE_SHARE)

        for level, first_segment in enumerate(self.level_starts):
            lower_bounds = (
                self._assured(scores, queries[active], k) / query_norms[active]
            )
            is_candidate = scores + self.remainders[level][
                :, None
            ] >= lower_bounds.astype(np.float32)
            is_last = level == len(self.level_starts) - 1
            is_done = is_last | (
                is_candidate.sum(axis=0, dtype=np.int32) <= max_candidates
            )
            for query_idx, candidate_mask in zip(
                active[is_done], is_candidate.T[is_done]
            ):
                rows = np.flatnonzero(
                    candidate_mask & (self.ids != query_ids[query_idx])
                )
                yield query_idx, rows, segments.offsets[first_segment]
            if is_done.all():
                return
            if is_done.any():
                active = active[~is_done]
                scores = scores.compress(~is_done, 1)
                weights = weights.compress(~is_done, 1)
            for segment in range(first_segment, self.level_starts[level + 1]):
                contributions = (
                    self.segment_impacts[segment]
                    * weights[self.segment_dimensions[segment]]
                )
                scores[segments[segment]] += contributions

    def _assured(self, scores: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Lower-bound each query's ``k``-th best score by rescoring the top row of each row range."""
        if len(scores) < k:
            return np.full(len(queries), -np.inf)
        bounds = (
            np.linspace(0, len(scores), min(len(scores), 4 * k) + 1).round().astype(int)
        )
        top_rows = np.array(
            [
                start + scores[start:end].argmax(axis=0)
                for start, end in zip(bounds, bounds[1:])
            ]
        )
        exact_scores = np.einsum("gqd,qd->gq", self.vectors[top_rows], queries)
        is_self_match = np.isinf(np.take_along_axis(scores, top_rows, axis=0))
        return np.sort(np.where(is_self_match, -np.inf, exact_scores), axis=0)[-k]


def _search_tile(
    shard: Shard, block: pa.StructArray, k: int
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(block), _QUERIES_PER_PASS):
        query_ids, vectors = block[start : start + _QUERIES_PER_PASS].flatten()
        query_ids = query_ids.to_numpy()
        queries = _to_matrix(vectors, shard.vectors.shape[1])
        results = []
        for query_idx, rows, _ in shard.possible_members(query_ids, queries, k):
            scores = shard.vectors[rows] @ queries[query_idx]
            top_k = np.lexsort((shard.ids[rows], -scores))[:k]
            results.append(
                [
                    np.full(len(top_k), query_ids[query_idx]),
                    shard.ids[rows[top_k]],
                    scores[top_k],
                ]
            )
        yield pa.record_batch(list(np.hstack(results)), ["query_id", "vec_id", "score"])

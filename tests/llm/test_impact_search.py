import math

import numpy as np
import pytest

from feedpulse.llm import jobs, jobs_sql
from feedpulse.llm.impact_search import Shard, build_index, quantize_embeddings, search
from feedpulse.llm.tables import SCHEMAS
from tests.llm.support import (
    get_executed_plan,
    run_sql,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, create_df


@pytest.mark.parametrize("spread", [1, 32, 10**8])
def test_search_terminates_early_without_pruning_top_k_results(spread):
    vectors = np.floor(np.random.default_rng(9).normal(0, spread, (3000, 32))).astype(
        np.int64
    )
    ids = np.arange(len(vectors))
    shard = Shard.from_bytes(Shard.build(ids, vectors).to_bytes())
    results = list(shard.possible_members(ids[:60], vectors[:60], 5))
    assert sorted(query_id for query_id, _, _ in results) == list(range(60))
    for query_id, candidates, _ in results:
        other_ids = np.delete(ids, query_id)
        scores = vectors[other_ids] @ vectors[query_id]
        assert (
            set(other_ids[scores >= np.sort(scores)[-5]])
            <= set(candidates)
            <= set(other_ids)
        )
    assert np.mean([len(candidates) for _, candidates, _ in results]) < 50
    assert (
        np.mean([entries_read for _, _, entries_read in results]) < 0.85 * vectors.size
    )


def test_tiled_search_matches_brute_force_on_edge_case_vectors(spark):
    rng = np.random.default_rng(1)
    valid_vectors = {n: (rng.integers(-8, 9, 6) / 16).tolist() for n in range(-20, 120)}
    valid_vectors |= {n: valid_vectors[0] for n in range(200, 260)}
    valid_vectors |= {
        300: [0.0] * 6,
        301: [],
        302: [0.5],
        303: [0.25] * 5000,
        304: [-0.001, 4096.0],
    }
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf], [1e30]]
    rows = [
        *valid_vectors.items(),
        (5, valid_vectors[5]),
        (None, [1.0]),
        *enumerate(invalid_vectors, 400),
    ]
    vectors_df = quantize_embeddings(
        with_conflicting_columns(
            create_df(spark, rows, SCHEMAS["embeddings"]), "vector"
        )
    )
    result_df = search(
        build_index(vectors_df, shard_rows=40), vectors_df, k=4, block_rows=90
    )

    quantized = {
        n: [math.floor(256 * x) for x in vector] for n, vector in valid_vectors.items()
    }
    expected = []
    for query_id, query_vector in quantized.items():
        scores = [
            (-sum(map(int.__mul__, query_vector, quantized[n])), n)
            for n in quantized
            if n != query_id
        ]
        expected += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scores)[:4], 1)
        ]
    assert_same_rows(result_df, expected)
    assert "Cartesian" not in get_executed_plan(
        result_df
    ) and "NestedLoop" not in get_executed_plan(result_df)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([(1, [1.0])], []),
        ([(0, [1.0])], []),
        ([(0, [0.0]), (2, [0.0]), (1, [0.0])], [(0, 1, 1, 0), (0, 2, 2, 0)]),
    ],
)
def test_handles_fewer_than_k_candidates(spark, tmp_path, rows, expected):
    assert_same_rows(
        jobs.top_k_search(spark, write_corpus(tmp_path, embeddings=rows)), expected
    )


def test_sample_vectors_match_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, jobs_sql.TOP_K_SEARCH)
    assert_same_rows(jobs.top_k_search(spark, sample_dir), expected)

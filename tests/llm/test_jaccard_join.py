import random
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedpulse.llm import frames, jobs, jobs_sql
from feedpulse.llm.arrays import Ragged, lengths_to_offsets
from feedpulse.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from feedpulse.llm.set_relations import SkippingIndex, similar_sets
from tests.llm.support import (
    replace_words,
    prose,
    run_sql,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df


def to_ragged(sets: list[set]) -> Ragged:
    return Ragged(
        np.array([token for tokens in sets for token in tokens]),
        lengths_to_offsets([*map(len, sets)]),
    )


def brute_force_jaccard_join(
    texts: list, width: int, threshold: Fraction
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    sets = [extract_shingles(text) for text in texts]
    groups, link_counts = list(range(len(sets))), [0] * len(sets)
    for (a, first), (b, second) in combinations(enumerate(sets), 2):
        overlap = len(first & second)
        if overlap and overlap >= threshold * (len(first) + len(second) - overlap):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_group, max_group = sorted((groups[a], groups[b]))
            groups = [min_group if group == max_group else group for group in groups]
    return list(zip(range(len(sets)), map(len, sets), groups, link_counts))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 13), max_size=9), min_size=1, max_size=25),
    st.sampled_from(
        [Fraction(1, 3), Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
    ),
)
def test_skipping_index_finds_all_similar_sets(excluded_sets, threshold):
    sets = [set(range(14)) - excluded for excluded in excluded_sets]
    results = list(similar_sets(to_ragged(sets), np.arange(len(sets)), threshold))
    assert sorted(set_id for set_id, _ in results) == list(range(len(sets)))
    for set_id, matches in results:
        similarities = [
            Fraction(len(sets[set_id] & other), len(sets[set_id] | other))
            for other in sets
        ]
        assert matches.tolist() == [
            n for n, similarity in enumerate(similarities) if similarity >= threshold
        ]


def test_near_duplicates_reuse_single_index_probe():
    sets = to_ragged([set(range(100)) - {n} | {1000 + n} for n in range(50)])
    probe = SkippingIndex.candidates
    with mock.patch.object(
        SkippingIndex, "candidates", autospec=True, side_effect=probe
    ) as mock_probe:
        results = list(similar_sets(sets, np.arange(50), Fraction(9, 10)))
    assert mock_probe.call_count == 1 and all(
        len(matches) == 50 for _, matches in results
    )


def test_positional_filter_skips_entries_that_cannot_match():
    early_overlap = set(range(10))
    late_overlap = {*range(5), *range(20, 25)}
    index = SkippingIndex(
        to_ragged([early_overlap, late_overlap, *[set(range(5, 10))] * 3])
    )
    assert index.candidates(0, Fraction(4, 5)).tolist() == [0]


def build_edge_case_corpus() -> list:
    rng = random.Random(8)
    base = prose(1, 120)
    passage = prose(2, 80)
    chain = prose(3, 400).split()
    texts = [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "One\ttwo",
        "É é",
        "é é",
        "a b",
    ]
    texts += [base] * 20 + [replace_words(base, seed, seed % 5) for seed in range(70)]
    texts += [f"{passage} {prose(seed, seed % 40)}" for seed in range(100, 160)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 120, 4)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(120)]
    texts += [
        long_text := prose(4, 40_000),
        replace_words(long_text, 1, 300),
        replace_words(long_text, 2, 3000),
        "ha " * 9999,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, threshold, tiling",
    [(3, "0.9", {}), (5, "0.8", {"chunk_sets": 9}), (1, "0.5", {})],
)
def test_groups_and_link_counts_match_brute_force(
    spark, monkeypatch, width, threshold, tiling
):
    if tiling:
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    texts = build_edge_case_corpus()
    docs_df = with_conflicting_columns(
        create_texts_df(spark, texts), "size", "digest", "shingles", "component_id"
    )
    groups_df = jaccard_groups(docs_df, width, float(threshold), **tiling)
    assert_same_rows(
        groups_df, brute_force_jaccard_join(texts, width, Fraction(threshold))
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text, other_text = prose(1, 200), prose(2, 200)
    expected_rows = [(1, text), (4, other_text), (5, None), (6, None), (None, text)]
    duplicate_rows = [
        (1, text),
        (2, text.upper()),
        (3, replace_words(text, 1, 1)),
        (4, "shorter"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, duplicate_rows + expected_rows, "doc_id long, text string"),
        "place",
        "doc",
    )
    assert_same_rows(
        drop_near_duplicates(docs_df), [(*row, *["extra"] * 3) for row in expected_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_groups(create_texts_df(spark, [])).collect() == []


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, jobs_sql.JACCARD_JOIN)
    assert_same_rows(jobs.jaccard_join(spark, sample_dir), expected)

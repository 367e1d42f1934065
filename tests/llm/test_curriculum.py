import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map

from feedpulse.llm import jobs
from feedpulse.llm.curriculum import mix_sources
from tests.llm.support import (
    collect_by_id,
    get_executed_plan,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df

DOCS_SCHEMA = "doc_id long, source string, tokens long"
SCHEDULES_SCHEMA = "source string, schedule array<double>"


def reference_token_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s, share in shares.items()
            if share > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_each_source_meets_redistributed_token_target(spark, tmp_path):
    rng = random.Random(4)
    sources = ["", "B", "a", "hot", "wordless", "z", "é", "😀", None]
    texts = [
        None,
        "",
        " \t\n",
        "no\u00a0break",
        *("word " * n for n in range(1, 90, 7)),
    ]
    skewed_sources = sources + ["hot"] * 4
    rows = [
        (n, rng.choice(texts), None, rng.choice(skewed_sources), 0) for n in range(600)
    ]
    rows = [
        (n, None if s == "wordless" else text, lang, s, c)
        for n, text, lang, s, c in rows
    ]
    rows.append((600, "long " * 5000, None, "z", 0))
    mix = collect_by_id(
        jobs.curriculum_mix(spark, write_corpus(tmp_path, documents=rows))
    )

    doc_sizes = {n: len((text or "").encode().split()) for n, text, *_ in rows}
    source_sizes = {
        source: sum(doc_sizes[row[0]] for row in rows if row[3] == source)
        for source in sources
    }
    targets = reference_token_targets(
        source_sizes, dict(zip(sources, [5, 2, 1] * 3)), 1.5, 2
    )
    sampled_tokens = Counter()
    assert len(mix) == len(rows)
    for doc_id, _, _, source, _ in rows:
        row = mix[doc_id]
        assert (row["size"], row["source_size"]) == (
            doc_sizes[doc_id],
            source_sizes[source],
        )
        assert (
            row["target"] == pytest.approx(targets[source])
            and row["taken"] <= 2 * row["size"]
        )
        sampled_tokens[source] += row["taken"]
    assert all(
        abs(sampled_tokens[source] - targets[source]) <= 0.5 for source in sources
    )


def test_order_follows_schedules_regardless_of_partitioning(spark):
    schedules = {"fading": [4.0, 0.0], "late": [0.0, 0.0, 6.0], "steady": [1.0]}
    docs_df = create_df(
        spark,
        [(n, list(schedules)[n % 3], 1 + n % 7) for n in range(3000)],
        DOCS_SCHEMA,
    )
    schedules_df = create_df(spark, schedules.items(), SCHEDULES_SCHEMA)
    mix = mix_sources(docs_df, schedules_df, col("tokens"), budget=1.0)
    draws = mix.draws.collect()
    targets = collect_by_id(mix.targets, "source")

    assert [targets[source]["weight"] for source in schedules] == [2.0, 1.5, 1.0]
    assert [draw.position for draw in draws] == sorted(draw.position for draw in draws)
    positions = (np.arange(10_000) + 0.5) / 10_000
    for source, schedule in schedules.items():
        weights = np.interp(positions, np.linspace(0, 1, len(schedule)), schedule)
        for cutoff in (0.1, 0.5, 0.6, 0.9):
            expected = (
                targets[source]["target"]
                * weights[positions < cutoff].sum()
                / weights.sum()
            )
            actual = sum(
                d.words for d in draws if d.source == source and d.position < cutoff
            )
            assert abs(actual - expected) <= 4

    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        repartitioned_mix = mix_sources(
            docs_df.repartition(5), schedules_df, col("tokens"), budget=1.0
        )
        assert repartitioned_mix.draws.collect() == draws
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert "rangepartitioning" in get_executed_plan(
        mix.draws
    ) and "Python" not in get_executed_plan(mix.draws)


def test_whole_document_mode_handles_edge_case_rows(spark):
    rows = [(1, "a", 10), (1, "a", 10), (None, "a", 10), (2, "a", None), (3, "a", 0)]
    rows += [(4, "unplanned", 5), (5, "weightless", 5), (6, "blank", 2)]
    schedules = [
        ("a", [None, 2.0]),
        ("weightless", [0.0, -1.0]),
        ("blank", []),
        ("absent", [9.0]),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA),
        "position",
        "size",
        "block",
        "doc",
        "target",
    )
    schedules_df = create_df(spark, schedules, SCHEDULES_SCHEMA)
    mix = mix_sources(docs_df, schedules_df, col("tokens"), 1.0, whole_documents=True)
    draws = mix.draws.collect()
    assert collect_by_id(mix.targets, "source")["a"]["target"] == pytest.approx(42)
    assert [(d.source, d.epoch, d.words) for d in draws] == [("a", 0, 10)] * 3 + [
        ("a", 1, 10)
    ]
    assert all(
        0 < d.position <= 1 and d.size == d["odd.name"] == "extra" for d in draws
    )


def test_reports_duplicate_and_null_id_rows_individually(spark, tmp_path):
    rows = [
        (doc_id, "one two three four", None, "a", 0)
        for doc_id in [1, 1, 1, None, None, 2]
    ]
    mix = jobs.curriculum_mix(spark, write_corpus(tmp_path, documents=rows)).collect()
    assert Counter(row.doc_id for row in mix) == {1: 3, None: 2, 2: 1}
    assert sorted(row.taken for row in mix) == [4, 4, 4, 8, 8, 8]


def test_order_of_duplicate_and_null_ids_is_independent_of_input_order(spark):
    rows = [(doc_id, "a", 5, f"text {n}") for n in range(40) for doc_id in (None, 1)]
    schedules_df = create_df(spark, [("a", [1.0])], SCHEDULES_SCHEMA)

    def get_draw_order(input_rows: list) -> list:
        docs_df = create_df(spark, input_rows, f"{DOCS_SCHEMA}, text string")
        docs_df = docs_df.withColumn("tags", create_map("source", "tokens"))
        draws_df = mix_sources(docs_df, schedules_df, col("tokens"), budget=1.0).draws
        return [(draw.doc_id, draw.text) for draw in draws_df.collect()]

    draw_order = get_draw_order(rows)
    assert len(draw_order) == len(rows) and draw_order == get_draw_order(rows[::-1])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert jobs.curriculum_mix(spark, write_corpus(tmp_path)).collect() == []

import random
import re

import pytest

from feedpulse.llm import jobs
from feedpulse.llm.decontamination import drop_contaminated, find_leaks
from feedpulse.llm.tables import SCHEMAS
from tests.llm.support import (
    collect_by_id,
    replace_words,
    get_executed_plan,
    prose,
    read_parquet_rows,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df


def brute_force_matches(text: str | None, items: list[tuple]) -> list[dict]:
    def extract_shingles(content: str | None, width: int) -> set:
        words = re.findall(r"[^\W_]+", (content or "").lower())
        return set(zip(*(words[start:] for start in range(width))))

    doc_shingles = {width: extract_shingles(text, width) for width in range(1, 6)}
    max_containment = {}
    for item_id, item in items:
        width = max(
            (width for width in doc_shingles if extract_shingles(item, width)),
            default=0,
        )
        item_shingles = extract_shingles(item, width)
        if item_shingles and 5 * len(item_shingles & doc_shingles[width]) >= 4 * len(
            item_shingles
        ):
            max_containment[item_id] = max(
                max_containment.get(item_id, 0),
                len(item_shingles & doc_shingles[width]) / len(item_shingles),
            )
    sorted_ids = sorted(
        max_containment, key=lambda item_id: (item_id is not None, item_id)
    )
    return [
        {"item_id": item_id, "containment": max_containment[item_id]}
        for item_id in sorted_ids
    ]


@pytest.mark.parametrize("blocking", [{}, {"block_bytes": 20_000}])
def test_leaks_match_brute_force(spark, blocking):
    rng = random.Random(7)
    items = [
        (n, prose(n, size))
        for n, size in enumerate([5, 6, 9, 14, 20, 36, 70, 150, 400] * 2)
    ]
    items += [
        (50, "Über drei Wörter"),
        (51, None),
        (52, "?!"),
        (None, prose(53, 12)),
        items[3],
    ]
    items.append((4, prose(54, 30)))
    texts = [None, "", "über DREI, wörter!", "über drei", items[3][1], items[3][1]]
    for seed in range(150):
        words = replace_words(
            rng.choice([text for _, text in items if text]), seed, seed % 2
        ).split()
        split_index = rng.randrange(len(words) + 1)
        filler = [prose(seed + 2000, 300)] if seed % 3 == 0 else []
        passage = " ".join(
            [*words[seed % 4 : split_index], *filler, *words[split_index:]]
        )
        texts.append(f"{prose(seed + 1000, rng.randrange(400))} “{passage.title()}”.")
    texts.append(f"{prose(99, 100_000)} {items[0][1]} {items[8][1]}")

    docs_df = with_conflicting_columns(
        create_texts_df(spark, texts), "leaks", "content", "doc"
    )
    results = collect_by_id(
        find_leaks(docs_df, create_df(spark, items, SCHEMAS["benchmark"]), **blocking)
    )
    expected = [brute_force_matches(text, items) for text in texts]
    assert [results[n]["leaks"] for n in range(len(texts))] == expected
    assert 50 < sum(map(bool, expected)) < len(texts) - 30
    assert results[0]["content"] == results[0]["odd.name"] == "extra"


def test_large_benchmark_does_not_add_corpus_scans(spark):
    items = [(n, prose(n, 20)) for n in range(60)]
    texts = [f"{prose(100, 40)} {items[7][1]}", prose(101, 40), items[59][1]]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = (
        create_texts_df(spark, texts)
        .coalesce(1)
        .mapInArrow(count_rows, "doc_id long, text string")
    )
    results = collect_by_id(
        find_leaks(
            docs_df, create_df(spark, items, SCHEMAS["benchmark"]), block_bytes=20_000
        )
    )
    assert [results[n]["leaks"] for n in range(3)] == [
        brute_force_matches(text, items) for text in texts
    ]
    assert 0 < rows_read.value <= 3 * len(texts)


def test_drops_only_contaminated_rows(spark):
    item, clean_text = prose(1, 20), prose(2, 50)
    rows = [
        (1, f"{clean_text} {item}"),
        (None, item),
        (2, clean_text),
        (2, clean_text),
        (None, clean_text),
        (3, None),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string"), "leaks"
    )
    clean_df = drop_contaminated(
        docs_df, create_df(spark, [(0, item)], SCHEMAS["benchmark"])
    )
    assert_same_rows(clean_df, [(*row, "extra", "extra") for row in rows[2:]])
    assert (
        "Exchange" not in get_executed_plan(clean_df)
        and get_executed_plan(clean_df).count("ArrowEvalPython") == 1
    )


def test_empty_tables(spark):
    empty_benchmark_df, benchmark_df = (
        create_df(spark, rows, SCHEMAS["benchmark"])
        for rows in ([], [(0, "a b c d e")])
    )
    assert (
        find_leaks(create_texts_df(spark, ["a b c d e"]), empty_benchmark_df)
        .first()
        .leaks
        == []
    )
    assert find_leaks(create_texts_df(spark, []), benchmark_df).collect() == []


def test_sample_documents_match_brute_force(spark, tiny_dir):
    items = [
        (item["item_id"], item["text"])
        for item in read_parquet_rows(tiny_dir, "benchmark")
    ]
    results = collect_by_id(jobs.benchmark_leaks(spark, tiny_dir))
    for doc in read_parquet_rows(tiny_dir, "documents"):
        leaks, row = brute_force_matches(doc["text"], items), results[doc["doc_id"]]
        assert row["items"] == ",".join(str(leak["item_id"]) for leak in leaks)
        assert (row["contaminated"], row["n_items"]) == (bool(leaks), len(leaks))
    assert any(row["contaminated"] for row in results.values())

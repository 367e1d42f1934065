"""Tests for the corpus pipeline, using a small synthetic corpus with a test case for each stage."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from feedpulse.llm.tables import DOCUMENT_COLUMNS, SCHEMAS
from tests.llm.support import (
    replace_words,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df

BENCHMARK_ITEM = prose(999, 25)


def make_document(doc_id, text, lang="ka", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    doc_specs = enumerate(zip(["ka", "sch"] * 45, ["books", "web", None] * 30))
    clean_docs = [
        make_document(n, prose(n, 150, lang), lang, source)
        for n, (lang, source) in doc_specs
    ]
    dirty_docs = [
        make_document(100, prose(100, 80, "eau"), None),
        make_document(101, None),
        make_document(102, clean_docs[0][1]),
        make_document(103, replace_words(clean_docs[2][1], 1, 1)),
        make_document(104, f"{prose(104, 90)} {BENCHMARK_ITEM}"),
        make_document(105, f"{prose(105, 90)} ko@example.com", None),
    ]
    data_dir = write_corpus(
        tmp_path, documents=clean_docs + dirty_docs, benchmark=[(0, BENCHMARK_ITEM)]
    )
    corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    *filtered_tables, mixed_table = (
        pq.read_table(tmp_path / "out" / name) for name in stage_names
    )

    for table, first_retained_id in zip(
        filtered_tables, (102, 104, 105, 105), strict=True
    ):
        assert tuple(table.column_names) == DOCUMENT_COLUMNS
        assert sorted(table["doc_id"].to_pylist()) == [
            *range(90),
            *range(first_retained_id, 106),
        ]
    redacted = {tuple(row.values()) for row in filtered_tables[-1].to_pylist()}
    assert redacted == {*clean_docs, make_document(105, f"{prose(105, 90)} [EMAIL]")}
    assert {
        tuple(row.values()) for row in mixed_table.select(DOCUMENT_COLUMNS).to_pylist()
    } <= redacted
    assert mixed_table["position"].to_pylist() == sorted(
        mixed_table["position"].to_pylist()
    )
    assert sum(mixed_table["words"].to_pylist()) == pytest.approx(
        1.5 * (90 * 150 + 91), abs=3 * 75
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", 4),
        ("near_duplicates", 5),
        ("decontamination", 6),
        ("pii", 6),
        ("mixing", 7),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, kept):
    rows = [
        make_document(1, prose(1, 99)),
        make_document(1, prose(1, 99)),
        make_document(2, prose(2, 50_000)),
    ]
    rows += [
        make_document(None, prose(3, 99), None, None),
        make_document(4, None),
        make_document(5, ""),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, SCHEMAS["documents"]), "rejected", "leaks", "position"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, write_corpus(tmp_path)
    )
    assert tuple(result_df.columns[:5]) == DOCUMENT_COLUMNS
    # Allow a range for mixing: the long document is about the size of the whole second-epoch budget.
    assert result_df.count() in (range(5, kept + 2) if name == "mixing" else [kept])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []

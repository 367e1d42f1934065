import numpy as np
import pytest

from feedpulse.llm import jobs
from feedpulse.llm.calibration import fit_logistic, sigmoid
from feedpulse.llm.quality import score_quality, train_quality_model
from tests.llm.support import (
    collect_by_id,
    prose,
    read_parquet_rows,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed: int, words: int) -> str:
    """Generate deliberately low-quality text."""
    return prose(seed, words).upper().replace(" ", "$$$ | ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [*((junk if n % 4 == 0 else prose)(n, 150) for n in range(200)), None, ""]
    labels = [(n, int(n % 4 > 0)) for n in range(202)]
    labels += [(1, 1), (2, None), (3, 7), (None, 0), (999, 0)]
    docs_df = with_conflicting_columns(create_texts_df(spark, texts), "quality", "draw")
    with_duplicates_df = docs_df.union(docs_df.limit(5))
    return train_quality_model(
        with_duplicates_df, create_df(spark, labels, LABELS_SCHEMA), per_label=60
    )


def test_scores_full_text_without_truncation(spark, model):
    good_text = prose(500, 100)
    bad_text = junk(501, 100)
    mostly_good = f"{bad_text} {prose(502, 100_000)}"
    mostly_bad = f"{good_text} {junk(503, 100_000)}"
    docs_df = create_texts_df(
        spark, [good_text, good_text, mostly_good, bad_text, mostly_bad, None, ""]
    )
    results = collect_by_id(
        score_quality(
            with_conflicting_columns(docs_df, "score", "predicted"), model
        ).drop("text")
    )
    assert [results[n]["predicted"] for n in range(5)] == [1, 1, 1, 0, 0]
    assert (
        results[0]["score"] == results[1]["score"]
        and results[5]["score"] == results[6]["score"]
    )
    assert results[0]["saving"] > results[6]["saving"] == 0 > results[3]["saving"]
    assert all(
        0 <= row["score"] <= 1 and row["odd.name"] == "extra"
        for row in results.values()
    )


def test_handles_empty_tables_and_single_class_labels(spark, model):
    assert score_quality(create_texts_df(spark, []), model).collect() == []
    docs_df = create_texts_df(spark, [prose(n, 30) for n in range(12)])
    untrained_model = train_quality_model(docs_df, create_df(spark, [], LABELS_SCHEMA))
    assert {row.score for row in score_quality(docs_df, untrained_model).collect()} == {
        0.5
    }
    single_class_model = train_quality_model(
        docs_df, create_df(spark, [(n, 1) for n in range(12)], LABELS_SCHEMA)
    )
    assert {
        row.predicted for row in score_quality(docs_df, single_class_model).collect()
    } == {1}


def test_calibration_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    features = np.column_stack([np.ones(20_000), rng.normal(size=20_000)])
    outcomes = rng.random(20_000) < sigmoid(features @ [1.0, -2.0])
    assert fit_logistic(features, outcomes, np.array([9.0, 9.0])) == pytest.approx(
        [1, -2], abs=0.1
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    results = collect_by_id(jobs.quality_scores(spark, sample_dir))
    labelled_rows = [
        label | results[label["doc_id"]]
        for label in read_parquet_rows(sample_dir, "labels")
    ]
    held_out = [row for row in labelled_rows if row["held_out"]]
    for label in (0, 1):
        assert (
            np.mean(
                [r["predicted"] == label for r in held_out if r["quality"] == label]
            )
            > 0.85
        )
    assert np.mean([(row["score"] - row["quality"]) ** 2 for row in held_out]) < 0.04

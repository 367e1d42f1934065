import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, substring_index

from feedpulse.llm import jobs
from feedpulse.llm.arrays import hash64
from feedpulse.llm.language_id import (
    _compute_cutoffs,
    cross_entropies,
    identify_languages,
    train_identifier,
)
from feedpulse.llm.tables import read
from tests.llm.support import (
    collect_by_id,
    get_executed_plan,
    prose,
    read_parquet_rows,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import create_df

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (prose(seed, 60, lang), lang) for lang in ("ka", "sch") for seed in range(60)
]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [
        (None, "ka"),
        ("", "xx"),
        ("123", "yy"),
        (prose(1, 500, "eau"), None),
    ]
    return train_identifier(
        with_conflicting_columns(
            create_df(spark, TRAINING_ROWS + invalid_rows, LABELLED_SCHEMA), "held_back"
        )
    )


def extract_ngrams(text: str) -> list[str]:
    padded = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def hash_ngrams(ngrams) -> np.ndarray:
    packed = (ngram.replace(" ", "\0").encode("utf-16-be") for ngram in ngrams)
    return hash64(
        np.array([int.from_bytes(ngram, "big") for ngram in packed], np.uint64)
    )


def reference_kneser_ney_probability(counts: Counter, ngram: str) -> float:
    """Compute the interpolated Kneser-Ney probability using its recursive definition."""
    if not ngram:
        return 1 / 65536
    lower_order_prob = reference_kneser_ney_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    n1, n2 = (1 + sum(count == n for count in counts.values()) for n in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_cross_entropies_match_reference_kneser_ney(identifier):
    texts = ["K", "  Kati, ROno 42 schber!", prose(900, 6, "eau"), prose(901, 6, "sch")]
    entropies = cross_entropies(list(identifier.models.values()), texts).by_language
    assert list(identifier.models) == ["ka", "sch"]
    for lang, column in zip(identifier.models, entropies.T):
        counts = Counter(
            ngram
            for text, label in TRAINING_ROWS
            if label == lang
            for ngram in extract_ngrams(text)
        )
        losses = [
            [
                -math.log2(reference_kneser_ney_probability(counts, g))
                for g in extract_ngrams(t)
            ]
            for t in texts
        ]
        assert column == pytest.approx(
            [np.mean(text_losses) for text_losses in losses], rel=1e-5
        )


def test_accepts_known_languages_and_rejects_unknown(spark, identifier):
    cases = [
        (prose(100, 30), "ka", False),
        (prose(100, 30), "ka", False),
        (prose(101, 30, "sch").upper(), "sch", False),
        (prose(102, 50) + " " + prose(103, 300_000, "sch"), "sch", False),
        (prose(105, 200) + " " + prose(106, 30, "sch"), "ka", False),
        (None, "und", True),
        ("", "und", True),
        ("12 + 30 😀 \u0301", "und", True),
    ]
    unknown_lang_texts = [prose(104, 40, "eau"), "совсем другой язык", "𝔘𝔫𝔟𝔢𝔨𝔞𝔫𝔫𝔱"]
    docs_df = with_conflicting_columns(
        create_texts_df(spark, [*(case[0] for case in cases), *unknown_lang_texts]),
        "score",
    )
    results = collect_by_id(identify_languages(docs_df, identifier).drop("text"))
    for doc_id, (_, lang, rejected) in enumerate(cases):
        assert (results[doc_id]["lang_pred"], results[doc_id]["rejected"]) == (
            lang,
            rejected,
        )
    for doc_id in range(len(cases), len(results)):
        assert results[doc_id]["rejected"] and results[doc_id]["lang_pred"] in (
            "ka",
            "sch",
        )
    assert all(
        0 <= row["score"] <= 1 and row["odd.name"] == "extra"
        for row in results.values()
    )


def test_alphanumeric_codes_do_not_affect_language_scores(spark, identifier):
    # Both keys are synthetic test values.
    codes = "d2b6787f62a7ff950a4955bc81d1d330 QXWZ4FYAHZRKKMDP2X"
    words = prose(107, 8)
    texts = [words, f"7f {words} {codes}", codes, "語語a1b語", "語語 語"]
    results = collect_by_id(
        identify_languages(create_texts_df(spark, texts), identifier)
    )
    predictions = [
        [results[n][x] for x in ("lang_pred", "score", "rejected")] for n in range(5)
    ]
    assert predictions[0] == predictions[1] and not results[1]["rejected"]
    assert predictions[2] == ["ka", 0.0, True] and results[2]["cross_entropy"] is None
    assert results[3]["cross_entropy"] == results[4]["cross_entropy"] > 0


@pytest.mark.parametrize("left_out", ["en", "de", "es", "fr"])
def test_rejects_held_out_language_and_accepts_known_languages(
    spark, data_root, left_out
):
    docs_df = read(spark, str(data_root / "sf0.1"), "documents")
    is_unknown_lang = col("lang") == left_out
    is_test_split = col("doc_id") % 4 == 0
    trained_identifier = train_identifier(
        docs_df.filter(~is_unknown_lang & ~is_test_split)
    )

    def compute_reject_rate(df) -> float:
        return (
            identify_languages(df, trained_identifier)
            .selectExpr("avg(int(rejected))")
            .first()[0]
        )

    known_df = docs_df.filter(~is_unknown_lang & is_test_split)
    prefixes_df = known_df.select(substring_index("text", " ", 2).alias("text"))
    assert compute_reject_rate(docs_df.filter(is_unknown_lang)) > 0.97
    assert compute_reject_rate(known_df) < 0.005
    assert (
        compute_reject_rate(prefixes_df.filter(col("text").rlike(r"^\p{L}+ \p{L}+$")))
        < 0.01
    )


def test_false_reject_rate_lowers_cutoffs_only_where_needed(spark):
    odds = np.concatenate([np.arange(-3.0, 98), np.arange(1.0, 102)])
    lengths = np.repeat([5, 1000], 101)
    assert _compute_cutoffs(odds, lengths, 0.001).tolist() == [-3, 0, 0, 0, 0, 0, 0, 0]
    assert _compute_cutoffs(odds, lengths, 0.025).tolist() == [-1, 0, 0, 0, 0, 0, 0, 0]
    with pytest.raises(ValueError, match="false_reject_rate"):
        train_identifier(
            create_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), false_reject_rate=0
        )


def test_filtering_on_rejected_evaluates_udf_once_without_shuffle(spark, identifier):
    plan = get_executed_plan(
        identify_languages(create_texts_df(spark, ["a"]), identifier).filter(
            "NOT rejected"
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_model_size_is_bounded_and_ties_break_alphabetically(spark):
    tied_rows = [
        (text, lang)
        for text, label in TRAINING_ROWS
        if label == "ka"
        for lang in ("b", "a")
    ]
    pruned_identifier = train_identifier(
        create_df(spark, tied_rows, LABELLED_SCHEMA), max_ngrams=200
    )
    assert all(
        50 < len(model[-1][0].keys) <= 100
        for model in pruned_identifier.models.values()
    )
    assert (
        identify_languages(create_texts_df(spark, [prose(1, 9)]), pruned_identifier)
        .first()
        .lang_pred
        == "a"
    )


def test_pruning_preserves_estimates_and_moves_pruned_mass_to_backoff(
    spark, identifier
):
    pruned_identifier = train_identifier(
        create_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_ngrams=200
    )
    for lang, model in pruned_identifier.models.items():
        assert len(model[-1][0].keys) < len(identifier.models[lang][-1][0].keys)
        ngrams = {
            ngram
            for text, label in TRAINING_ROWS
            if label == lang
            for ngram in extract_ngrams(text)
        }
        for order, (probs, backoffs) in enumerate(model, 1):
            unpruned_probs, _ = identifier.models[lang][order - 1]
            assert probs.values == pytest.approx(unpruned_probs.get(probs.keys, 0.0))
            suffixes = sorted({ngram[-order:] for ngram in ngrams})
            contexts, context_indices = np.unique(
                hash_ngrams(x[:-1] for x in suffixes), return_inverse=True
            )
            retained_mass = np.bincount(
                context_indices, probs.get(hash_ngrams(suffixes), 0.0)
            )
            assert retained_mass + backoffs.get(contexts, 1.0) == pytest.approx(1)


def test_reallocates_unused_ngram_budget_across_languages(spark, identifier):
    required_ngrams = len(identifier.models["sch"][-1][0].keys)
    rows = [("ka", "ka"), *(row for row in TRAINING_ROWS if row[1] == "sch")]
    trained_identifier = train_identifier(
        create_df(spark, rows, LABELLED_SCHEMA), max_ngrams=required_ngrams + 3
    )
    assert [len(model[-1][0].keys) for model in trained_identifier.models.values()] == [
        3,
        required_ngrams,
    ]


def test_empty_tables(spark, identifier):
    assert identify_languages(create_texts_df(spark, []), identifier).collect() == []
    assert (
        identify_languages(create_texts_df(spark, [None]), identifier).first().lang_pred
        == "und"
    )
    untrained_identifier = train_identifier(create_df(spark, [], LABELLED_SCHEMA))
    row = identify_languages(
        create_texts_df(spark, ["kati"]), untrained_identifier
    ).first()
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, True)


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    results = collect_by_id(jobs.language_id(spark, sample_dir))
    docs = read_parquet_rows(sample_dir, "documents")
    held_out = [
        doc | results[doc["doc_id"]]
        for doc in docs
        if results[doc["doc_id"]]["held_out"]
    ]
    assert len(results) == len(docs) and 0.2 < len(held_out) / len(docs) < 0.3
    assert np.mean([doc["lang_pred"] == doc["lang"] for doc in held_out]) > 0.98
    assert np.mean([doc["rejected"] for doc in held_out]) < 0.02

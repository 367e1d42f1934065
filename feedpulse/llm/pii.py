"""PII detection and redaction using weak supervision and only built-in Spark functions.

High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on
each one. Spark counts every combination of votes and features across the corpus. From those counts,
expectation-maximisation estimates each labeler's reliability without ground truth. The resulting
probabilistic labels train a logistic span classifier, which runs as a column expression.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    concat,
    exp,
    explode,
    lit,
    make_valid_utf8,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from feedpulse.llm.calibration import fit_logistic, sigmoid
from feedpulse.llm.frames import with_fields
from feedpulse.llm.pii_rules import (
    BASE_FINDERS,
    CANDIDATE_FINDERS,
    KINDS,
    LABELERS,
    SPAN_FEATURES,
    prefilter_flags,
    is_valid,
)
from feedpulse.llm.spans import find_spans, running_max_ends, let, replace_spans

# Priors for labeler reliability and positive rate, and the pseudo-count given to each.
_PRIOR_RELIABILITY = 0.85
_PRIOR_RATE = 0.3
_PRIOR_CASES = 20
# Each kind's positive rate is clipped to these bounds when labelling. However common or rare the
# kind, a span with no positive votes is then rejected, and one with two is accepted.
_RATE_BOUNDS = (0.1, 0.3)
_MAX_RELIABILITY = 0.98
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler reliabilities, and classifier weights per kind, labeler and feature."""

    reliabilities: dict[str, float]
    weights: dict[str, float]


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Train on all candidate spans in ``text``, falling back to the priors if there are none.

    Only aggregated counts are collected to the driver. The possible combinations of kind, votes and
    features limit them to about 40,000 rows, regardless of corpus size.
    """
    text = col("text")
    candidates = let(
        prefilter_flags(text), lambda flags: find_spans(text, CANDIDATE_FINDERS, flags)
    )
    spans = docs.select(_sanitize_text(text).alias("text")).select(
        explode(candidates).alias("span")
    )
    groups = sorted(
        spans.groupBy("span.kind", _span_features(col("span"))).count().collect()
    )

    kinds = np.eye(len(KINDS))[[KINDS.index(kind) for kind, _, _ in groups]]
    features = np.array([values for _, values, _ in groups]).reshape(
        -1, len(LABELERS | SPAN_FEATURES)
    )
    counts = np.array([count for _, _, count in groups], float)
    reliabilities, rates = estimate_reliabilities(
        kinds, features[:, : len(LABELERS)], counts
    )

    vote_weights = _log_odds(np.concatenate([rates.clip(*_RATE_BOUNDS), reliabilities]))
    weights = _distil(
        np.hstack([kinds, features]),
        counts,
        np.pad(vote_weights, (0, len(SPAN_FEATURES))),
    )
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())),
        dict(zip([*KINDS, *LABELERS, *SPAN_FEATURES], weights.tolist())),
    )


def estimate_reliabilities(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each kind's positive rate by expectation-maximisation.

    Each row is a combination of one-hot ``kinds`` and ``votes`` that occurs ``counts`` times.
    Labelers are assumed to make independent errors and to be no worse than chance.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    rates = np.full(kinds.shape[1], _PRIOR_RATE)

    def smooth_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _PRIOR_CASES * prior) / (trials + _PRIOR_CASES)

    for _ in range(_MAX_ITERATIONS):
        positives = counts * sigmoid(
            kinds @ _log_odds(rates) + votes @ _log_odds(reliabilities)
        )
        correct_votes = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
        prev_params = np.concatenate([reliabilities, rates])
        reliabilities = smooth_rate(
            correct_votes, counts @ (votes != 0), _PRIOR_RELIABILITY
        )
        reliabilities = reliabilities.clip(0.5, _MAX_RELIABILITY)
        rates = smooth_rate(positives @ kinds, counts @ kinds, _PRIOR_RATE)
        if np.allclose(
            prev_params, np.concatenate([reliabilities, rates]), rtol=0, atol=1e-7
        ):
            break
    return reliabilities, rates


def _distil(
    features: np.ndarray, counts: np.ndarray, vote_weights: np.ndarray
) -> np.ndarray:
    """Fit the classifier weights to the soft labels produced by ``vote_weights``.

    Each row is augmented with copies that mask one labeler at a time, so the classifier learns to
    predict the label from the span features and remaining votes instead of copying that vote.
    """
    masks = np.ones((1 + len(LABELERS), features.shape[1]))
    masks[1:, len(KINDS) : len(KINDS) + len(LABELERS)] -= np.eye(len(LABELERS))
    mask_weights = np.array([len(LABELERS)] + [1] * len(LABELERS)) / (2 * len(LABELERS))
    augmented = np.vstack([features * mask for mask in masks])
    labels = np.tile(sigmoid(features @ vote_weights), len(masks))
    return fit_logistic(
        augmented,
        labels,
        vote_weights,
        _PRIOR_CASES / 4,
        np.outer(mask_weights, counts).ravel(),
    )


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier, min_score: float = 0.5
) -> DataFrame:
    """Add ``pii``, an array of ``kind, start, end, base, score`` spans sorted by start and kind.

    Base spans are the valid ``BASE_FINDERS`` matches in ``text``; they are always kept and score 1.
    The classifier adds candidates scoring above ``min_score``, unless another span contains them.
    Offsets are in code points and end-exclusive.

    Null or empty text has no spans. All rows and other columns are preserved; an existing ``pii``
    column is overwritten. Does not trigger a shuffle.
    """
    spans = let(
        _sanitize_text(col("text")),
        lambda text: _detect_spans(text, classifier, min_score),
    )
    return with_fields(docs, struct(spans.alias("pii")))


def redact(
    docs: DataFrame, classifier: SpanClassifier, min_score: float = 0.5
) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. Nulls, all rows and other columns are preserved.
    """

    def make_placeholder(span: Column) -> Column:
        return concat(lit("["), upper(span["kind"]), lit("]"))

    def redact_text(text: Column) -> Column:
        return let(
            _detect_spans(text, classifier, min_score),
            lambda s: replace_spans(text, s, make_placeholder),
        )

    text = when(col("text").isNotNull(), let(_sanitize_text(col("text")), redact_text))
    return with_fields(docs, struct(text.alias("text")))


def _sanitize_text(text: Column) -> Column:
    return make_valid_utf8(coalesce(text, lit("")))


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities) - np.log1p(-probabilities)


def _span_features(span: Column) -> Column:
    return array(
        *(
            feature_fn(span).cast("int")
            for feature_fn in (LABELERS | SPAN_FEATURES).values()
        )
    )


def _score(span: Column, classifier: SpanClassifier) -> Column:
    weights = classifier.weights
    intercepts = map_from_arrays(
        lit(list(KINDS)), lit([weights[kind] for kind in KINDS])
    )
    coefficients = lit([weights[name] for name in (*LABELERS, *SPAN_FEATURES)])
    terms = zip_with(
        _span_features(span), coefficients, lambda value, coef: value * coef
    )
    return 1 / (
        1 + exp(-aggregate(terms, intercepts[span["kind"]], lambda acc, x: acc + x))
    )


def _detect_spans(text: Column, classifier: SpanClassifier, min_score: float) -> Column:
    def build_result(span: Column, is_base: bool, score: Column) -> Column:
        fields = (span[name].alias(name) for name in ("kind", "start", "end"))
        return struct(*fields, lit(is_base).alias("base"), score.alias("score"))

    def find_accepted_spans(flags: Column) -> Column:
        base_spans = F.filter(find_spans(text, BASE_FINDERS, flags), is_valid)
        candidates = find_spans(text, CANDIDATE_FINDERS, flags)
        scored = transform(
            candidates, lambda span: build_result(span, False, _score(span, classifier))
        )
        return concat(
            transform(base_spans, lambda span: build_result(span, True, lit(1.0))),
            F.filter(scored, lambda span: span["score"] > min_score),
        )

    def drop_nested_candidates(spans: Column) -> Column:
        return let(
            running_max_ends(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: span["base"] | (span["end"] > max_ends[i])
            ),
        )

    accepted = let(prefilter_flags(text), find_accepted_spans)
    deduped = let(
        _sort_spans(accepted, lambda s: [s["start"], -s["end"], ~s["base"]]),
        drop_nested_candidates,
    )
    return _sort_spans(
        deduped, lambda s: [s["start"], array_position(lit(list(KINDS)), s["kind"])]
    )


def _sort_spans(spans: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    keyed = transform(spans, lambda span: struct(*key_fn(span), span.alias("span")))
    return sort_array(keyed)["span"]

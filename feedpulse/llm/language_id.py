"""Language identification using interpolated Kneser-Ney character models.

Spark counts the character 4-grams of all labelled text, and each language's counts are turned into
a model stored in sorted hash arrays. A text is assigned the language with the lowest cross-entropy
per character. It is rejected if its cross-entropy is too high even when each segment is scored with
its best language, so mixing known languages is not penalized. Tokens that mix ASCII letters and
digits, such as hashes and keys, belong to no language and are skipped. The rejection cutoff depends
on text length, since the entropy of short texts has high variance.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    create_map,
    desc,
    floor,
    lit,
    log2,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from feedpulse.llm.arrays import (
    Ragged,
    distinct,
    find,
    hash64,
    lengths_to_offsets,
    concat_ranges,
)
from feedpulse.llm.calibration import fit_logistic, sigmoid
from feedpulse.llm.frames import make_text_udf, scratch_tables, with_fields
from feedpulse.llm.text import iter_text_slices, extract_symbols
from feedpulse.operators.ranking import top_n_per_key

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# An n-gram's symbols are packed into 64 bits, with the last symbol in the lowest bits.
ORDER, _SYMBOL_BITS = 4, 16
_DIGIT = ord("0")

# Each distinct n-gram is looked up once per slice, so larger slices mean fewer lookups.
_SLICE_BYTES = 2 << 20

# Characters per segment. A text may switch language at each segment boundary.
_SEGMENT_LENGTH = 64

# N-gram counts over all texts, and over only the texts not held out for calibration.
_COUNT_COLUMNS = ("total", "fitted")

# One in this many texts is held out from the model used to calibrate rejection.
_CALIBRATION_FOLDS = 5
# Entropy is unreliable for texts with far fewer distinct n-grams than this.
_SHORT_TEXT_LENGTH = 50
# Boundaries between text length buckets. Each bucket has its own cutoff.
_LENGTH_BUCKET_EDGES = (8, 16, 32, 64, 128, 256, 512)
# Defaults without calibration data: typical bits per character, and weights that reject texts
# 3 bits above that.
_DEFAULT_ENTROPY = 4.0
_PRIOR = np.array([6.0, -2.0, 0.0])
_DEFAULT_CUTOFFS = np.zeros(len(_LENGTH_BUCKET_EDGES) + 1)


@dataclass(frozen=True)
class _HashArray:
    """Lookup table keyed by sorted 64-bit hashes."""

    keys: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(ngrams: np.ndarray, values: np.ndarray) -> "_HashArray":
        keys = hash64(ngrams)
        order = np.argsort(keys)
        return _HashArray(keys[order], values[order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(hashes), default)
        indices, found = find(self.keys, hashes)
        return np.where(found, self.values[indices], default)


# One entry per order, starting at 1: discounted n-gram probabilities and context backoff weights.
KneserNey = list[tuple[_HashArray, _HashArray]]


class Entropies(NamedTuple):
    """Bits per character, with one row per text and, where applicable, one column per language."""

    # Measured in distinct n-grams, since repeated words add no evidence about the language.
    lengths: np.ndarray
    by_language: np.ndarray
    # Using the best language per segment: among all languages, and excluding the column's language.
    mixed: np.ndarray
    mixed_without: np.ndarray


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, their typical bits per character, and the calibration parameters."""

    models: dict[str, KneserNey]
    typical: np.ndarray
    weights: np.ndarray
    # Log odds below which a text is rejected, per length bucket.
    cutoffs: np.ndarray


def train_identifier(
    labelled: DataFrame,
    max_ngrams: int = 4_000_000,
    calibration_texts: int = 4000,
    false_reject_rate: float = 0.002,
) -> LanguageIdentifier:
    """Train on the rows of ``labelled`` (text, lang) that have a language and at least one letter.

    The models must fit in executor memory, so they keep at most ``max_ngrams`` per order across all
    languages. Probabilities are estimated from all n-grams; the rarest are pruned and their mass
    goes to backoff. More than ``MAX_LANGUAGES`` languages raise ``ValueError``. Rejection is
    calibrated on at most ``calibration_texts`` texts, so that no length bucket rejects more than
    ``false_reject_rate`` of their inlier excerpts. Rows are not deduplicated. If there are no
    usable rows, the identifier has no models.
    """
    if not 0 < false_reject_rate < 1:
        raise ValueError("false_reject_rate must lie between 0 and 1")
    is_holdout = pmod(xxhash64("text"), _CALIBRATION_FOLDS) == 0
    labelled = labelled.filter(col("lang").isNotNull() & col("text").isNotNull())
    labelled = labelled.select("lang", is_holdout.alias("held_back"), "text")
    row_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not row_counts:
        return LanguageIdentifier({}, np.empty(0), _PRIOR, _DEFAULT_CUTOFFS)

    with scratch_tables(labelled.sparkSession) as materialize:
        counts = materialize(
            labelled.mapInArrow(
                _count_ngrams, "lang string, gram long, total long, fitted long"
            )
            .groupBy("lang", "gram")
            .agg(F.sum("total").alias("total"), F.sum("fitted").alias("fitted"))
        )
        counts = materialize(_with_lower_orders(counts))
        ngram_stats = _collect_ngram_stats(counts)
        pruned_counts = materialize(
            _prune_ngrams(_with_context_totals(counts), ngram_stats, max_ngrams)
        )
        models, calibration_models = _estimate_all(pruned_counts, ngram_stats)
    sample = _calibration_sample(
        labelled, row_counts, max(1, calibration_texts // len(row_counts))
    )
    typical, weights, cutoffs = _calibrate(
        sample, calibration_models, false_reject_rate
    )
    fallback_entropy = (
        np.median(list(typical.values())) if typical else _DEFAULT_ENTROPY
    )
    typical = np.array([typical.get(language, fallback_entropy) for language in models])
    return LanguageIdentifier(models, typical, weights, cutoffs)


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``, based only on ``text``.

    ``score`` increases with the odds that the text is in a known language and is 0.5 at the cutoff
    for its length. Texts scoring below ``min_score`` are marked ``rejected`` but still get their
    closest language. Ties are broken by language name, in ascending order.

    Null texts and texts without letters are labelled ``und``, score 0 and are rejected, as are all
    texts if the identifier has no models. Texts made up only of skipped tokens, such as hashes, tie
    across languages, score 0 and are also rejected. All rows and other columns are preserved;
    existing columns with the output names are overwritten.
    """
    languages = np.array([*identifier.models, UNDETERMINED], object)

    def identify_batch(texts: list[str]) -> list:
        if not identifier.models:
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, None, True)]
        lengths, entropies, mixed, _ = cross_entropies(
            list(identifier.models.values()), texts
        )
        best_lang = entropies.argmin(axis=1)
        features = _calibration_features(mixed - identifier.typical[best_lang], lengths)
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        has_words = has_letters & (lengths > 0)
        cutoffs = identifier.cutoffs[np.digitize(lengths, _LENGTH_BUCKET_EDGES)]
        scores = sigmoid(features @ identifier.weights - cutoffs) * has_words
        return [
            languages[np.where(has_letters, best_lang, -1)],
            scores,
            np.ma.array(entropies.min(axis=1), mask=~has_words),
            ~has_words | (scores < min_score),
        ]

    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return with_fields(
        docs, make_text_udf(identify_batch, schema, _SLICE_BYTES)("text")
    )


def _fold_letter(character: str) -> int:
    """Lowercase letters and marks, mapping code points beyond 16 bits to unused surrogates."""
    if unicodedata.category(character)[0] not in "LM":
        return _DIGIT if "0" <= character <= "9" else 0
    code_point = ord(character.lower()[0])
    return code_point if code_point < 0x10000 else 0xD800 + code_point % 0x800


def _extract_letters(texts: list[str]) -> Ragged:
    """Return case-folded letters, zeroing other characters and ASCII runs that contain a digit."""
    symbols = extract_symbols(texts, _fold_letter)
    is_ascii = (symbols.values != 0) & (symbols.values < 128)
    edges = np.flatnonzero(np.diff(is_ascii, prepend=False))
    ends = distinct(
        np.searchsorted(edges, np.flatnonzero(symbols.values == _DIGIT), side="right")
    )
    symbols.values[concat_ranges(edges[ends - 1], edges[ends] - edges[ends - 1])] = 0
    return symbols


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & np.uint64((1 << _SYMBOL_BITS * length) - 1)


def _extract_ngrams(texts: list[str]) -> Ragged:
    """Return the n-gram ending at each letter and each word end, left-padding texts with zeros."""
    symbols = _extract_letters(texts)
    keep_mask = symbols.values != 0
    keep_mask[1:] |= symbols.values[:-1] != 0
    positions = np.flatnonzero(keep_mask)
    offsets = np.searchsorted(positions, symbols.offsets)
    padded = np.zeros(len(positions) + ORDER, ">u2")
    padded[ORDER - 1 : -1] = symbols.values.take(positions)
    # Overlapping big-endian reads with a two-byte stride pack each symbol with the previous three.
    ngrams = np.ndarray(len(positions), ">u8", padded, strides=padded.strides).astype(
        np.uint64
    )
    for prefix_length in range(1, ORDER):
        prefix_ends = (
            offsets[:-1][np.diff(offsets) >= prefix_length] + prefix_length - 1
        )
        ngrams[prefix_ends] = _ngram_suffix(ngrams[prefix_ends], prefix_length)
    return Ragged(ngrams, offsets)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = pa.table(batch.select(["lang", "held_back"]))
        indexed = keys.append_column("row", pa.array(np.arange(len(batch))))
        groups = indexed.group_by(keys.column_names, use_threads=False)
        for group in groups.aggregate([("row", "list")]).to_pylist():
            for texts in iter_text_slices(
                batch["text"].take(group["row_list"]), _SLICE_BYTES
            ):
                ngrams, counts = pc.value_counts(
                    _extract_ngrams(texts).values.view(np.int64)
                ).flatten()
                fitted = pc.multiply(counts, 0 if group["held_back"] else 1)
                columns = [
                    pa.repeat(group["lang"], len(ngrams)),
                    ngrams,
                    counts,
                    fitted,
                ]
                yield pa.record_batch(columns, ["lang", "gram", "total", "fitted"])


def _with_lower_orders(counts: DataFrame) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (distinct preceding symbols)."""
    all_orders = counts.withColumn("order", lit(ORDER))
    for order in range(ORDER - 1, 0, -1):
        suffix = col("gram").bitwiseAND((1 << _SYMBOL_BITS * order) - 1).alias("gram")
        continuations = [
            count_if(col(column) > 0).alias(column) for column in _COUNT_COLUMNS
        ]
        counts = counts.groupBy("lang", suffix).agg(*continuations)
        all_orders = all_orders.unionByName(counts.withColumn("order", lit(order)))
    return all_orders


def _collect_ngram_stats(counts: DataFrame) -> list[Row]:
    """Collect distinct, total, singleton and doubleton n-gram counts per language and order."""
    totals = [count("*").alias("ngrams"), *(F.sum(c).alias(c) for c in _COUNT_COLUMNS)]
    rare_counts = [
        count_if(col(c) == n).alias(f"{c}_{n}") for c in _COUNT_COLUMNS for n in (1, 2)
    ]
    return sorted(counts.groupBy("lang", "order").agg(*totals, *rare_counts).collect())


def _with_context_totals(counts: DataFrame) -> DataFrame:
    """Add count totals per context. Each window partition is bounded to one row per symbol."""
    window = Window.partitionBy(
        "lang", "order", shiftrightunsigned("gram", _SYMBOL_BITS)
    )
    return counts.select(
        "*", *(F.sum(c).over(window).alias(f"{c}_in_context") for c in _COUNT_COLUMNS)
    )


def _max_min_fair_share(demands: list[int], capacity: int) -> int:
    """Return the largest share in a max-min fair allocation of ``capacity`` across ``demands``."""
    for n_satisfied, demand in enumerate(sorted(demands)):
        if demand > (share := capacity // (len(demands) - n_satisfied)):
            return share
        capacity -= demand
    return max(demands, default=0)


def _prune_ngrams(
    counts: DataFrame, ngram_stats: list[Row], max_ngrams: int
) -> DataFrame:
    """Keep the most frequent n-grams per language and order, up to the language's fair share.

    Cutoffs come from a histogram with four bins per doubling of the count, each split into 16
    levels by hash. This gives at most 4,096 levels and one broadcast cutoff per language and order.
    """
    sizes_by_order = [
        [row.ngrams for row in ngram_stats if row.order == n + 1] for n in range(ORDER)
    ]
    limit = lit([_max_min_fair_share(sizes, max_ngrams) for sizes in sizes_by_order])[
        col("order") - 1
    ]
    level = floor(4 * log2("total")) * 16 + pmod(xxhash64("gram"), 16)
    window = Window.partitionBy("lang", "order").orderBy(desc("level"))
    cutoffs = (
        counts.groupBy("lang", "order", level.alias("level"))
        .count()
        .withColumn("ngrams", F.sum("count").over(window))
        .filter(col("ngrams") <= limit)
        .groupBy("lang", "order")
        .agg(F.min("level").alias("cutoff"))
    )
    counts = counts.join(broadcast(cutoffs), ["lang", "order"])
    return counts.filter(level >= col("cutoff")).drop("cutoff")


def _estimate_all(
    pruned_counts: DataFrame, ngram_stats: list[Row]
) -> list[dict[str, KneserNey]]:
    """Estimate models for each of ``_COUNT_COLUMNS``, loading one order's counts at a time."""
    models = {column: {} for column in _COUNT_COLUMNS}
    for order in range(1, ORDER + 1):
        table = pruned_counts.filter(col("order") == order).drop("order").toArrow()
        for stats in (stats for stats in ngram_stats if stats.order == order):
            lang_table = table.filter(pc.equal(table["lang"], stats.lang))
            ngrams = lang_table["gram"].to_numpy().view(np.uint64)
            for column in (column for column in _COUNT_COLUMNS if stats[column]):
                counts = lang_table[column].to_numpy()
                totals = lang_table[f"{column}_in_context"].to_numpy()
                n1 = stats[f"{column}_1"] + 1
                n2 = stats[f"{column}_2"] + 1
                observed = counts > 0
                discount = n1 / (n1 + 2 * n2)
                estimate = _estimate(
                    ngrams[observed], counts[observed], totals[observed], discount
                )
                models[column].setdefault(stats.lang, []).append(estimate)
    return list(models.values())


def _estimate(
    ngrams: np.ndarray, counts: np.ndarray, totals: np.ndarray, discount: float
) -> tuple[_HashArray, _HashArray]:
    """Estimate probabilities and backoff weights. Discounted and pruned mass goes to backoff."""
    contexts, first_idx, context_idx = np.unique(
        ngrams >> np.uint64(_SYMBOL_BITS), return_index=True, return_inverse=True
    )
    backoff_mass = (
        totals[first_idx]
        - np.bincount(context_idx, counts)
        + discount * np.bincount(context_idx)
    )
    discounted_probs = _HashArray.of(ngrams, (counts - discount) / totals)
    return discounted_probs, _HashArray.of(contexts, backoff_mass / totals[first_idx])


def cross_entropies(models: list[KneserNey], texts: list[str]) -> Entropies:
    ngrams = _extract_ngrams(texts)
    encoded = pc.dictionary_encode(ngrams.values)
    unique_ngrams = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy().astype(np.intp)
    probs = np.full((len(models), len(unique_ngrams)), 2.0**-_SYMBOL_BITS)
    for order in range(ORDER):
        suffixes = _ngram_suffix(unique_ngrams, order + 1)
        ngram_keys, ngram_idx = np.unique(hash64(suffixes), return_inverse=True)
        contexts = hash64(suffixes >> np.uint64(_SYMBOL_BITS))
        context_keys, context_idx = np.unique(contexts, return_inverse=True)
        for lang_probs, model in zip(probs, models):
            discounted_probs, backoffs = model[order]
            lang_probs *= backoffs.get(context_keys, 1.0)[context_idx]
            lang_probs += discounted_probs.get(ngram_keys, 0.0)[ngram_idx]

    n_segments = -(-ngrams.lengths // _SEGMENT_LENGTH)
    starts = np.repeat(
        ngrams.offsets[:-1], n_segments
    ) + _SEGMENT_LENGTH * concat_ranges(0 * n_segments, n_segments)
    bits = np.column_stack(
        [
            np.add.reduceat(lang_bits.take(codes), starts)
            for lang_bits in -np.log2(probs)
        ]
    )

    def average_per_char(segment_bits: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(texts), segment_bits.shape[1]))
        sums[n_segments > 0] = np.add.reduceat(
            segment_bits, lengths_to_offsets(n_segments)[:-1][n_segments > 0]
        )
        return sums / np.maximum(ngrams.lengths, 1)[:, None]

    top_two = np.sort(bits, axis=1)[:, :2]
    best = top_two[:, :1]
    second_best = top_two[:, -1:]
    mixed_without = average_per_char(np.where(bits == best, second_best, best))
    codes_by_text = Ragged(encoded.indices.to_numpy(), ngrams.offsets)
    lengths = np.array([len(distinct(codes_by_text[i])) for i in range(len(texts))])
    return Entropies(
        lengths, average_per_char(bits), average_per_char(best)[:, 0], mixed_without
    )


def _calibration_features(excess: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build calibration features from each text's length and ``excess`` over typical entropy."""
    reliability = np.sqrt(lengths / (lengths + _SHORT_TEXT_LENGTH))
    return np.column_stack(
        [np.ones(len(excess)), excess * reliability, 1 - reliability]
    )


def _calibration_sample(
    labelled: DataFrame, row_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` held-out texts per language, prefiltering before the shuffle."""
    row_count_map = create_map(
        *(lit(part) for entry in row_counts.items() for part in entry)
    )
    sample_key = xxhash64(lit("calibration"), "text") / 2.0**64 + 0.5
    is_candidate = (
        sample_key * row_count_map[col("lang")] <= 2 * limit * _CALIBRATION_FOLDS
    )
    return top_n_per_key(
        labelled.filter(col("held_back") & is_candidate),
        ["lang"],
        [sample_key],
        limit,
        "draw",
    )


def _excerpts(text: str) -> list[str]:
    """Return a central excerpt for each shorter length bucket, on word boundaries if possible."""
    excerpts = []
    for length in (edge for edge in _LENGTH_BUCKET_EDGES if edge < len(text)):
        excerpt = text[(len(text) - length) // 2 :][: length + 1]
        excerpts.append(" ".join(excerpt.split()[1:-1]) if " " in text else excerpt)
    return excerpts


def _calibrate(
    sample: DataFrame, models: dict[str, KneserNey], false_reject_rate: float
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Return typical entropies by language, known-language classifier weights, and cutoffs.

    Each sampled text is scored twice: with all languages, and with its own language excluded to
    simulate an unknown language. There are too few short texts to fit their cutoffs, so they are
    augmented with excerpts of longer texts.
    """
    languages = list(models)

    def score_batch(texts: list[str]) -> list:
        variants = [[text, *_excerpts(text)] for text in texts]
        offsets = lengths_to_offsets([len(group) for group in variants])
        scores = cross_entropies(
            list(models.values()), [variant for group in variants for variant in group]
        )
        summaries = np.column_stack(
            [scores.lengths, scores.by_language.argmin(axis=1), scores.mixed]
        )
        full_text_columns = [field[offsets[:-1]].tolist() for field in scores]
        return [
            *full_text_columns,
            [group.tolist() for group in np.split(summaries, offsets[1:-1])],
        ]

    schema = (
        "lengths long, by_language array<double>, mixed double, mixed_without array<double>,"
        " pieces array<array<double>>"
    )
    known_docs = sample.filter(col("lang").isin(languages))
    scored = with_fields(
        known_docs, make_text_udf(score_batch, schema, _SLICE_BYTES)("text")
    )
    scored = scored.filter("lengths > 0").select("lang", *Entropies._fields, "pieces")
    rows = sorted(scored.collect())
    if not rows:
        return {}, _PRIOR, _DEFAULT_CUTOFFS

    *full_text_columns, summaries = zip(*rows)
    labels, lengths, entropies, mixed, mixed_without = map(np.array, full_text_columns)
    label_mask = labels[:, None] == np.array(languages)
    label_entropy = entropies[label_mask]
    typical = np.array(
        [
            np.median(label_entropy[mask] if mask.any() else label_entropy)
            for mask in label_mask.T
        ]
    )
    features = _calibration_features(mixed - typical[entropies.argmin(axis=1)], lengths)
    inliers = np.vstack(list(compress(summaries, _is_inlier(features[:, 1]))))
    if len(languages) > 1:
        nearest = np.where(label_mask, np.inf, entropies).argmin(axis=1)
        negatives = _calibration_features(
            mixed_without[label_mask] - typical[nearest], lengths
        )
        features = np.vstack([features, negatives])
    weights = fit_logistic(features, np.arange(len(features)) < len(rows), _PRIOR)

    lengths, nearest, mixed = inliers.T
    logits = (
        _calibration_features(mixed - typical[nearest.astype(int)], lengths) @ weights
    )
    return (
        dict(zip(languages, typical)),
        weights,
        _compute_cutoffs(logits, lengths, false_reject_rate),
    )


def _is_inlier(excess: np.ndarray) -> np.ndarray:
    """Apply Tukey's upper outer fence so label noise and foreign quotes don't loosen the cutoffs."""
    q1, q3 = np.quantile(excess, [0.25, 0.75])
    return excess <= q3 + 3 * (q3 - q1)


def _compute_cutoffs(
    logits: np.ndarray, lengths: np.ndarray, false_reject_rate: float
) -> np.ndarray:
    """Return the ``false_reject_rate`` quantile of ``logits`` per length bucket, capped at 0."""
    logits = logits[lengths > 0]
    buckets = np.digitize(lengths[lengths > 0], _LENGTH_BUCKET_EDGES)
    cutoffs = _DEFAULT_CUTOFFS.copy()
    for bucket in distinct(buckets):
        cutoffs[bucket] = min(
            0, np.quantile(logits[buckets == bucket], false_reject_rate, method="lower")
        )
    return cutoffs

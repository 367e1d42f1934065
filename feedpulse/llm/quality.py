"""Compression-based text quality classifier.

One Zstandard dictionary is trained on good text and one on bad. A text that compresses better with
the good dictionary resembles good text. The difference in compressed size per byte is converted to
a probability by logistic calibration on labelled texts held out from dictionary training.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from feedpulse.llm.calibration import fit_logistic, sigmoid
from feedpulse.llm.frames import (
    make_text_udf,
    stratified_sample,
    scratch_tables,
    with_fields,
)

BAD, GOOD = 0, 1

# Compress in independent chunks, since back-references within a long text outweigh the dictionary.
CHUNK_BYTES = 1024
_CHUNKS_PER_EXAMPLE = 4
_FOLDS = 3
# Compression savings are mostly noise for texts much shorter than this many bytes.
_SHORT_TEXT_LENGTH = 200
# Prior weights: without calibration data, each percent saved adds 0.5 to the log odds.
_PRIOR = np.array([0.0, 0.5, 0.0])


@dataclass(frozen=True)
class QualityModel:
    """The (bad, good) compression dictionaries and the calibration weights."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    per_label: int = 1000,
    dictionary_bytes: int = 1 << 16,
) -> QualityModel:
    """Train on the ``docs`` (doc_id, text) labelled 0 or 1 in ``labels`` (doc_id, quality).

    At most ``per_label`` documents are sampled per label, each contributing up to four chunks to
    that label's dictionary. The score is calibrated by cross-validation on the same documents,
    weighted to match the overall label distribution.

    Other labels and null ids are ignored. Ids are deduplicated, keeping the minimum label and
    maximum text. With only one class, all scores lean towards it; with no labels, all are 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(BAD, GOOD))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    with scratch_tables(docs.sparkSession) as materialize:
        valid_labels = materialize(valid_labels)
        label_counts = dict(valid_labels.groupBy("quality").count().collect())
        sampled_labels = stratified_sample(
            valid_labels, "quality", per_label, col("doc_id")
        )
        examples = materialize(
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .groupBy("quality", "draw")
            .agg(F.max("text").alias("text"))
            # Assign folds by text hash so copies of a held-out text cannot leak into a dictionary.
            .withColumn("fold", pmod(xxhash64("text"), _FOLDS))
        )
        chunks = _sample_chunks(examples)
        fold_features = []
        for fold in range(_FOLDS):
            train_chunks = [row for row in chunks if row.fold != fold]
            held_out = examples.filter(col("fold") == fold)
            fold_features.append(
                _featurize_examples(
                    held_out, _train_dictionaries(train_chunks, dictionary_bytes)
                )
            )
        weights = _calibrate(reduce(DataFrame.union, fold_features), label_counts)
    return QualityModel(_train_dictionaries(chunks, dictionary_bytes), weights)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (the probability that the full ``text`` is good), ``predicted`` and ``saving``.

    ``predicted`` is 1 if ``score >= threshold``, else 0. ``saving`` is the bytes saved by the good
    dictionary over the bad one, as a percentage of smoothed text length. Null text counts as empty
    and saves 0. All rows and other columns are preserved; existing output columns are overwritten.
    """

    def score_batch(texts: list[str]) -> list:
        features = _extract_features(model.dictionaries, texts)
        scores = sigmoid(features @ model.weights)
        return [scores, (scores >= threshold).astype(np.int32), features[:, 1]]

    schema = "score double, predicted int, saving double"
    return with_fields(
        docs, make_text_udf(score_batch, schema, slice_bytes=4 << 20)("text")
    )


def _extract_features(
    dictionaries: tuple[bytes, bytes], texts: list[str]
) -> np.ndarray:
    """Return a row per text: intercept, saving in percent of smoothed length, short-text factor."""
    encoded = [text.encode() for text in texts]
    bad_sizes, good_sizes = (
        _compressed_sizes(dictionary, encoded) for dictionary in dictionaries
    )
    smoothed_lengths = np.array([len(text) for text in encoded]) + _SHORT_TEXT_LENGTH
    savings = 100 * (bad_sizes - good_sizes) / smoothed_lengths
    return np.column_stack(
        [np.ones(len(texts)), savings, _SHORT_TEXT_LENGTH / smoothed_lengths]
    )


def _compressed_sizes(dictionary: bytes, texts: Iterable[bytes]) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
        write_content_size=False,
        write_dict_id=False,
    ).compress

    def compressed_size(text: bytes) -> int:
        starts = range(0, len(text), CHUNK_BYTES)
        return sum(len(compress(text[start : start + CHUNK_BYTES])) for start in starts)

    return np.array([compressed_size(text) for text in texts])


def _sample_chunks(examples: DataFrame) -> list[Row]:
    """Collect evenly spaced chunks of each example as sorted (draw, quality, fold, chunk) rows."""
    raw = col("text").cast("binary")
    stride = greatest(ceil(length(raw) / _CHUNKS_PER_EXAMPLE), lit(CHUNK_BYTES)).cast(
        "int"
    )
    starts = sequence(lit(1), length(raw), stride)
    chunks = transform(starts, lambda start: substring(raw, start, CHUNK_BYTES))
    columns = ["draw", "quality", "fold", explode(chunks).alias("chunk")]
    return sorted(examples.filter(length(raw) > 0).select(*columns).collect())


def _train_dictionaries(chunks: list[Row], size: int) -> tuple[bytes, bytes]:
    bad_chunks, good_chunks = (
        [bytes(row.chunk) for row in chunks if row.quality == q] for q in (BAD, GOOD)
    )
    if not (bad_chunks and good_chunks):
        # Comparing compressed sizes requires samples from both classes.
        return b"", b""
    return _train_dictionary(bad_chunks, size), _train_dictionary(good_chunks, size)


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on; use them as a raw content dictionary instead.
        return b"".join(samples)[-size:]


def _featurize_examples(
    examples: DataFrame, dictionaries: tuple[bytes, bytes]
) -> DataFrame:
    def featurize_batch(texts: list[str]) -> list:
        return [_extract_features(dictionaries, texts).tolist()]

    features_df = with_fields(
        examples, make_text_udf(featurize_batch, "features array<double>")("text")
    )
    return features_df.select("quality", "features")


def _calibrate(features_df: DataFrame, label_counts: dict[int, int]) -> np.ndarray:
    rows = sorted(features_df.collect())
    labels = np.array([row.quality for row in rows], int)
    features = np.array([row.features for row in rows]).reshape(-1, len(_PRIOR))
    class_priors = np.array([label_counts[label] for label in labels]) / max(
        sum(label_counts.values()), 1
    )
    sample_weights = class_priors * len(labels) / np.bincount(labels)[labels]
    return fit_logistic(features, labels, _PRIOR, counts=sample_weights)

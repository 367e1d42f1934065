"""Five-stage pipeline that turns raw documents into an ordered training dataset.

Every stage reads the columns ``doc_id, text, lang, source, n_chars`` and ignores any others. All
stages except the last return only these columns. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from feedpulse.llm.curriculum import (
    mix_sources,
    assign_schedules_round_robin,
    word_count,
)
from feedpulse.llm.decontamination import drop_contaminated
from feedpulse.llm.frames import materialize_to_parquet
from feedpulse.llm.jaccard_join import drop_near_duplicates
from feedpulse.llm.jobs import SCHEDULES
from feedpulse.llm.language_id import identify_languages, train_identifier
from feedpulse.llm.pii import redact, train_span_classifier
from feedpulse.llm.tables import DOCUMENT_COLUMNS, read
from feedpulse.workspace import output_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in one of the corpus's labeled languages and fill in missing ``lang``.

    Documents whose text is null or has no letters are also dropped. If no document has a language
    label, no model can be trained and all rows are kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    identifier = train_identifier(docs)
    if not identifier.models:
        return docs
    accepted = identify_languages(docs, identifier).filter(~col("rejected"))
    return accepted.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard 0.8 on five-word shingles).

    Duplicate ids are reduced to one row. Rows with a null id or no words are kept unclustered.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain 80% of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, preserving all rows and nulls."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return redact(docs, train_span_classifier(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def order_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents in training order, adding ``epoch``, ``words`` and ``position``.

    Returns one row per sample. A null source is treated as its own source, and documents with no
    words are never sampled.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    schedules = assign_schedules_round_robin(docs, SCHEDULES)
    return mix_sources(docs, schedules, word_count("text"), whole_documents=True).draws


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("mixing", order_for_training),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir`` and return the samples in training order.

    Each stage's output is written as Parquet to ``<output_dir>/<stage name>`` and read back.
    """
    folder = output_folder(spark, output_dir)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs

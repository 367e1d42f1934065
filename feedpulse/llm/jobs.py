"""Jobs that apply each corpus operator to its full input table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    transform,
)

from feedpulse.llm import warc
from feedpulse.llm.chat_format import format_chats
from feedpulse.llm.curriculum import (
    mix_sources,
    assign_schedules_round_robin,
    word_count,
)
from feedpulse.llm.decontamination import find_leaks
from feedpulse.llm.frames import materialize_to_parquet
from feedpulse.llm.impact_search import build_index, quantize_embeddings, search
from feedpulse.llm.jaccard_join import jaccard_groups
from feedpulse.llm.language_id import identify_languages, train_identifier
from feedpulse.llm.licenses import scan_licenses
from feedpulse.llm.pii import find_personal_data, train_span_classifier
from feedpulse.llm.pii_rules import BASE_FINDERS
from feedpulse.llm.quality import score_quality, train_quality_model
from feedpulse.llm.tables import is_held_out, read
from feedpulse.workspace import output_folder

# Weights at the start, middle and end of training, which integrate to 5, 2 and 1: high-weight
# sources decay, medium-weight sources stay constant and low-weight sources ramp up late.
SCHEDULES = ((7.5, 5.0, 2.5), (2.0, 2.0, 2.0), (0.5, 0.5, 2.5))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans used to compute the loss."""
    return format_chats(read(spark, data_dir, "conversations"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in ``store`` and read back each page's record metadata."""
    output_path = output_folder(spark, store)
    warc.write_archives(read(spark, data_dir, "pages"), output_path)
    return warc.read_archives(spark, output_path).select(
        warc.page_id_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_id_of("refers_to").alias("refers_to"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on those that are not held out."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", is_held_out())
    identifier = train_identifier(docs.filter(~col("held_out")))
    return identify_languages(
        docs.select("doc_id", "held_out", "text"), identifier
    ).drop("text")


def curriculum_mix(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write a training order for all documents and return the word count sampled from each.

    Sources are assigned ``SCHEDULES`` round-robin and share a budget of 150% of the total word
    count, capped at two epochs per source. ``draws`` is the number of times a document is sampled,
    and ``first_position`` is the position of its first draw.

    Returns one row per input row, including duplicates and rows with a null id. Rows with a null id
    are shuffled by scan position, so their order is only reproducible for the same input splits.
    """
    docs = read(spark, data_dir, "documents")
    row_id = monotonically_increasing_id().alias("row")
    sizes = materialize_to_parquet(
        docs.select(row_id, "doc_id", "source", word_count("text").alias("size"))
    )
    mix = mix_sources(
        sizes, assign_schedules_round_robin(sizes, SCHEDULES), col("size")
    )
    draw_stats = (
        sizes.unionByName(
            materialize_to_parquet(mix.draws, store), allowMissingColumns=True
        )
        .groupBy("row", "doc_id", struct("source").alias("origin"), "size")
        .agg(
            coalesce(F.sum("words"), lit(0)).alias("taken"),
            count("words").alias("draws"),
            F.min("position").alias("first_position"),
        )
    )
    return draw_stats.join(
        mix.targets.withColumn("origin", struct("source")), "origin"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "draws",
        "first_position",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's highest-coverage license and all its notices as license:start:end."""
    scanned = scan_licenses(read(spark, data_dir, "documents").select("doc_id", "text"))
    max_coverage = array_max("licenses.coverage")
    best_index = array_position("licenses.coverage", max_coverage).cast("int") - 1
    return scanned.select(
        "doc_id",
        get("licenses.license", best_index).alias("license"),
        coalesce(max_coverage, lit(0.0)).alias("coverage"),
        size("licenses").cast("long").alias("n_notices"),
        _format_spans(col("licenses"), "license").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on non-held-out labels."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", is_held_out())
    model = train_quality_model(
        docs, read(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_quality(docs.select("doc_id", "held_out", "text"), model).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with item count, max containment and item ids."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, read(spark, data_dir, "benchmark")).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        coalesce(array_max("leaks.containment"), lit(0.0)).alias("containment"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 90% Jaccard similarity of three-word shingles."""
    return jaccard_groups(read(spark, data_dir, "documents"), width=3, threshold=0.9)


def top_k_search(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Index all embeddings in ``store`` and return the top five matches for every 50th id."""
    vectors = quantize_embeddings(read(spark, data_dir, "embeddings"))
    return search(
        build_index(vectors, store), vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts and digest, and all spans as kind:start:end."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    base_spans = F.filter("pii", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return find_personal_data(docs, train_span_classifier(docs)).select(
        "doc_id",
        *(
            count_spans(finder.kind).alias(f"n_{finder.kind}")
            for finder in BASE_FINDERS
        ),
        sha2(_format_spans(base_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(col("pii"), "kind").alias("spans"),
    )


def _format_spans(spans: Column, name: str) -> Column:
    parts = transform(spans, lambda s: concat_ws(":", s[name], s["start"], s["end"]))
    return array_join(parts, ",")

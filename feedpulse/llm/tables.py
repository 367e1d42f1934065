"""Tables in a corpus directory, each stored as ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>",
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored; it may have wider types and more columns than ``SCHEMAS`` lists."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a row is in the 25% evaluation holdout, based on a hash of ``doc_id``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2

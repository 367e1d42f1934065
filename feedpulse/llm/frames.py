"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from feedpulse.functions.columns import evaluate_once
from feedpulse.llm.text import SLICE_BYTES, iter_text_slices
from feedpulse.operators.lookup import skew_aware_join
from feedpulse.operators.ranking import top_n_per_key
from feedpulse.session import apply_defaults, using_defaults
from feedpulse.sources.files import Folder
from feedpulse.workspace import output_folder

# About 100 MB for a table with a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000

# Several off-heap copies of each Arrow batch exist while it is transferred to Python.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}

# Once a result is written, its upstream shuffle files are never read again.
_DISCARD_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def with_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Expand the struct ``fields`` into columns, replacing existing columns of the same name."""
    temp_col = f"_{uuid.uuid4().hex}"
    rows = rows.select("*", evaluate_once(fields).alias(temp_col))
    new_columns = {
        field: col(temp_col)[field] for field in rows.schema[temp_col].dataType.names
    }
    return rows.withColumns(new_columns).drop(temp_col)


def make_text_udf(
    batch_fn: Callable[[list[str]], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap ``batch_fn`` in an Arrow UDF that maps a text column to a struct of ``schema``.

    ``batch_fn`` receives about ``slice_bytes`` of whole texts per call, with nulls as empty strings,
    and returns one array per field. Only the text column is serialized to Python.
    """
    apply_defaults(SparkSession.active(), _SMALL_BATCHES)
    fields = list(to_arrow_type(StructType.fromDDL(schema)))

    @arrow_udf(schema)
    def process_texts(texts: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(fields))]
        for batch in iter_text_slices(texts, slice_bytes):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(batch_fn(batch), fields)
            ]
            results.append(pa.StructArray.from_arrays(columns, fields=fields))
        return pa.concat_arrays(results)

    return process_texts


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(keys: DataFrame, count: int) -> DataFrame:
    """Broadcast a narrow table if its row ``count`` is small enough, to avoid shuffling wide rows."""
    return broadcast(keys) if count <= MAX_BROADCAST_ROWS else keys.hint("merge")


def stratified_sample(
    rows: DataFrame, stratum: str, count: int, key: Column
) -> DataFrame:
    """Deterministically sample up to ``count`` rows per ``stratum``, numbered from 1 in ``draw``.

    Rows are selected in order of their hashed ``key``. A cutoff on that hash prefilters each stratum
    to about twice the sample size before sorting.
    """
    stratum_sizes = rows.groupBy(stratum).agg(F.count("*").alias("_rows"))
    uniform_hash = xxhash64(key) / 2.0**64 + 0.5
    prefiltered = skew_aware_join(rows, stratum_sizes, stratum).where(
        uniform_hash * col("_rows") <= 2 * count + 100
    )
    return top_n_per_key(
        prefiltered.drop("_rows"), [stratum], [uniform_hash, key], count, "draw"
    )


def materialize_to_parquet(rows: DataFrame, location: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet folder (under the shared one by default) and read it back."""
    spark = rows.sparkSession
    location = output_folder(spark, location)
    with using_defaults(spark, _DISCARD_SHUFFLES):
        rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of ``materialize_to_parquet`` whose tables are deleted on context exit."""
    folder = Folder(spark, output_folder(spark))
    table_names = []

    def materialize(rows: DataFrame) -> DataFrame:
        table_names.append(f"table-{len(table_names)}")
        return materialize_to_parquet(rows, f"{folder.location}/{table_names[-1]}")

    try:
        yield materialize
    finally:
        for name in table_names:
            folder.remove(name)

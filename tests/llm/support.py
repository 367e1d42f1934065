"""Helpers for building small test corpora."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from feedpulse.llm.tables import SCHEMAS
from tests.support import arrow, create_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ko ta ti to na ni no ra ri ro".split(),
    "sch": "sch ber ung lich gen ver heit ach ein zug".split(),
    "eau": "eau oi ment eux que elle é è ier ou".split(),
}


def prose(seed: int, words: int, lang: str = "ka") -> str:
    rng = random.Random(seed)
    generated_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(generated_words)


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new tokens."""
    rng, words = random.Random(seed), text.split()
    for edit_index, position in enumerate(rng.sample(range(len(words)), num_edits)):
        words[position] = f"edit{seed}x{edit_index}"
    return " ".join(words)


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a dummy column for each of ``names``, plus one whose name requires quoting."""
    return df.select("*", *(lit("extra").alias(name) for name in (*names, "odd.name")))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for table_name, schema in SCHEMAS.items():
        table = arrow(tables.get(table_name, []), StructType.fromDDL(schema))
        pq.write_table(table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(sql))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

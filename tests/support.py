"""Helpers for building small test inputs and comparing results."""

import itertools
import json
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from importlib import import_module
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedpulse.catalog import JOBS
from feedpulse.operators.messages import filter_valid_event_time
from feedpulse.schemas import POST
from feedpulse.sources.files import Folder
from feedpulse.sources.tables import TABLE_SCHEMAS

BASE_TIME = datetime(2024, 3, 1)
# BASE_TIME as days since the Unix epoch.
BASE_EPOCH_DAY = (BASE_TIME - datetime(1970, 1, 1)).days


def at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after ``BASE_TIME``."""
    return BASE_TIME + timedelta(seconds=seconds)


def post(time, likes=10, comments=0, followers=1000, team="A", post_id="p") -> tuple:
    """Build a post row. ``time`` is seconds after ``BASE_TIME`` or a raw timestamp string."""
    timestamp = at(time).isoformat() if isinstance(time, int | float) else time
    return (timestamp, post_id, likes, comments, followers, team)


def message(
    offset: int, received_seconds: float, payload, topic="a", partition=0
) -> tuple:
    """Build a message row. ``payload`` is a post row to serialize as JSON or a raw value."""
    if isinstance(payload, tuple):
        payload = json.dumps(dict(zip(POST.names, payload))).encode()
    return (topic, partition, offset, at(received_seconds), payload)


def arrow(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow(rows, schema), schema)


def create_timed_posts_df(spark: SparkSession, posts: Iterable[Sequence]) -> DataFrame:
    return filter_valid_event_time(create_df(spark, posts, POST))


def add_file(data_dir: Path, name: str, rows: Iterable[Sequence] | pa.Table) -> None:
    """Append ``rows`` to table ``name`` as the Parquet file with the latest modification time."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_number:04d}.parquet"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else arrow(rows, TABLE_SCHEMAS[name]), path
    )
    os.utime(path, (1_700_000_000 + part_number,) * 2)


def write_tables(data_dir: Path, **tables: Iterable[Sequence] | pa.Table) -> str:
    """Write all tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for name in TABLE_SCHEMAS:
        add_file(data_dir, name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def get_reference_sql(job: str) -> str | None:
    """Return the DuckDB reference query for ``job``, or None if it has none."""
    return getattr(import_module(f"{JOBS[job].__module__}_sql"), job.upper(), None)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timestamps as naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        normalized_columns = (
            c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
            for c in result.columns
        )
        result = zip(*(column.to_pylist() for column in normalized_columns))
    return [tuple(row) for row in result]


def to_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(result), columns=result.schema.names)


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass ``df`` through, failing each task's first attempt after it has emitted its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and allowing float rounding."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted


class Crash(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def crash_on_publish(survive: int = 0, published: bool = False) -> Iterator[None]:
    """Allow ``survive`` table commits, then crash before the next (after it if ``published``)."""
    original_publish = Folder.publish_text
    call_counter = itertools.count()

    def publish_or_crash(folder: Folder, name: str, text: str) -> None:
        should_crash = next(call_counter) >= survive
        if published or not should_crash:
            original_publish(folder, name, text)
        if should_crash:
            raise Crash(name)

    with mock.patch.object(Folder, "publish_text", publish_or_crash):
        yield

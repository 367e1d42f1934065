import random

import pytest
from pyspark.sql.functions import col, lit

from feedpulse.sources import stored
from feedpulse.sources.stored import LoadId, StoredTable
from tests.support import Crash, assert_same_rows, crash_on_publish, create_df


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), key=["key"])


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, pairs, "key string, value int").coalesce(1)


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reader_has_snapshot_isolation_from_replace(table, rows):
    table.replace(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(rows(("b", 2)))
    assert_same_rows(snapshot_df, [("a", 1)])
    assert_same_rows(table.read(), [("b", 2)])


def test_append_is_atomic_and_idempotent_on_retry(table, rows):
    table.replace(rows(("a", 1)))
    with crash_on_publish(), pytest.raises(Crash):
        table.append(rows(("a", 1)), LoadId("second"))
    assert_same_rows(table.read(), [("a", 1)])
    for _ in range(2):
        table.append(rows(("a", 1)), LoadId("second"))
    assert_same_rows(table.read(), [("a", 1)] * 2)


def test_replace_resets_load_history(table, rows):
    table.append(rows(("a", 1)), LoadId("load"))
    table.replace(rows())
    table.append(rows(("b", 2)), LoadId("load"))
    assert_same_rows(table.read(), [("b", 2)])


def test_upsert_replaces_all_existing_rows_with_matching_keys(table, rows):
    table.replace(rows(("a", 1), ("a", 2), (None, 3), ("", 4), ("gone", 5)))
    table.upsert(
        rows(("a", 6), (None, 7), ("gone", None)), removed=col("value").isNull()
    )
    table.append(rows(("a", 8)))
    expected = [("a", 6), ("a", 8), (None, 7), ("", 4)]
    assert_same_rows(table.read(), expected)
    table.compact()
    assert_same_rows(table.read(), expected)


@pytest.mark.parametrize("base_rows", [1, 20_000])
def test_upserts_are_compacted_without_changing_rows(
    table, rows, monkeypatch, base_rows
):
    monkeypatch.setattr(stored, "MAX_CHANGE_LAYERS", 3)
    rng = random.Random(6)
    expected = {str(key): key for key in range(base_rows)}
    table.replace(rows(*expected.items()))
    base_files = set(table.read().inputFiles())
    for step in range(8):
        changes = {str(rng.randrange(6)): rng.choice([step, None]) for _ in range(3)}
        table.upsert(rows(*changes.items()), removed=col("value").isNull())
        expected |= changes
    assert_same_rows(
        table.read(), [item for item in expected.items() if item[1] is not None]
    )
    files = set(table.read().inputFiles())
    assert len({file.rpartition("/")[0] for file in files}) <= 3
    assert (base_files <= files) == (
        base_rows > 1
    ), "only a base that is outgrown is rewritten"


def test_writer_cleans_up_only_its_own_files(spark, tmp_path, table, rows):
    (tmp_path / "notes.txt").write_text("someone else's")
    table.replace(rows(("a", 1)))
    existing_paths = set(tmp_path.rglob("*"))
    zero_retention_table = StoredTable(spark, str(tmp_path), retention_seconds=0)
    for value in range(3):
        zero_retention_table.replace(rows(("b", value)))
    assert existing_paths <= set(tmp_path.rglob("*"))
    assert len(list((tmp_path / "data").iterdir())) == 2
    assert_same_rows(table.read(), [("b", 2)])


def test_concurrent_write_conflict_fails_later_commit(spark, table, rows, monkeypatch):
    original_write = table._write

    def write_after_concurrent_commit(*args):
        StoredTable(spark, table.location).replace(rows(("quick", 1)))
        return original_write(*args)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.replace(rows(("slow", 1)))
    assert_same_rows(table.read(), [("quick", 1)])


def test_append_rejects_schema_mismatch(table, rows):
    table.replace(rows(("a", 1)))
    with pytest.raises(ValueError):
        table.append(rows(("a", 1)).withColumn("value", lit("text")))


def test_begin_resumes_same_run_and_resets_table_for_different_run(table, rows):
    schema = rows().schema
    table.begin("first", schema, {"seconds": 15})
    run_dir = table.run_folder().location
    table.upsert(rows(("a", 1)), LoadId("first", 0))

    table.begin("first", schema, {"seconds": 15})
    assert table.run_folder().location == run_dir and table.holds(LoadId("first", 0))
    with pytest.raises(ValueError):
        table.begin("first", schema, {"seconds": 60})

    table.begin("second", schema)
    assert_same_rows(table.read(), [])
    table.begin("first", schema)
    assert table.run_folder().location != run_dir and not table.holds(
        LoadId("first", 0)
    )

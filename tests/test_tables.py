import pytest

from feedpulse.schemas import POST
from feedpulse.sources.archive import Archive
from feedpulse.sources.sinks import RunConfig, await_queries, stopping
from feedpulse.sources.tables import read_table, stream_table
from tests.support import (
    Crash,
    assert_same_rows,
    crash_on_publish,
    create_df,
    post,
    write_tables,
)

POSTS = [post(1.5, post_id='with "quotes", é'), post("soon", likes=None, team=None)]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_reads_directory_and_streams_single_file_in_each_format(
    spark, tmp_path, file_format
):
    source_dir = tmp_path / f"posts.{file_format}"
    writer = (
        create_df(spark, POSTS, POST).coalesce(1).write.options(header=True, escape='"')
    )
    writer.save(str(source_dir), file_format)
    assert_same_rows(read_table(spark, str(source_dir), POST), POSTS)

    (part_file,) = source_dir.glob(f"part-*.{file_format}")
    target_path = str(tmp_path / "copy")
    await_queries(
        Archive(spark, target_path).create_from_stream(
            stream_table(spark, str(part_file), POST), RunConfig()
        )
    )
    assert_same_rows(read_table(spark, target_path, POST), POSTS)


def test_stored_table_streams_loads_without_superseded_rows(spark, tmp_path):
    source = Archive(spark, str(tmp_path / "source"))
    target = Archive(spark, str(tmp_path / "copy"))
    for load_number in (1, 2):
        source.append(create_df(spark, POSTS, POST), load_number)
        await_queries(
            target.create_from_stream(
                stream_table(spark, source.table.location, POST), RunConfig()
            )
        )
        assert_same_rows(target.read().drop("load_number"), POSTS * load_number)
    source.reload_accounts(create_df(spark, POSTS, POST), load_number=3)
    await_queries(
        target.create_from_stream(
            stream_table(spark, source.table.location, POST), RunConfig("anew")
        )
    )
    assert_same_rows(target.read().drop("load_number"), [POSTS[0], POSTS[1], POSTS[1]])


def test_loads_appended_to_replayed_archive_are_streamed_exactly_once(spark, tmp_path):
    source = Archive(spark, str(tmp_path / "source"))
    target = Archive(spark, str(tmp_path / "copy"))
    input_dir = write_tables(tmp_path / "data", posts=POSTS)
    await_queries(
        source.create_from_stream(
            stream_table(spark, f"{input_dir}/posts.parquet", POST), RunConfig()
        )
    )

    def start_query(run_config: RunConfig):
        return target.create_from_stream(
            stream_table(spark, source.table.location, POST), run_config
        )

    with stopping(query := start_query(RunConfig(every="1 second"))):
        query.processAllAvailable()
        with crash_on_publish(), pytest.raises(Crash):
            source.append(create_df(spark, [post(2)], POST), load_number=2)
        source.append(create_df(spark, [post(2)], POST), load_number=2)
        # Wait twice: the first call may return after a trigger that started before the append.
        query.processAllAvailable()
        query.processAllAvailable()
    assert_same_rows(target.read().drop("load_number"), [*POSTS, post(2)])

    source.append(create_df(spark, [post(3)], POST), load_number=3)
    await_queries(start_query(RunConfig()))
    for archive in (source, target):
        assert_same_rows(archive.read().drop("load_number"), [*POSTS, post(2), post(3)])

"""Test that mid-task failures and retries do not affect stored output."""

import pytest

from feedpulse.sources.archive import Archive
from feedpulse.sources.sinks import RunConfig, await_queries
from feedpulse.sources.stored import StoredTable
from feedpulse.sources.tables import DataFolder
from feedpulse.streaming.views import VIEWS
from tests.support import assert_same_rows, fail_first_attempt


def test_load_is_written_exactly_once_after_task_retry(spark, awkward_dir, tmp_path):
    posts = DataFolder(spark, awkward_dir).read("posts")
    archive = Archive(spark, str(tmp_path))
    archive.create(fail_first_attempt(posts))
    assert_same_rows(archive.read().drop("load_number"), posts)


@pytest.mark.parametrize("view", ["archive_ingest", "dedup_engagement"])
def test_task_retries_do_not_change_stream_output(spark, awkward_dir, tmp_path, view):
    messages = DataFolder(spark, awkward_dir).stream("post_messages")
    baseline_table, retried_table = (
        StoredTable(spark, str(tmp_path / name)) for name in ("calm", "troubled")
    )
    await_queries(
        VIEWS[view](messages, baseline_table.location, RunConfig()),
        VIEWS[view](fail_first_attempt(messages), retried_table.location, RunConfig()),
    )
    assert_same_rows(retried_table.read(), baseline_table.read())

"""Test the side outputs that jobs write in addition to the rows they return."""

from feedpulse.plans import audits, ingest
from feedpulse.sources.stored import StoredTable
from tests.awkward import ACCOUNTS
from tests.support import assert_same_rows, at, message, post, write_tables


def test_every_message_is_accepted_or_quarantined_with_raw_payload(
    spark, tmp_path, awkward_dir
):
    output_path = str(tmp_path / "store")
    audits.message_quarantine(spark, awkward_dir, output_path)
    # The undecodable payload is synthetic test data.
    messages = [
        message(0, 0, post(1)),
        message(1, 0, b"\xff\x00"),
        message(2, 0, post(1, likes=-1)),
    ]
    audits.message_quarantine(
        spark,
        write_tables(tmp_path, accounts=ACCOUNTS, post_messages=messages),
        output_path,
    )
    assert_same_rows(
        StoredTable(spark, output_path)
        .read()
        .select("log_offset", "accepted", "event_time", "reason", "value"),
        [
            (0, True, at(1), None, None),
            (1, False, None, "not_json", b"\xff\x00"),
            (2, False, at(1), "bad_counts", messages[2][-1]),
        ],
    )


def test_merge_feeds_quarantines_unparseable_rows_with_source_counts(spark, tmp_path):
    output_path = str(tmp_path / "store")
    input_dir = write_tables(
        tmp_path,
        posts=[post("soon"), post("soon"), post(1)],
        original_posts=[post(None)],
    )
    assert ingest.merge_feeds(spark, input_dir, output_path).count() == 1
    quarantined_df = StoredTable(spark, output_path).read().filter("NOT readable")
    assert_same_rows(
        quarantined_df.select(
            "timestamp", "original_copies", "archive_copies", "stream_copies"
        ),
        [("soon", 0, 2, 0), (None, 1, 0, 0)],
    )

import pytest

from feedpulse.schemas import MESSAGE
from feedpulse.sources.topics import as_message_log, open_topics
from tests.support import assert_same_rows, at, create_df, collect_rows


def test_read_filters_by_topic_with_edge_case_names(spark, tmp_path):
    messages = [
        (topic, topic.encode()) for topic in ("a", "A", "", "007", "../x=y%", "é")
    ] * 2
    topics = open_topics(spark, str(tmp_path))
    topics.publish(create_df(spark, [("old", b"gone")], "topic string, value binary"))
    topics.publish(create_df(spark, messages, "topic string, value binary"))
    assert_same_rows(topics.read(), messages)
    for topic, value in set(messages):
        assert collect_rows(topics.read(topic)) == [(topic, value)] * 2


def test_kafka_url_is_parsed_into_servers_topics_and_options(spark):
    topics = open_topics(
        spark, "kafka://one.invalid:9092,two.invalid:9092/a,b?maxOffsetsPerTrigger=5"
    )
    assert topics.source_options(topics.names).items() >= {
        ("kafka.bootstrap.servers", "one.invalid:9092,two.invalid:9092"),
        ("subscribe", "a,b"),
        ("startingOffsets", "earliest"),
        ("maxOffsetsPerTrigger", "5"),
    }
    pattern_topics = open_topics(spark, "kafka://one.invalid:9092?subscribePattern=a.*")
    assert pattern_topics.source_options([])["subscribePattern"] == "a.*"
    with pytest.raises(ValueError, match="name the topics"):
        open_topics(spark, "kafka://one.invalid:9092").source_options([])


def test_kafka_records_are_converted_to_message_log(spark):
    schema_ddl = (
        "value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    log_df = as_message_log(
        create_df(spark, [(None, b"{}", "a", 2, 7, at(1))], f"key binary, {schema_ddl}")
    )
    assert log_df.schema == MESSAGE
    assert collect_rows(log_df) == [("a", 2, 7, at(1), b"{}")]

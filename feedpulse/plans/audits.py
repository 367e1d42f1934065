"""Jobs that audit the collector, the message log and the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedpulse.operators import collect, delivery, quality
from feedpulse.schemas import MESSAGE_KEY
from feedpulse.sources.stored import StoredTable
from feedpulse.sources.tables import DataFolder
from feedpulse.workspace import output_folder


def collection_audit(
    spark: SparkSession, data_dir: str, limit: int = collect.VISIT_LIMIT
) -> DataFrame:
    """Report the posts read, missed, dropped by the limit and discovered per collector visit."""
    data = DataFolder(spark, data_dir)
    return collect.audit_visits(data.read("profiles"), data.read("raw_posts"), limit)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost, redelivered and unarchived posts per account."""
    data = DataFolder(spark, data_dir)
    return delivery.audit_delivery(data.read("posts"), data.messages())


def topic_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which topics received each team's messages and whether they were routed correctly."""
    data = DataFolder(spark, data_dir)
    return delivery.audit_routing(data.messages(), data.read("accounts"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each message log."""
    return delivery.offset_gaps(DataFolder(spark, data_dir).read("post_messages"))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late and out-of-order message arrivals per topic."""
    return delivery.lateness_profile(DataFolder(spark, data_dir).messages())


def lateness_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts that would be dropped at allowed-lateness thresholds from zero to one day."""
    return delivery.lateness_loss_curve(DataFolder(spark, data_dir).messages())


def message_quarantine(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store valid posts, quarantine all other messages and return their keys and rejection reasons.

    The outputs are the ``accepted=true`` and ``accepted=false`` partitions of one table, so a
    rerun replaces both atomically and every message is always in exactly one partition.
    """
    data = DataFolder(spark, data_dir)
    output_table = StoredTable(
        spark, output_folder(spark, store), partition_by=["accepted"]
    )
    output_table.replace(
        quality.validate_messages(data.messages(), data.read("accounts"))
    )
    return output_table.read().filter(~col("accepted")).select(*MESSAGE_KEY, "reason")


def archive_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archive per account: invalid timestamps and counts, duplicates and conflicts."""
    data = DataFolder(spark, data_dir)
    return quality.archive_quality(data.read("posts"), data.read("accounts"))

"""Jobs that reconcile the stream with the archive."""

from pyspark.sql import DataFrame, SparkSession

from feedpulse import workflows
from feedpulse.operators import diagnose, reconcile
from feedpulse.operators.engagement import windowed_engagement
from feedpulse.plans.inputs import archived, streamed
from feedpulse.sources.snapshot import Snapshot
from feedpulse.sources.tables import DataFolder
from feedpulse.workspace import output_folder


def stream_batch_comparison(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    team: str | None = None,
) -> DataFrame:
    """Backfill the snapshot from the message log and compare each window against the archive."""
    store = output_folder(spark, store)
    Snapshot(spark, store).backfill(streamed(spark, data_dir), source="stream")
    return workflows.compare(
        spark, store, DataFolder(spark, data_dir).location("posts"), team
    )


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, MAPE and the overall batch rate for every account in the message log.

    ``workflows.metrics`` computes the same metrics from a stored snapshot, for one or all accounts.
    """
    return reconcile.error_metrics(_build_comparison(spark, data_dir))


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return display names and formatted error metrics for registered accounts."""
    accounts = DataFolder(spark, data_dir).read("accounts")
    return reconcile.metrics_report(error_metrics(spark, data_dir), accounts)


def collect_to_metrics(
    spark: SparkSession, data_dir: str, store: str | None = None, run: str | None = None
) -> DataFrame:
    """Run the full pipeline from collector visits to error metrics per registered account."""
    inputs = map(
        DataFolder(spark, data_dir).location, ("profiles", "raw_posts", "accounts")
    )
    return workflows.collect_and_reconcile(
        spark, *inputs, output_folder(spark, store), run=run
    )


def error_metrics_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per account and day, per day and overall."""
    return reconcile.error_metrics_by_day(_build_comparison(spark, data_dir))


def worst_windows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each account's windows with the largest absolute error between stream and batch."""
    return reconcile.worst_windows(_build_comparison(spark, data_dir), count)


def error_incidents(
    spark: SparkSession, data_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Find each account's runs of consecutive windows with relative error above ``tolerance``."""
    return reconcile.error_incidents(_build_comparison(spark, data_dir), tolerance)


def sampled_reconciliation(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 0
) -> DataFrame:
    """Compare streaming and batch rates on a seeded sample of each account's valid windows."""
    snapshot = windowed_engagement(streamed(spark, data_dir))
    return reconcile.sampled_comparison(snapshot, archived(spark, data_dir), size, seed)


def window_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stream and archive using the same formula, including windows missing from either."""
    return diagnose.window_coverage(
        streamed(spark, data_dir), archived(spark, data_dir)
    )


def error_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each account's error to delivery faults, null handling and inclusive end bounds."""
    return diagnose.error_attribution(
        streamed(spark, data_dir), archived(spark, data_dir)
    )


def window_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's error metrics for window durations from five seconds to one hour."""
    return diagnose.window_length_sweep(
        streamed(spark, data_dir), archived(spark, data_dir)
    )


def _build_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = windowed_engagement(streamed(spark, data_dir))
    return reconcile.compare(snapshot, archived(spark, data_dir))

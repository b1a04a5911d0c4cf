"""Entry points that backfill each streaming job from an export folder into a new warehouse and return its output.

A backfill streams the input in several batches, and stops and restarts the job between them.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlens.cleaning.snapshot import Snapshot
from wardlens.plans.feeds import INCIDENT_CHANGES
from wardlens.sources.tables import INCIDENT_FEED, RAW_INCIDENTS
from wardlens.sources.warehouse import Warehouse
from wardlens.streaming import jobs


def stream_clean_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Clean incoming reports and link them to patients and locations."""
    return jobs.CLEANING.backfill(Snapshot(spark, folder), Warehouse(spark))


def stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count incidents by event date and category, including late-arriving reports."""
    return jobs.DAILY_COUNTS.backfill(Snapshot(spark, folder), Warehouse(spark))


def stream_duplicate_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag suspected duplicates as reports arrive."""
    flags_df = jobs.DUPLICATE_FLAGS.backfill(Snapshot(spark, folder), Warehouse(spark))
    return flags_df.select(
        "incident_id", "patient_id", "duplicate_of_incident_id"
    ).dropna()


def stream_location_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of incidents with the same category and location as reports arrive."""
    return jobs.BURSTS.backfill(Snapshot(spark, folder), Warehouse(spark))


def stream_merge_incident_feed(
    spark: SparkSession, folder: str, warehouse_root: str | None = None
) -> DataFrame:
    """Merge the stream of new, corrected and withdrawn reports into the raw incident table."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse(spark, warehouse_root)
    snapshot.verify(RAW_INCIDENTS, INCIDENT_FEED)
    warehouse.replace(RAW_INCIDENTS, snapshot.read(RAW_INCIDENTS))
    INCIDENT_CHANGES.start_over(warehouse)
    return jobs.RAW_MERGE.backfill(snapshot, warehouse)


def stream_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily counts of duplicate, late and invalid messages in the incident feed."""
    return jobs.FEED_QUALITY.backfill(Snapshot(spark, folder), Warehouse(spark))


def stream_severe_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the severe incidents in the feed and whether each had a follow-up action within a week."""
    return jobs.SEVERE_FOLLOWUP.backfill(Snapshot(spark, folder), Warehouse(spark))


def stream_action_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the status change history of follow-up actions from out-of-order updates."""
    return jobs.STATUS_CHANGES.backfill(Snapshot(spark, folder), Warehouse(spark))

"""End-to-end batch jobs that run against an export folder.

Tables are written to the warehouse at `target`, or to a new one in the shared checkpoint folder. A job that updates a
stored table first builds that table from the export. Every job validates all its inputs before it writes anything.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.cleaning.snapshot import Snapshot
from wardlens.operators.constraints import require_no_violations
from wardlens.plans import (
    build,
    feeds,
    history,
    integrity,
    load,
    publish,
    refresh,
    repairs,
    upkeep,
)
from wardlens.reports import followup, volume
from wardlens.rules import SNAPSHOT_DATE
from wardlens.session import run_concurrently
from wardlens.sources.export import ParquetExport
from wardlens.sources.scratch import materialize, new_scratch_path
from wardlens.sources.tables import (
    ACTION_FEED,
    ACTIONS,
    DUPLICATE_COLUMNS,
    INCIDENT_FEED,
    INCIDENT_LINES,
    INCIDENTS,
    LOCATIONS,
    PATIENTS,
    PERSONS,
    PREPARED_PATIENTS,
    RAW_ACTIONS,
    RAW_INCIDENTS,
    RAW_TABLES,
    STAFF,
)
from wardlens.sources.warehouse import Warehouse

_INCIDENT_SOURCE_TABLES = (RAW_INCIDENTS, PATIENTS, LOCATIONS)


def load_raw_tables(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load the six raw tables, and return a profile of every stored column."""
    warehouse = Warehouse(spark, target)
    load.write_raw_tables(ParquetExport(spark, folder), warehouse)
    return load.profile_columns(warehouse)


def load_incident_text_rows(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load incidents from lines of quoted text, and return each line's verdict."""
    return load.ingest_incident_lines(
        ParquetExport(spark, folder).read(INCIDENT_LINES), Warehouse(spark, target)
    )


def prepare_patients(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the patients with repaired medical record numbers, and report those with no matching person."""
    export = ParquetExport(spark, folder)
    warehouse = Warehouse(spark, target)
    export.verify(PATIENTS, PERSONS)
    patients = build.write_patients(warehouse, export.read(PATIENTS))
    integrity.write_orphan_references(warehouse, PREPARED_PATIENTS, export)
    return patients


def build_clean_incidents(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the clean incident table, and report its orphan references."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse(spark, target)
    snapshot.verify(*_INCIDENT_SOURCE_TABLES, STAFF)
    incidents = build.write_incidents(warehouse, snapshot, snapshot.patients())
    integrity.write_orphan_references(warehouse, INCIDENTS, snapshot)
    return incidents


def build_clean_actions(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Write the clean action table, and report its orphan references."""
    export = ParquetExport(spark, folder)
    warehouse = Warehouse(spark, target)
    export.verify(RAW_ACTIONS, RAW_INCIDENTS, STAFF)
    actions = build.write_actions(warehouse, export, as_of)
    integrity.write_orphan_references(
        warehouse, ACTIONS, export, incident_id=export.read(RAW_INCIDENTS)
    )
    return actions


def mark_duplicate_incidents(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Flag suspected duplicates in the stored incidents, linking each to its next matching incident."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse(spark, target)
    snapshot.verify(*_INCIDENT_SOURCE_TABLES)
    build.write_incidents(warehouse, snapshot, snapshot.patients())
    return build.write_duplicate_flags(warehouse).select(
        "incident_id", *DUPLICATE_COLUMNS
    )


def publish_analytics_reports(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Write the nineteen reports, and return the storage path and row count of each."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse(spark, target)
    snapshot.verify(*_INCIDENT_SOURCE_TABLES, RAW_ACTIONS, STAFF)
    run_concurrently(
        spark,
        lambda: build.write_patients(warehouse, snapshot.read(PATIENTS)),
        lambda: build.write_incidents(warehouse, snapshot, snapshot.patients()),
        lambda: build.write_actions(warehouse, snapshot, as_of),
    )
    build.write_duplicate_flags(warehouse)
    return publish.list_published_reports(
        warehouse, publish.store_reports(warehouse, snapshot)
    )


def run_quality_audit(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Write the ten audits, and return their scorecard."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse(spark, target)
    snapshot.verify(*_INCIDENT_SOURCE_TABLES, RAW_ACTIONS)
    run_concurrently(
        spark,
        lambda: build.write_incidents(warehouse, snapshot, snapshot.patients()),
        lambda: build.write_actions(warehouse, snapshot, as_of),
    )
    return publish.store_audit(warehouse, snapshot)


def full_refresh(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Run every stage in order, and return the final clean incident table."""
    return _refresh_warehouse(spark, folder, target, as_of).read(INCIDENTS)


def resume_refresh_after_stop(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Stop a refresh after the incidents stage, resume it, and report which run completed each stage."""
    target = target or new_scratch_path(spark, "warehouse")
    refresh.refresh(spark, folder, target, as_of, stop_after="incidents")
    return refresh.summarize_stages(refresh.resume(spark, folder, target))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate primary keys in the raw tables, and those that appending the feeds would introduce."""
    return integrity.find_key_violations(ParquetExport(spark, folder))


def check_foreign_key(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Find orphan references in the clean tables. With `strict`, any violation raises an error."""
    snapshot = Snapshot(spark, folder)
    incidents = materialize(
        snapshot.linked_incidents().select("incident_id", *INCIDENTS.parents)
    )
    violations = integrity.find_reference_violations(
        snapshot, snapshot.patients(), incidents, snapshot.actions()
    )
    if strict:
        require_no_violations(violations, "dangling ids")
    return violations


def check_domain(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Count domain violations in the clean and raw tables. With `strict`, any violation raises an error."""
    snapshot = Snapshot(spark, folder)
    counts = integrity.find_domain_violations(
        snapshot, snapshot.incidents(), snapshot.actions()
    )
    if strict:
        require_no_violations(
            counts.filter(col("violation_count") > 0),
            "values outside the allowed lists",
        )
    return counts


def load_with_enforced_references(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Write the clean tables with foreign keys enforced, and report which rows were quarantined and why."""
    snapshot = Snapshot(spark, folder, as_of)
    warehouse = Warehouse(spark, target)
    snapshot.verify(*RAW_TABLES)
    incidents = snapshot.linked_incidents()
    actions = snapshot.linked_actions()
    return integrity.enforce_references(
        warehouse, snapshot, snapshot.patients(), incidents, actions
    )


def merge_incident_feed(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge the incident feed into the stored clean incidents in monthly batches."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse(spark, target)
    snapshot.verify(*_INCIDENT_SOURCE_TABLES, INCIDENT_FEED)
    patients = snapshot.patients()
    locations = snapshot.read(LOCATIONS)
    _, batches = run_concurrently(
        spark,
        lambda: build.write_incidents(warehouse, snapshot, patients),
        lambda: feeds.split_by_arrival_month(snapshot.read(INCIDENT_FEED)),
    )
    for batch in batches:
        feeds.merge_incidents(
            warehouse,
            feeds.INCIDENT_CHANGES.accept(warehouse, batch),
            patients,
            locations,
        )
    return warehouse.read(feeds.TRACKED_INCIDENTS).drop(*DUPLICATE_COLUMNS)


def merge_action_feed(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = date(2026, 4, 1),
) -> DataFrame:
    """Merge the action feed into the stored clean actions, and advance them to `as_of`, the feed's end date."""
    export = ParquetExport(spark, folder)
    warehouse = Warehouse(spark, target)
    export.verify(RAW_ACTIONS, RAW_INCIDENTS, ACTION_FEED, INCIDENT_FEED)
    build.write_actions(warehouse, export, SNAPSHOT_DATE)
    latest_changes = feeds.ACTION_CHANGES.accept(warehouse, export.read(ACTION_FEED))
    feeds.merge_actions(
        warehouse,
        latest_changes,
        export.read(RAW_INCIDENTS),
        export.read(INCIDENT_FEED),
        as_of,
    )
    return warehouse.read(feeds.TRACKED_ACTIONS)


def refresh_duplicate_marks(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Update the stored duplicate flags from the incident feed, and return those that changed."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse(spark, target)
    snapshot.verify(*_INCIDENT_SOURCE_TABLES, INCIDENT_FEED)
    build.write_incidents(warehouse, snapshot, snapshot.patients())
    build.write_duplicate_flags(warehouse)
    latest_changes = feeds.INCIDENT_CHANGES.accept(
        warehouse, snapshot.read(INCIDENT_FEED)
    )
    return upkeep.merge_and_reflag_duplicates(
        warehouse, latest_changes, snapshot.patients(), snapshot.read(LOCATIONS)
    )


def refresh_overdue_status(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = date(2026, 2, 1),
) -> DataFrame:
    """Recompute the deadline status of the stored clean actions at `as_of`, and return the newly overdue ones."""
    warehouse = Warehouse(spark, target)
    build.write_actions(warehouse, ParquetExport(spark, folder), SNAPSHOT_DATE)
    return upkeep.update_deadline_classes(warehouse, as_of)


def restate_daily_counts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Restate the published daily counts from the incident feed, and return the days that changed."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse(spark, target)
    snapshot.verify(RAW_INCIDENTS, INCIDENT_FEED)
    warehouse.replace(
        upkeep.DAILY_COUNTS,
        volume.daily_counts(volume.daily_totals(snapshot.incidents())),
    )
    return upkeep.restate_counts_from_feed(
        warehouse, snapshot.read(RAW_INCIDENTS), snapshot.read(INCIDENT_FEED)
    )


def incremental_refresh(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = date(2026, 4, 1),
) -> DataFrame:
    """Apply both feeds to a refreshed warehouse, republish, and return the incidents with their action counts."""
    export = ParquetExport(spark, folder)
    export.verify(INCIDENT_FEED, ACTION_FEED)
    warehouse = _refresh_warehouse(spark, folder, target)
    upkeep.apply_feeds(
        warehouse, export.read(INCIDENT_FEED), export.read(ACTION_FEED), as_of
    )
    incidents_with_counts = followup.with_action_totals(
        warehouse.read(INCIDENTS), warehouse.read(ACTIONS)
    )
    return incidents_with_counts.select(
        *INCIDENTS.columns,
        "action_count",
        col("overdue_count").alias("overdue_action_count")
    )


def run_stored_report(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    name: str = "report_severity_by_department",
) -> DataFrame:
    """Merge the incident feed into a refreshed warehouse, and run one report over its tables without publishing."""
    incident_feed = ParquetExport(spark, folder).read(INCIDENT_FEED)
    warehouse = _refresh_warehouse(spark, folder, target)
    for batch in feeds.split_by_arrival_month(incident_feed):
        latest_changes = feeds.INCIDENT_CHANGES.accept(warehouse, batch)
        feeds.INCIDENT_CHANGES.merge_raw(warehouse, latest_changes)
        feeds.merge_incidents(
            warehouse,
            latest_changes,
            warehouse.read(PREPARED_PATIENTS),
            warehouse.read(LOCATIONS),
        )
    return publish.compute_report(warehouse, name)


def apply_proposed_repairs(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Fill nulls in a refreshed warehouse's incidents from unambiguous proposals, and return the repair log."""
    return repairs.repair_incidents(_refresh_warehouse(spark, folder, target))


def build_incident_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write every incident version with its validity interval (SCD Type 2), so past figures can be reproduced."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse(spark, target)
    snapshot.verify(*_INCIDENT_SOURCE_TABLES, INCIDENT_FEED)
    history.initialize_history(warehouse, snapshot.linked_incidents())
    history.add_versions(
        warehouse,
        snapshot.read(INCIDENT_FEED),
        snapshot.patients(),
        snapshot.read(LOCATIONS),
    )
    return warehouse.read(history.INCIDENT_HISTORY)


def _refresh_warehouse(
    spark: SparkSession, folder: str, target: str | None, as_of: date = SNAPSHOT_DATE
) -> Warehouse:
    return refresh.refresh(
        spark, folder, target or new_scratch_path(spark, "warehouse"), as_of
    )

"""Standalone entry points that run each report and audit directly against an export folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlens.cleaning.incidents import get_unmatched_location_incidents
from wardlens.cleaning.snapshot import Snapshot
from wardlens.duplicates.marks import (
    MATCH_COLUMNS,
    compute_duplicate_pointers,
    with_duplicate_marks,
)
from wardlens.reports import (
    audits,
    delays,
    departments,
    followup,
    patients,
    places,
    scorecard,
    volume,
)
from wardlens.rules import SNAPSHOT_DATE
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import INCIDENTS, LOCATIONS, RAW_INCIDENTS, STAFF


def report_excluded_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Count the incidents excluded from the trend reports because their event timestamp is null."""
    return volume.excluded_incidents(_load_daily_totals(spark, folder))


def report_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count incidents per event date."""
    return volume.daily_counts(_load_daily_totals(spark, folder))


def report_weekly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count incidents per calendar year and ISO week, sorted by count descending."""
    return volume.weekly_counts(_load_daily_totals(spark, folder))


def report_daily_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days above the 95th percentile of daily counts."""
    return volume.daily_spikes(_load_daily_totals(spark, folder))


def report_weekly_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weeks of the year above the 95th percentile of weekly counts."""
    return volume.weekly_spikes(_load_daily_totals(spark, folder))


def report_category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incident count and percentage per category, sorted by count descending."""
    return volume.category_share(Snapshot(spark, folder).incidents())


def report_department_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of incidents whose reporter has a department."""
    return departments.linkage(_load_department_totals(spark, folder))


def report_severity_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Return the severity distribution of each department's incidents."""
    return departments.severity_spread(_load_department_totals(spark, folder))


def report_severe_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Rank departments by their share of high or critical incidents."""
    return departments.severe_ratio(_load_department_totals(spark, folder))


def report_under_reporting(spark: SparkSession, folder: str) -> DataFrame:
    """Return incidents per staff member, to identify departments that may be under-reporting."""
    return departments.under_reporting(_load_department_totals(spark, folder))


def department_daily_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days on which a department's incident count spiked relative to its own baseline."""
    snapshot = Snapshot(spark, folder)
    return departments.daily_spikes(snapshot.incidents(), snapshot.read(STAFF))


def department_month_scorecard(
    spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return volume, severity, duplicate, follow-up and delay metrics per department and month."""
    snapshot = Snapshot(spark, folder, as_of)
    incidents = materialize(
        snapshot.linked_incidents().select(
            *MATCH_COLUMNS, "staff_id", "severity", "delay_days"
        )
    )
    return scorecard.monthly_scorecard(
        with_duplicate_marks(incidents), snapshot.actions(), snapshot.read(STAFF)
    )


def report_followup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of incidents with at least one action."""
    return followup.coverage(_load_coverage_totals(spark, folder))


def report_severe_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of high or critical incidents with at least one action."""
    return followup.severe_coverage(_load_coverage_totals(spark, folder))


def report_completion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return action counts by status and the completion rate among actions with a known status."""
    return followup.completion_rate(Snapshot(spark, folder).actions())


def report_overdue_share(
    spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the distribution of all actions by deadline class."""
    return followup.deadline_share(Snapshot(spark, folder, as_of).actions())


def report_overdue_share_known(
    spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the distribution of actions by deadline class, excluding indeterminate ones."""
    return followup.known_deadline_share(Snapshot(spark, folder, as_of).actions())


def incident_followup_summary(
    spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Summarize each incident's follow-up status, to identify neglected severe incidents."""
    snapshot = Snapshot(spark, folder, as_of)
    return followup.incident_summary(snapshot.incidents(), snapshot.actions())


def recurrence_after_followup(
    spark: SparkSession, folder: str, window_days: int = 90
) -> DataFrame:
    """Report whether similar incidents recurred at a location after follow-up ended, to find ineffective actions."""
    snapshot = Snapshot(spark, folder)
    return followup.recurrence(
        snapshot.incidents_with_locations(), snapshot.actions(), window_days
    )


def assignee_workload(
    spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Summarize pending and overdue actions per staff member, to guide reminders and reassignment."""
    snapshot = Snapshot(spark, folder, as_of)
    return followup.assignee_workload(snapshot.actions(), snapshot.read(STAFF), as_of)


def daily_overdue_backlog(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2023, 1, 1),
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Count overdue actions per department and day."""
    snapshot = Snapshot(spark, folder, as_of)
    return followup.overdue_backlog(
        snapshot.actions(), snapshot.read(STAFF), first_day, as_of
    )


def report_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean, median, minimum and maximum reporting delay."""
    return delays.summary(Snapshot(spark, folder).incidents())


def report_delay_tails(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shares of incidents with a reporting delay of more than 15, 60 and 180 days."""
    return delays.tails(Snapshot(spark, folder).incidents())


def delay_adjusted_daily_counts(
    spark: SparkSession,
    folder: str,
    as_of: date = SNAPSHOT_DATE,
    first_day: date = date(2023, 1, 1),
) -> DataFrame:
    """Adjust recent daily counts for late-arriving reports, so that reporting lag isn't mistaken for improvement."""
    return delays.expected_final_counts(
        Snapshot(spark, folder).incidents(), first_day, as_of
    )


def approx_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median, 95th and 99th percentile of the reporting delay per department."""
    snapshot = Snapshot(spark, folder)
    return delays.percentiles_by_department(snapshot.incidents(), snapshot.read(STAFF))


def report_patients_by_mrn(spark: SparkSession, folder: str) -> DataFrame:
    """Return all patients, sorted by repaired medical record number (MRN)."""
    return patients.register_by_record_number(Snapshot(spark, folder).patients())


def report_suspected_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """List suspected duplicates alongside the incidents they reference, sorted by patient."""
    incidents = materialize(
        INCIDENTS.conform(Snapshot(spark, folder).linked_incidents())
    )
    return patients.suspected_duplicates(
        incidents, materialize(compute_duplicate_pointers(incidents))
    )


def patient_repeat_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's incident history, to identify patients with repeat incidents."""
    return patients.incident_histories(
        Snapshot(spark, folder).incidents_with_patients()
    )


def approx_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct patient count for each category, per month, per year and overall."""
    return patients.distinct_patients(Snapshot(spark, folder).incidents_with_patients())


def location_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten locations by severe incident count for each category."""
    snapshot = Snapshot(spark, folder)
    return places.hotspots(
        snapshot.incidents_with_locations(), snapshot.read(LOCATIONS)
    )


def approx_frequent_unlinked_places(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent unmatched free-text locations, as candidates for the location master data."""
    snapshot = Snapshot(spark, folder)
    return places.frequent_unlinked_places(
        get_unmatched_location_incidents(
            snapshot.read(RAW_INCIDENTS), snapshot.read(LOCATIONS)
        )
    )


def audit_missing_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of incidents with no patient after record linkage."""
    return audits.missing_patient(
        audits.incident_tallies(Snapshot(spark, folder).incidents_with_patients())
    )


def audit_unknown_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of incidents with no location after record linkage."""
    return audits.unknown_location(
        audits.incident_tallies(Snapshot(spark, folder).incidents_with_locations())
    )


def audit_category_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Categories that were missing, standard or non-standard as entered."""
    return audits.entry_quality(_load_unlinked_audit_counts(spark, folder), "category")


def audit_severity_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Severities that were missing, standard or non-standard as entered."""
    return audits.entry_quality(_load_unlinked_audit_counts(spark, folder), "severity")


def audit_category_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of incidents whose description suggests a different category from the reported one."""
    return audits.category_mismatch(_load_unlinked_audit_counts(spark, folder))


def audit_severity_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of incidents rated severe although the description says "no harm"."""
    return audits.severity_mismatch(_load_unlinked_audit_counts(spark, folder))


def audit_chronology(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of incidents whose reported timestamp precedes their event timestamp."""
    return audits.chronology(_load_unlinked_audit_counts(spark, folder))


def audit_orphan_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of actions with no matching incident."""
    return audits.orphan_actions(
        audits.action_tallies(Snapshot(spark, folder).linked_actions())
    )


def audit_incomplete_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of actions whose tracking data is too incomplete to determine their status."""
    return audits.incomplete_actions(
        audits.action_tallies(
            Snapshot(spark, folder).actions(), ("incomplete_actions",)
        )
    )


def audit_status_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of actions by normalized status."""
    return audits.status_share(Snapshot(spark, folder).actions())


def incident_review_list(spark: SparkSession, folder: str) -> DataFrame:
    """List the incidents flagged by any of the three consistency audits, for their departments to correct."""
    snapshot = Snapshot(spark, folder)
    return audits.review_list(snapshot.incidents(), snapshot.read(STAFF))


def category_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize mismatches between reported and description-inferred categories, to guide reporter training."""
    return audits.category_confusion(Snapshot(spark, folder).incidents())


def quality_trend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize data-entry issues per department and month, to track data quality over time."""
    snapshot = Snapshot(spark, folder)
    return audits.monthly_trend(snapshot.linked_incidents(), snapshot.read(STAFF))


def _load_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return volume.daily_totals(Snapshot(spark, folder).incidents())


def _load_department_totals(spark: SparkSession, folder: str) -> DataFrame:
    snapshot = Snapshot(spark, folder)
    return departments.department_totals(snapshot.incidents(), snapshot.read(STAFF))


def _load_coverage_totals(spark: SparkSession, folder: str) -> DataFrame:
    snapshot = Snapshot(spark, folder)
    return followup.coverage_totals(snapshot.incidents(), snapshot.actions())


def _load_unlinked_audit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute counts for the audits that don't depend on record linkage and therefore need no join."""
    return audits.incident_tallies(Snapshot(spark, folder).incidents())

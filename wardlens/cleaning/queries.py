"""Queries that return the result of each individual cleaning rule for an export folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlens.cleaning import conflicts, proposals
from wardlens.cleaning.patients import get_repair_outcomes
from wardlens.cleaning.registers import standardize_registers
from wardlens.cleaning.snapshot import Snapshot
from wardlens.rules import SNAPSHOT_DATE
from wardlens.sources.export import ParquetExport
from wardlens.sources.tables import (
    LOCATIONS,
    PATIENTS,
    PERSONS,
    RAW_ACTIONS,
    RAW_INCIDENTS,
    STAFF,
)


def clean_mrn_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's record number before and after repair, with the repair outcome."""
    return get_repair_outcomes(Snapshot(spark, folder).patients())


def clean_incident_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incident's parsed event and report timestamps with their quality flags."""
    incidents = Snapshot(spark, folder).incidents()
    return incidents.select(
        "incident_id", "event_ts", "event_ts_flag", "reported_ts", "reported_ts_flag"
    )


def clean_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incident's standardized category and the quality flag for its raw value."""
    return (
        Snapshot(spark, folder)
        .incidents()
        .select("incident_id", "category", "category_flag")
    )


def clean_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incident's standardized severity and the quality flag for its raw value."""
    return (
        Snapshot(spark, folder)
        .incidents()
        .select("incident_id", "severity", "severity_flag")
    )


def clean_keyword_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category inferred from keywords in each incident's description."""
    return (
        Snapshot(spark, folder)
        .incidents()
        .select("incident_id", "category_reclassified")
    )


def derive_delay_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incident's reporting delay in calendar days."""
    return Snapshot(spark, folder).incidents().select("incident_id", "delay_days")


def clean_action_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each action's parsed due and completion dates with their quality flags."""
    actions = Snapshot(spark, folder).actions()
    return actions.select(
        "action_id",
        "due_date",
        "due_date_flag",
        "completed_date",
        "completed_date_flag",
    )


def derive_action_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each action's status, reconciled with its completion date."""
    return (
        Snapshot(spark, folder)
        .actions()
        .select("action_id", "completed_date", "status")
    )


def derive_overdue_status(
    spark: SparkSession, folder: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return each action's overdue status on the `as_of` date."""
    return (
        Snapshot(spark, folder, as_of)
        .actions()
        .select("action_id", "due_date", "overdue_status")
    )


def link_orphan_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Return each action's orphan flag, which is true if it has no matching incident."""
    return (
        Snapshot(spark, folder)
        .linked_actions()
        .select("action_id", "incident_id", "orphan_flag")
    )


def link_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incident's patient id and whether it was supplied or matched by record number."""
    return (
        Snapshot(spark, folder)
        .incidents_with_patients()
        .select("incident_id", "patient_id", "link_source")
    )


def link_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incident's location id and whether it was supplied or matched by location code."""
    return (
        Snapshot(spark, folder)
        .incidents_with_locations()
        .select("incident_id", "location_id", "link_source")
    )


def link_staff_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest staff matches by badge code for incidents and actions that have no staff id."""
    export = ParquetExport(spark, folder)
    return proposals.match_staff_by_badge(
        export.read(RAW_INCIDENTS), export.read(RAW_ACTIONS), export.read(STAFF)
    )


def link_location_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest locations for unmatched incidents by fuzzy matching the raw location to location codes."""
    export = ParquetExport(spark, folder)
    return proposals.fuzzy_match_locations(
        export.read(RAW_INCIDENTS), export.read(LOCATIONS)
    )


def resolve_vague_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest dates and hours for vague event times, such as "yesterday" or "around" a given hour."""
    return proposals.infer_vague_event_times(
        ParquetExport(spark, folder).read(RAW_INCIDENTS)
    )


def unmapped_value_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return unmapped category and severity spellings as candidates for new mapping rules."""
    return proposals.find_unmapped_spellings(
        ParquetExport(spark, folder).read(RAW_INCIDENTS)
    )


def unread_time_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Count unparseable timestamps and dates by format, to show which formats are worth supporting."""
    export = ParquetExport(spark, folder)
    return proposals.count_unparsed_formats(
        export.read(RAW_INCIDENTS), export.read(RAW_ACTIONS)
    )


def link_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return incidents whose patient or location id conflicts with their raw record number or location."""
    snapshot = Snapshot(spark, folder)
    return conflicts.link_conflicts(
        snapshot.read(RAW_INCIDENTS), snapshot.patients(), snapshot.read(LOCATIONS)
    )


def action_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return actions whose status and dates conflict with each other or with the incident's event date."""
    snapshot = Snapshot(spark, folder)
    return conflicts.action_conflicts(snapshot.read(RAW_ACTIONS), snapshot.incidents())


def standardize_register_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize phone numbers, addresses, insurers, insurance models, ward classes and location types."""
    export = ParquetExport(spark, folder)
    return standardize_registers(
        export.read(PERSONS), export.read(PATIENTS), export.read(LOCATIONS)
    )

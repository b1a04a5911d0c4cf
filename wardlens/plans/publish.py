"""Compute a report or audit by name, or publish them all from the same state of the stored clean tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from wardlens.operators.joins import union_all
from wardlens.reports import audits, delays, departments, followup, patients, volume
from wardlens.session import map_concurrently
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import (
    ACTIONS,
    INCIDENTS,
    PREPARED_PATIENTS,
    RAW_INCIDENTS,
    STAFF,
    Table,
    TableReader,
)
from wardlens.sources.warehouse import Warehouse

ReportSpec = tuple[Callable[[DataFrame], DataFrame], str]

# Maps each output table name to its transform and the name of its input (a clean table or a shared aggregate).
REPORTS: Mapping[str, ReportSpec] = {
    "report_suspected_duplicates": (
        lambda incidents: patients.suspected_duplicates(incidents, incidents),
        "incidents",
    ),
    "report_patients_by_mrn": (patients.register_by_record_number, "patients"),
    "report_excluded_incidents": (volume.excluded_incidents, "days"),
    "report_daily_counts": (volume.daily_counts, "days"),
    "report_weekly_counts": (volume.weekly_counts, "days"),
    "report_daily_spikes": (volume.daily_spikes, "days"),
    "report_weekly_spikes": (volume.weekly_spikes, "days"),
    "report_category_share": (volume.category_share, "incidents"),
    "report_department_linkage": (departments.linkage, "departments"),
    "report_severity_by_department": (departments.severity_spread, "departments"),
    "report_severe_ratio": (departments.severe_ratio, "departments"),
    "report_under_reporting": (departments.under_reporting, "departments"),
    "report_followup_coverage": (followup.coverage, "coverage"),
    "report_severe_followup": (followup.severe_coverage, "coverage"),
    "report_completion_rate": (followup.completion_rate, "actions"),
    "report_overdue_share": (followup.deadline_share, "actions"),
    "report_overdue_share_known": (followup.known_deadline_share, "actions"),
    "report_delay_summary": (delays.summary, "incidents"),
    "report_delay_tails": (delays.tails, "incidents"),
}
AUDITS: Mapping[str, ReportSpec] = {
    "audit_missing_patient": (audits.missing_patient, "incident_tallies"),
    "audit_unknown_location": (audits.unknown_location, "incident_tallies"),
    "audit_category_quality": (
        partial(audits.entry_quality, field="category"),
        "incident_tallies",
    ),
    "audit_severity_quality": (
        partial(audits.entry_quality, field="severity"),
        "incident_tallies",
    ),
    "audit_category_mismatch": (audits.category_mismatch, "incident_tallies"),
    "audit_severity_mismatch": (audits.severity_mismatch, "incident_tallies"),
    "audit_chronology": (audits.chronology, "incident_tallies"),
    "audit_orphan_actions": (audits.orphan_actions, "action_tallies"),
    "audit_incomplete_actions": (audits.incomplete_actions, "action_tallies"),
    "audit_status_share": (audits.status_share, "actions"),
}
REPORTS_AND_AUDITS = {**REPORTS, **AUDITS}

_CLEAN_TABLES = {
    "incidents": INCIDENTS,
    "actions": ACTIONS,
    "patients": PREPARED_PATIENTS,
}
_SHARED_AGGREGATES: Mapping[str, Callable[[Warehouse, TableReader], DataFrame]] = {
    "days": lambda clean, raw: volume.daily_totals(clean.read(INCIDENTS)),
    "departments": lambda clean, raw: departments.department_totals(
        clean.read(INCIDENTS), raw.read(STAFF)
    ),
    "coverage": lambda clean, raw: followup.coverage_totals(
        clean.read(INCIDENTS), clean.read(ACTIONS)
    ),
    "action_tallies": lambda clean, raw: audits.action_tallies(clean.read(ACTIONS)),
    "incident_tallies": lambda clean, raw: audits.incident_tallies(
        audits.with_no_harm_flag(clean.read(INCIDENTS), raw.read(RAW_INCIDENTS))
    ),
}


def compute_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Compute one of `REPORTS_AND_AUDITS` from the current warehouse tables, without cleaning or writing any data."""
    if name not in REPORTS_AND_AUDITS:
        raise ValueError(
            f"unknown report {name!r}; the reports are {', '.join(sorted(REPORTS_AND_AUDITS))}"
        )
    transform, input_name = REPORTS_AND_AUDITS[name]
    return transform(
        _SHARED_AGGREGATES[input_name](warehouse, warehouse)
        if input_name in _SHARED_AGGREGATES
        else warehouse.read(_CLEAN_TABLES[input_name])
    )


def store_reports(warehouse: Warehouse, raw: TableReader) -> list[Table]:
    """Write each of the nineteen reports to its own table."""
    inputs = _build_report_inputs(warehouse, raw, REPORTS)
    return _write_results(
        warehouse,
        {
            name: transform(inputs[input_name])
            for name, (transform, input_name) in REPORTS.items()
        },
    )


def store_audit(warehouse: Warehouse, raw: TableReader) -> DataFrame:
    """Write the ten audits and their summary scorecard, and return the stored scorecard."""
    inputs = _build_report_inputs(warehouse, raw, AUDITS)
    results = {
        name: transform(inputs[input_name])
        for name, (transform, input_name) in AUDITS.items()
    }
    results["quality_scorecard"] = audits.quality_scorecard(
        inputs["incident_tallies"], inputs["action_tallies"]
    )
    return warehouse.read(_write_results(warehouse, results)[-1])


def write_reports_and_audits(warehouse: Warehouse) -> None:
    """Write all reports and audits. The warehouse must also contain the raw tables."""
    map_concurrently(
        warehouse.spark,
        lambda write_fn: write_fn(warehouse, raw=warehouse),
        (store_reports, store_audit),
    )


def list_published_reports(warehouse: Warehouse, reports: list[Table]) -> DataFrame:
    """Return the name, row count and storage path of each published report."""
    return union_all(
        [
            warehouse.read(report).select(
                lit(report.name).alias("report_name"),
                count("*").alias("row_count"),
                lit(warehouse.location(report.name)).alias("stored_at"),
            )
            for report in reports
        ]
    )


def _build_report_inputs(
    warehouse: Warehouse, raw: TableReader, specs: Mapping[str, ReportSpec]
) -> dict[str, DataFrame]:
    """Return the input DataFrames for `specs` by name. Shared aggregates are materialized to avoid recomputation."""

    def build_input(input_name: str) -> DataFrame:
        return (
            materialize(_SHARED_AGGREGATES[input_name](warehouse, raw))
            if input_name in _SHARED_AGGREGATES
            else warehouse.read(_CLEAN_TABLES[input_name])
        )

    input_names = sorted({input_name for _, input_name in specs.values()})
    return dict(
        zip(input_names, map_concurrently(warehouse.spark, build_input, input_names))
    )


def _write_results(
    warehouse: Warehouse, results: Mapping[str, DataFrame]
) -> list[Table]:
    tables = [Table.like(name, df) for name, df in results.items()]
    map_concurrently(
        warehouse.spark,
        lambda table: warehouse.replace(table, results[table.name]),
        tables,
    )
    return tables

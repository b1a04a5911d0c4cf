"""Tests for jobs that run on warehouse tables: named reports, integrity checks, repairs and incident history."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import assert_matches_sql, bag
from tests.exports import write_export
from wardlens import catalog
from wardlens.cleaning.snapshot import Snapshot
from wardlens.operators.constraints import ConstraintViolation
from wardlens.plans import (
    history,
    integrity,
    publish,
    queries,
    refresh,
    repairs,
    upkeep,
)
from wardlens.rules import SNAPSHOT_DATE
from wardlens.session import map_concurrently
from wardlens.sources.export import SchemaMismatch
from wardlens.sources.tables import INCIDENT_FEED, INCIDENTS, LOCATIONS


def list_files(folder):
    return sorted(Path(folder).rglob("*"))


def test_repair_is_idempotent_and_computed_reports_match_published(
    spark, tiny_export, warehouse
):
    log = bag(queries.apply_proposed_repairs(spark, tiny_export, warehouse.root))
    repaired = bag(warehouse.read(INCIDENTS))
    assert (
        log
        and bag(repairs.repair_incidents(warehouse)) == log
        and bag(warehouse.read(INCIDENTS)) == repaired
    )

    def matches_published(name):
        return bag(publish.compute_report(warehouse, name)) == bag(
            warehouse.read(warehouse.describe(name))
        )

    files_before = list_files(warehouse.root)
    assert len(publish.REPORTS_AND_AUDITS) == 29 and all(
        map_concurrently(spark, matches_published, publish.REPORTS_AND_AUDITS)
    )
    assert list_files(warehouse.root) == files_before


def test_compute_report_rejects_unknown_name_and_missing_tables(warehouse):
    with pytest.raises(ValueError, match="unknown report"):
        publish.compute_report(warehouse, "report_weather")
    with pytest.raises(LookupError, match="v2_action"):
        publish.compute_report(warehouse, "audit_status_share")


def test_constraint_violations_are_detected_and_block_publishing(spark, tmp_path):
    folder = write_export(
        tmp_path / "export", f_incident=[{"incident_id": 1}, {"incident_id": 2}]
    )
    warehouse = refresh.refresh(
        spark, folder, str(tmp_path / "warehouse"), SNAPSHOT_DATE, stop_after="actions"
    )
    assert integrity.check_warehouse(warehouse, strict=True).count() == 26

    invalid_values = {"severity": lit("High"), "staff_id": lit(7)}
    warehouse.append(
        INCIDENTS,
        warehouse.read(INCIDENTS).filter("incident_id = 1").withColumns(invalid_values),
    )
    assert sorted(
        integrity.check_warehouse(warehouse).filter("violation_count > 0").collect()
    ) == [
        ("v2_incident", "incident_id", "primary_key", 3, 2),
        ("v2_incident", "severity", "domain", 3, 1),
        ("v2_incident", "staff_id", "foreign_key", 3, 1),
    ]
    for job in (
        lambda: integrity.check_warehouse(warehouse, strict=True),
        lambda: upkeep.republish(warehouse),
    ):
        with pytest.raises(ConstraintViolation):
            job()
    assert not publish.REPORTS_AND_AUDITS.keys() & warehouse.table_names()


@pytest.mark.parametrize(
    "job, table, column",
    [
        ("build_clean_incidents", "f_incident", "description"),
        ("build_clean_incidents", "core_staff", "staff_id"),
        ("build_clean_actions", "f_action_item", "status"),
        ("merge_incident_feed", "incident_feed", "changed_at"),
        ("stream_merge_incident_feed", "incident_feed", "withdrawn"),
        ("full_refresh", "core_person", "person_id"),
        ("incremental_refresh", "action_feed", "status"),
    ],
)
def test_job_fails_on_missing_column_before_writing(
    spark, tmp_path, job, table, column
):
    folder = write_export(tmp_path / "export")
    pq.write_table(
        pq.read_table(f"{folder}/{table}.parquet").drop_columns(column),
        f"{folder}/{table}.parquet",
    )
    with pytest.raises(SchemaMismatch) as exc_info:
        catalog.queries()[job](spark, folder, str(tmp_path / "warehouse"))
    assert list(exc_info.value.faults) == [f"{table}.{column}"] and not list_files(
        tmp_path / "warehouse"
    )


def test_history_is_independent_of_batching_and_supports_as_of_reads(
    spark, awkward_export, warehouse
):
    snapshot = Snapshot(spark, awkward_export)
    messages = snapshot.read(INCIDENT_FEED)
    parity = col("message_id") % 2
    history.initialize_history(warehouse, snapshot.linked_incidents())
    for batch_filter in (parity != 0, parity == 0, parity != 0):
        history.add_versions(
            warehouse,
            messages.filter(batch_filter),
            snapshot.patients(),
            snapshot.read(LOCATIONS),
        )

    results_by_sql = {
        catalog.statement(queries.build_incident_history): warehouse.read(
            history.INCIDENT_HISTORY
        ),
        "SELECT DISTINCT * FROM incident_feed WHERE incident_id IS NULL": warehouse.read(
            history.HISTORY_QUARANTINE
        ),
        catalog.with_clean_views("FROM incidents"): history.read_incidents_as_of(
            warehouse, datetime(2000, 1, 1)
        ),
        catalog.with_clean_views(
            "SELECT * EXCLUDE (message_id) FROM merged_incidents"
        ): history.read_incidents_as_of(warehouse, datetime(2100, 1, 1)),
    }
    for sql, df in results_by_sql.items():
        assert_matches_sql(df, awkward_export, sql)

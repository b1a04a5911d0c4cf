"""Tests for the batch jobs: stored output, idempotency, crash recovery and handling of invalid input."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import bag, fetch_rows
from tests.exports import write_export
from wardlens import catalog
from wardlens.operators.constraints import ConstraintViolation
from wardlens.plans import build, integrity, load, queries, refresh
from wardlens.rules import SNAPSHOT_DATE
from wardlens.session import map_concurrently
from wardlens.sources.export import ParquetExport, SchemaMismatch
from wardlens.sources.tables import (
    ACTIONS,
    INCIDENTS,
    PATIENTS,
    PREPARED_PATIENTS,
    RAW_TABLES,
)
from wardlens.sources.warehouse import Warehouse

PUBLISHED_TABLES = [
    name for name in catalog.queries() if name.startswith(("report_", "audit_"))
]


def read_all_tables(warehouse):
    names = [
        name for name in warehouse.table_names() if name != refresh.REFRESH_LOG.name
    ]
    return dict(
        zip(
            names,
            map_concurrently(
                warehouse.spark, lambda name: bag(read(warehouse, name)), names
            ),
        )
    )


def read(warehouse, name):
    return warehouse.read(warehouse.describe(name))


@pytest.fixture(scope="module")
def refreshed(spark, tiny_export, tmp_path_factory):
    return refresh.refresh(
        spark, tiny_export, str(tmp_path_factory.mktemp("refreshed")), SNAPSHOT_DATE
    )


def test_raw_tables_are_stored_unchanged(spark, refreshed, tiny_export):
    for table in RAW_TABLES:
        assert bag(refreshed.read(table)) == bag(
            ParquetExport(spark, tiny_export).read(table)
        )


def test_orphan_references_are_reported(spark, refreshed, tiny_export):
    orphan_dfs = [
        read(refreshed, f"{table.name}_dangling")
        for table in (PREPARED_PATIENTS, INCIDENTS, ACTIONS)
    ]
    combined_df = (
        orphan_dfs[0].union(orphan_dfs[1]).union(orphan_dfs[2]).drop("column_name")
    )
    assert bag(combined_df) == bag(
        queries.check_foreign_key(spark, tiny_export).drop("check_name")
    )


def test_resuming_crashed_refresh_of_existing_warehouse_matches_clean_run(
    spark, refreshed, tiny_export, awkward_export, tmp_path, monkeypatch
):
    warehouse_dir = str(tmp_path)
    refresh.refresh(spark, awkward_export, warehouse_dir, date(2020, 1, 1))

    def crash_before_publishing_actions(table, df):
        if table is ACTIONS:
            raise ConnectionError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(build, "validate", crash_before_publishing_actions)
        refresh.refresh(spark, tiny_export, warehouse_dir, SNAPSHOT_DATE)
    completed_paths = {
        name: Warehouse(spark, warehouse_dir).location(name)
        for name in ("f_incident", "v2_incident_dangling")
    }

    with pytest.raises(ValueError, match="was started from"):
        refresh.resume(spark, awkward_export, warehouse_dir)
    resumed = refresh.resume(spark, tiny_export, warehouse_dir)
    assert {name: resumed.location(name) for name in completed_paths} == completed_paths
    assert read_all_tables(resumed) == read_all_tables(refreshed)
    run_by_stage = {
        row.stage: row.finished_in_run
        for row in refresh.summarize_stages(resumed).collect()
    }
    assert [run_by_stage[stage] for stage in refresh.STAGES] == [1, 1, 1, 2, 2, 2]


@pytest.mark.parametrize("ids", [[1, 1], [None]])
def test_primary_key_violation_aborts_refresh_before_replacing_tables(
    spark, tmp_path, warehouse, ids
):
    export_dir = write_export(
        tmp_path / "export", f_action_item=[{"action_id": value} for value in ids]
    )
    with pytest.raises(ConstraintViolation, match="f_action_item"):
        refresh.refresh(spark, export_dir, warehouse.root)
    assert warehouse.table_names() == [refresh.REFRESH_LOG.name]


def test_wrong_type_or_missing_column_raises_schema_mismatch(
    spark, tmp_path, warehouse
):
    export_dir = write_export(tmp_path / "export")
    pq.write_table(
        pa.table({"staff_id": ["1"], "role": ["porter"]}),
        f"{export_dir}/core_staff.parquet",
    )
    with pytest.raises(
        SchemaMismatch,
        match="staff_id should be bigint but is string.*department .* absent",
    ):
        load.write_raw_tables(ParquetExport(spark, export_dir), warehouse)


def test_patient_preparation_and_duplicate_flagging_are_idempotent(
    spark, awkward_export, warehouse
):
    export = ParquetExport(spark, awkward_export)
    patients_df = build.write_patients(warehouse, export.read(PATIENTS))
    assert bag(build.write_patients(warehouse, patients_df)) == bag(patients_df)
    build.write_incidents(warehouse, export, patients_df)
    assert bag(build.write_duplicate_flags(warehouse)) == bag(
        build.write_duplicate_flags(warehouse)
    )


@pytest.mark.parametrize("export", ["tiny_export", "empty_export"])
def test_manifest_lists_report_paths_and_row_counts(spark, request, export):
    manifest = queries.publish_analytics_reports(
        spark, request.getfixturevalue(export)
    ).collect()
    assert sorted(row.report_name for row in manifest) == sorted(
        n for n in PUBLISHED_TABLES if n.startswith("report_")
    )
    row_counts = map_concurrently(
        spark, lambda row: spark.read.parquet(row.stored_at).count(), manifest
    )
    assert row_counts == [row.row_count for row in manifest]


def test_every_text_line_is_either_loaded_or_quarantined(
    spark, awkward_export, warehouse
):
    result_df = queries.load_incident_text_rows(spark, awkward_export, warehouse.root)
    loaded_df = result_df.filter("verdict = 'loaded'").drop("line_id", "verdict")
    assert bag(warehouse.read(load.LOADED_INCIDENTS)) == bag(loaded_df)
    reject_reasons = dict(
        result_df.filter("verdict <> 'loaded'").select("line_id", "verdict").collect()
    )
    assert set(reject_reasons.values()) == {"malformed", "bad_id", "repeated_key"}
    lines = fetch_rows(awkward_export, "SELECT * FROM incident_lines ORDER BY line_id")
    expected = [
        (*line, reject_reasons[line[0]]) for line in lines if line[0] in reject_reasons
    ]
    assert (
        warehouse.read(load.QUARANTINED_LINES).orderBy("line_id").collect() == expected
    )


def test_enforcing_references_quarantines_orphans_without_losing_rows(
    spark, refreshed, tiny_export, warehouse
):
    queries.load_with_enforced_references(spark, tiny_export, warehouse.root)
    tables = (PREPARED_PATIENTS, INCIDENTS, ACTIONS)
    accepted_dfs = {
        table.id: read(warehouse, f"{table.name}_accepted") for table in tables
    }
    for table in tables:
        assert integrity.find_orphan_references(
            table, accepted_dfs[table.id], refreshed, **accepted_dfs
        ).isEmpty()
    quarantined_df = read(warehouse, "v2_action_quarantine").drop("broken_columns")
    assert bag(accepted_dfs["action_id"].union(quarantined_df)) == bag(
        refreshed.read(ACTIONS)
    )


@pytest.mark.parametrize("check", [queries.check_foreign_key, queries.check_domain])
def test_strict_checks_raise_only_on_violations(
    spark, tiny_export, empty_export, check
):
    check(spark, empty_export, strict=True)
    with pytest.raises(ConstraintViolation):
        check(spark, tiny_export, strict=True)


def test_detects_cleaned_rows_missing_from_raw_tables(spark, refreshed, empty_export):
    cleaned_dfs = [
        refreshed.read(table) for table in (PREPARED_PATIENTS, INCIDENTS, ACTIONS)
    ]
    violations_df = integrity.find_reference_violations(
        ParquetExport(spark, empty_export), *cleaned_dfs
    )
    counts = dict(violations_df.groupBy("check_name").count().collect())
    assert (counts["incident_raw"], counts["action_raw"]) == (
        cleaned_dfs[1].count(),
        cleaned_dfs[2].count(),
    )

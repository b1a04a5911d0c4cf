"""Tests for failure recovery and late-arriving data in streaming jobs."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_sql, create_df
from tests.exports import generate_edge_case_tables
from wardlens import catalog
from wardlens.cleaning.snapshot import Snapshot
from wardlens.sources.tables import ACTION_FEED, LOCATIONS, RAW_INCIDENTS
from wardlens.streaming import feeds, inbox, reports, sinks

STREAMING_QUERIES = {
    name: query
    for name, query in catalog.queries().items()
    if name.startswith("stream_")
}


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_replaying_uncommitted_batch_is_idempotent(
    spark, awkward_export, monkeypatch, name
):
    batch_labels = []
    write_batches = sinks.write_batches
    catch_up = inbox.catch_up

    def write_batches_with_crash(stream, warehouse, table, write, **options):
        def write_then_crash(batch, label):
            write(batch, label)
            batch_labels.append(label)
            if len(batch_labels) == 2:
                raise ConnectionError("the cluster went away")

        return write_batches(stream, warehouse, table, write_then_crash, **options)

    def catch_up_with_retry(writer):
        try:
            catch_up(writer)
        except StreamingQueryException:
            catch_up(writer)

    for module in (sinks, reports, feeds):
        monkeypatch.setattr(module, "write_batches", write_batches_with_crash)
    monkeypatch.setattr("wardlens.sources.warehouse.TIDY_AFTER", 2)
    monkeypatch.setattr(inbox, "catch_up", catch_up_with_retry)

    df = STREAMING_QUERIES[name](spark, awkward_export)
    assert batch_labels == ["batch0", "batch1", "batch1", "batch2"]
    assert_matches_sql(df, awkward_export, catalog.statement(STREAMING_QUERIES[name]))


def test_stream_does_not_modify_caller_session_conf(spark, tiny_export, monkeypatch):
    partition_counts, catch_up = set(), inbox.catch_up

    def catch_up_spy(writer):
        partition_counts.add(spark.conf.get("spark.sql.shuffle.partitions"))
        catch_up(writer)

    monkeypatch.setattr(inbox, "catch_up", catch_up_spy)
    assert not STREAMING_QUERIES["stream_daily_counts"](spark, tiny_export).isEmpty()
    assert partition_counts == {spark.conf.get("spark.sql.shuffle.partitions")}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends dict records to the inbox folder and runs a streaming job to process them."""

    def run(table, job, *records):
        folder = str(tmp_path / "inbox")
        rows = [tuple(map(record.get, table.columns)) for record in records]
        create_df(spark, table.schema, rows).write.mode("append").parquet(folder)
        inbox.catch_up(job(inbox.read_file_stream(spark, folder, table)))

    return run


def test_duplicate_flags_are_complete_with_one_out_of_order_batch(
    spark, warehouse, awkward_export, deliver
):
    snapshot = Snapshot(spark, awkward_export)
    lookup_tables = snapshot.patients(), snapshot.read(LOCATIONS)
    incidents = sorted(
        generate_edge_case_tables()["f_incident"],
        key=lambda incident: incident["incident_id"],
    )
    for batch in (
        incidents[:300],
        incidents[400:600],
        incidents[600:],
        incidents[300:400],
    ):
        deliver(
            RAW_INCIDENTS,
            lambda stream: reports.mark_duplicates(stream, warehouse, *lookup_tables),
            *batch,
        )
    flags = (
        warehouse.read(reports.LIVE_DUPLICATE_FLAGS)
        .select("incident_id", "duplicate_of_incident_id")
        .dropna()
    )
    assert_matches_sql(
        flags, awkward_export, catalog.with_clean_views("SELECT * FROM pointers")
    )


def test_late_incident_merges_two_bursts(spark, warehouse, empty_export, deliver):
    def ingest_falls(*hours):
        locations = Snapshot(spark, empty_export).read(LOCATIONS)
        fall = {"location_id": 1, "category": "fall"}
        deliver(
            RAW_INCIDENTS,
            lambda stream: reports.detect_bursts(stream, warehouse, locations),
            *(
                {**fall, "incident_id": hour, "event_ts": f"2025-05-05 {hour}:00"}
                for hour in hours
            ),
        )
        bursts = warehouse.read(reports.LIVE_BURSTS).collect()
        return sorted(
            (burst.first_event_ts.hour, burst.last_event_ts.hour, burst.incident_count)
            for burst in bursts
        )

    assert ingest_falls(10, 11, 12, 16, 17, 18, 21) == [(10, 12, 3), (16, 18, 3)]
    assert ingest_falls(14) == [(10, 18, 7)]


def test_late_message_retracts_status_change(spark, warehouse, empty_export, deliver):
    def ingest_statuses(status_by_day):
        actions = Snapshot(spark, empty_export).actions()
        update = {"action_id": 1, "withdrawn": False}
        deliver(
            ACTION_FEED,
            lambda stream: feeds.track_status_changes(stream, warehouse, actions),
            *(
                {
                    **update,
                    "message_id": day,
                    "changed_at": datetime(2026, 1, day),
                    "status": status,
                }
                for day, status in status_by_day.items()
            ),
        )
        return sorted(
            warehouse.read(feeds.STATUS_CHANGES)
            .select("message_id", "old_status", "new_status")
            .collect()
        )

    assert ingest_statuses({1: "open", 3: "done"}) == [
        (1, None, "pending"),
        (3, "pending", "done"),
    ]
    assert ingest_statuses({2: "done", 3: "done"}) == [
        (1, None, "pending"),
        (2, "pending", "done"),
    ]

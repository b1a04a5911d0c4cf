"""Feed merges must give the same result regardless of how messages are batched, ordered or replayed."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_matches_sql, bag, fetch_rows, create_df
from tests.exports import generate_edge_case_tables, write_export
from wardlens import catalog
from wardlens.cleaning.snapshot import Snapshot
from wardlens.plans import build, feeds, queries, refresh, upkeep
from wardlens.rules import SNAPSHOT_DATE
from wardlens.session import map_concurrently
from wardlens.sources.export import ParquetExport
from wardlens.sources.tables import (
    ACTION_FEED,
    ACTIONS,
    DUPLICATE_COLUMNS,
    INCIDENT_FEED,
    LOCATIONS,
    RAW_INCIDENTS,
)
from wardlens.sources.warehouse import TIDY_AFTER


def test_out_of_order_and_replayed_batches_give_the_same_table(
    spark, awkward_export, warehouse
):
    snapshot = Snapshot(spark, awkward_export)
    build.write_incidents(warehouse, snapshot, snapshot.patients())
    batches = feeds.split_by_arrival_month(snapshot.read(INCIDENT_FEED))
    for batch_df in [*reversed(batches), batches[1]]:
        accepted_df = feeds.INCIDENT_CHANGES.accept(warehouse, batch_df)
        feeds.merge_incidents(
            warehouse, accepted_df, snapshot.patients(), snapshot.read(LOCATIONS)
        )

    merged_df = warehouse.read(feeds.TRACKED_INCIDENTS).drop(*DUPLICATE_COLUMNS)
    assert_matches_sql(
        merged_df, awkward_export, catalog.statement(queries.merge_incident_feed)
    )
    null_key_sql = "SELECT DISTINCT * FROM incident_feed WHERE incident_id IS NULL"
    assert_matches_sql(
        warehouse.read(feeds.INCIDENT_CHANGES.quarantine), awkward_export, null_key_sql
    )


def test_compacted_journal_keeps_latest_message_per_key_and_rejects_stale_messages(
    spark, warehouse
):
    def submit_message(day, withdrawn=False):
        message = {
            "message_id": day,
            "changed_at": datetime(2026, 1, day),
            "withdrawn": withdrawn,
            "incident_id": 1,
        }
        messages_df = create_df(
            spark,
            INCIDENT_FEED.schema,
            [tuple(map(message.get, INCIDENT_FEED.columns))],
        )
        return feeds.INCIDENT_CHANGES.accept(warehouse, messages_df)

    for day in range(1, TIDY_AFTER + 1):
        submit_message(day, withdrawn=day == TIDY_AFTER)
    assert submit_message(2).isEmpty()
    journal_df = warehouse.read(feeds.INCIDENT_CHANGES.journal)
    assert journal_df.select("message_id", "withdrawn").collect() == [
        (TIDY_AFTER, True)
    ]
    assert not submit_message(TIDY_AFTER + 1).isEmpty()


def test_apply_feeds_matches_full_refresh_of_updated_export(
    spark, awkward_export, tmp_path, monkeypatch
):
    tables = generate_edge_case_tables()
    for feed in (feeds.INCIDENT_CHANGES, feeds.ACTION_CHANGES):
        records_by_key = {
            record[feed.key]: record for record in tables[feed.records.name]
        }
        for message in sorted(
            tables[feed.table.name], key=lambda m: (m["changed_at"], m["message_id"])
        ):
            records_by_key[message[feed.key]] = message
        tables[feed.records.name] = [
            r
            for key, r in records_by_key.items()
            if key is not None and not r.get("withdrawn")
        ]
    as_of = date(2026, 4, 1)
    expected = refresh.refresh(
        spark,
        write_export(tmp_path / "changed", **tables),
        str(tmp_path / "expected"),
        as_of,
    )

    export = ParquetExport(spark, awkward_export)
    warehouse = refresh.refresh(
        spark, awkward_export, str(tmp_path / "kept"), SNAPSHOT_DATE
    )
    in_first_batch = col("message_id") > 150

    def apply_batch(predicate):
        feed_dfs = [
            export.read(feed).filter(predicate) for feed in (INCIDENT_FEED, ACTION_FEED)
        ]
        upkeep.apply_feeds(warehouse, *feed_dfs, as_of)

    def raise_connection_error(incidents_df):
        raise ConnectionError("the cluster went away")

    apply_batch(in_first_batch)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(upkeep, "with_duplicate_marks", raise_connection_error)
        apply_batch(~in_first_batch)
    apply_batch(~in_first_batch)

    def matches_expected(name):
        table = expected.describe(name)
        return bag(
            warehouse.read(warehouse.describe(name)).select(table.columns)
        ) == bag(expected.read(table))

    table_names = [
        name for name in expected.table_names() if name != refresh.REFRESH_LOG.name
    ]
    assert [
        name
        for name, matches in zip(
            table_names, map_concurrently(spark, matches_expected, table_names)
        )
        if not matches
    ] == []


@pytest.mark.parametrize(
    "query",
    [
        queries.merge_incident_feed,
        queries.merge_action_feed,
        queries.refresh_duplicate_marks,
    ],
)
def test_rerun_discards_feed_state_from_previous_export(
    spark, tmp_path, warehouse, query
):
    def create_export(month, category, status):
        timestamp = datetime(2026, month, 1)
        envelope = {
            "message_id": month,
            "received_at": timestamp,
            "changed_at": timestamp,
            "withdrawn": False,
        }
        incident = {
            "incident_id": 1,
            "patient_id": 1,
            "location_id": 1,
            "category": "fall",
        }
        return write_export(
            tmp_path / str(month),
            f_incident=[incident, incident | {"incident_id": 2}],
            incident_feed=[
                envelope | incident | {"category": category},
                envelope | {"message_id": -month},
            ],
            action_feed=[
                envelope | {"action_id": 1, "status": status},
                envelope | {"message_id": -month},
            ],
        )

    query(spark, create_export(2, "fall", "open"), warehouse.root)
    second_export = create_export(1, "delay", "done")
    assert (
        bag(query(spark, second_export, warehouse.root))
        == bag(query(spark, second_export))
        != {}
    )
    feed = (
        feeds.ACTION_CHANGES
        if query is queries.merge_action_feed
        else feeds.INCIDENT_CHANGES
    )
    assert [row.message_id for row in warehouse.read(feed.quarantine).collect()] == [-1]


def test_incremental_deadline_update_matches_full_rebuild(
    spark, awkward_export, warehouse
):
    assert not queries.refresh_overdue_status(
        spark, awkward_export, warehouse.root
    ).isEmpty()
    expected_df = ACTIONS.conform(
        Snapshot(spark, awkward_export, date(2026, 2, 1)).linked_actions()
    )
    assert bag(warehouse.read(ACTIONS)) == bag(expected_df)
    assert upkeep.update_deadline_classes(warehouse, date(2026, 2, 1)).isEmpty()


def test_restatement_updates_counts_drops_empty_days_and_is_idempotent(
    spark, tmp_path, warehouse
):
    def make_message(message_id, incident_id, event_ts):
        timestamp = datetime(2026, 1, message_id)
        envelope = {
            "message_id": message_id,
            "received_at": timestamp,
            "changed_at": timestamp,
            "withdrawn": event_ts is None,
        }
        return {**envelope, "incident_id": incident_id, "event_ts": event_ts}

    export_dir = write_export(
        tmp_path / "export",
        f_incident=[
            {"incident_id": n, "event_ts": f"2025-05-0{day} 10:00"}
            for n, day in enumerate([1, 2, 2, 3])
        ],
        incident_feed=[
            make_message(1, 0, None),
            make_message(2, 1, "09.05.2025 10:00"),
            make_message(3, 3, "2025-05-03 11:00"),
        ],
    )
    changed_rows = queries.restate_daily_counts(
        spark, export_dir, warehouse.root
    ).collect()
    assert sorted(
        (row.incident_date.day, row.count_change) for row in changed_rows
    ) == [(1, -1), (2, -1), (9, 1)]

    export = ParquetExport(spark, export_dir)
    warehouse.compact(upkeep.DAILY_COUNTS)
    assert upkeep.restate_counts_from_feed(
        warehouse, export.read(RAW_INCIDENTS), export.read(INCIDENT_FEED)
    ).isEmpty()
    expected = fetch_rows(
        export_dir, "SELECT event_ts::DATE, count(*) FROM merged_incidents GROUP BY 1"
    )
    assert sorted(warehouse.read(upkeep.DAILY_COUNTS).collect()) == sorted(expected)

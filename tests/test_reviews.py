"""Tests for the review queries against hand-computed expected rows. All test records are synthetic."""

from collections import Counter
from datetime import date, timedelta

import pytest

from tests.comparison import bag
from tests.exports import write_export
from wardlens import catalog


def records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, options=None, **tables):
        return bag(
            catalog.queries()[name](
                spark, write_export(tmp_path, **tables), **(options or {})
            )
        )

    return run_query


def test_link_conflicts_only_reports_keys_matching_a_different_id(run):
    actual = run(
        "link_conflicts",
        core_patient=records(
            "patient_id mrn_norm",
            (1, "000000"),
            (2, "000002"),
            (3, "000002"),
            (4, "000004"),
        ),
        core_location=records(
            "location_id location_code", (1, "A-1"), (2, "A-1"), (3, "B-1"), (4, "")
        ),
        f_incident=records(
            "incident_id patient_id patient_key_raw location_id location_raw",
            (1, 4, "", 3, ""),
            (2, 4, "not known", 3, "the lobby"),
            (3, 3, "PN-2", 2, "A-1"),
            (4, 4, "999", 3, None),
            (5, None, "2", None, "A-1"),
            (6, 4, "PN-2", 3, "B-1"),
            (7, 4, "4", 3, "A-1"),
        ),
    )
    assert actual == Counter([(6, "patient_id", 4, 2), (7, "location_id", 3, 1)])


def test_duplicate_actions_includes_null_incident_ids(run):
    actions = [
        (1, 7, "call"),
        (2, 7, "call"),
        (3, 7, "call"),
        (4, 8, "call"),
        (5, None, "call"),
        (6, None, "call"),
    ]
    actual = run(
        "duplicate_actions",
        f_action_item=records(
            "action_id incident_id note", *actions, (7, 7, ""), (8, 7, None)
        ),
    )
    assert actual == Counter(
        [(2, 7, 1, 3, False), (3, 7, 1, 3, False), (6, None, 5, 2, True)]
    )


def test_action_conflicts(run):
    actual = run(
        "action_conflicts",
        f_incident=records("incident_id event_ts", (1, "2025-05-10 23:00")),
        f_action_item=records(
            "action_id incident_id status due_date completed_on",
            (1, 1, "done", "2025-05-10", "2025-05-10"),
            (2, 1, "open", "2025-06-01", "2025-05-20"),
            (3, None, "done", None, "n/a"),
            (4, 1, "done", "2025-05-09", "2025-05-08"),
            (5, 99, "wip", "1999-01-01", None),
        ),
    )
    expected = [
        (2, 1, True, False, False, False),
        (3, None, False, True, False, False),
        (4, 1, False, False, True, True),
    ]
    assert actual == Counter(expected)


def test_assignee_workload(run):
    actual = run(
        "assignee_workload",
        core_staff=records(
            "staff_id department", (1, "Surgery"), (2, None), (3, "Surgery")
        ),
        f_action_item=records(
            "action_id assigned_staff_id status due_date",
            (1, 1, "open", "2025-12-22"),
            (2, 1, "wip", "2025-12-31"),
            (3, 1, "open", "2026-01-01"),
            (4, 2, "open", None),
            (5, 3, "done", "2025-01-01"),
            (6, None, "open", "2025-01-01"),
        ),
    )
    assert actual == Counter([(1, 3, 2, 10, "Surgery"), (2, 1, 0, None, None)])


def test_category_confusion(run):
    incidents = [
        (row_id, category, "The patient nearly fell")
        for row_id, category in enumerate(["fall", "fal", "other", None])
    ]
    actual = run(
        "category_confusion",
        f_incident=records(
            "incident_id category description", *incidents, (9, "fall", "calm")
        ),
    )
    assert actual == Counter([("fall", "fall", 2, 66.7), ("fall", "other", 1, 33.3)])


def test_unread_time_layouts(run):
    actual = run(
        "unread_time_layouts",
        f_incident=records(
            "incident_id event_ts reported_ts",
            (1, "2025-01-02 03:04", "n/a"),
            (2, "1/2/25", None),
            (3, "3/4/24", "soon"),
        ),
        f_action_item=records("action_id due_date completed_on", (5, "2025-02-30", "")),
    )
    expected = [
        ("event_ts", "9/9/99", 2, 2),
        ("reported_ts", "soon", 1, 3),
        ("due_date", "9999-99-99", 1, 5),
    ]
    assert actual == Counter(expected)


def test_delay_adjustment_recovers_constant_daily_rate(run):
    first_day = date(2025, 1, 1)
    as_of = date(2026, 1, 1)
    days = [first_day + timedelta(offset) for offset in range(365)]
    times = [
        (f"{day} 08:00", f"{day + timedelta(delay)} 09:00")
        for day in days
        for delay in (0, 0, 3, 200)
    ]
    incidents = records(
        "incident_id event_ts reported_ts",
        *((row_id, *pair) for row_id, pair in enumerate(times)),
    )
    actual = run(
        "delay_adjusted_daily_counts", {"first_day": first_day}, f_incident=incidents
    )
    reported_counts = {
        day: sum(day + timedelta(delay) < as_of for delay in (0, 0, 3, 200))
        for day in days
    }
    assert actual == Counter(
        (day, count, 25.0 * count, 4.0) for day, count in reported_counts.items()
    )


def test_delay_adjustment_includes_empty_days_and_incidents_without_valid_delay(run):
    times = [
        ("2025-12-29 08:00", None),
        ("2025-12-29 08:00", "2025-12-01 08:00"),
        ("2020-01-01 08:00", "??"),
        (None, None),
    ]
    incidents = records(
        "incident_id event_ts reported_ts",
        *((row_id, *pair) for row_id, pair in enumerate(times)),
    )
    actual = run(
        "delay_adjusted_daily_counts",
        {"first_day": date(2025, 12, 29)},
        f_incident=incidents,
    )
    counts = {
        date(2020, 1, 1): 1,
        date(2025, 12, 29): 2,
        date(2025, 12, 30): 0,
        date(2025, 12, 31): 0,
    }
    assert actual == Counter(
        (day, count, 100.0, count) for day, count in counts.items()
    )


def test_delay_adjusted_counts_predict_final_counts(spark, data_root):
    folder = str(data_root / "sf0.1")
    as_of = date(2025, 1, 1)
    queries = catalog.queries()
    final_counts = dict(queries["report_daily_counts"](spark, folder).collect())
    rows = sorted(
        queries["delay_adjusted_daily_counts"](spark, folder, as_of).collect()
    )
    assert [row.incident_date for row in rows[-731:]] == [
        as_of - timedelta(days) for days in range(731, 0, -1)
    ]
    assert all(row.expected_count >= row.reported_count for row in rows)
    for recent_rows in (rows[-90:], rows[-30:]):
        true_total = sum(final_counts[row.incident_date] for row in recent_rows)
        assert sum(row.expected_count for row in recent_rows) == pytest.approx(
            true_total, rel=0.05
        )
        assert sum(row.reported_count for row in recent_rows) < 0.95 * true_total

"""Tests for what unordered row comparisons miss: sort order, approximation error bounds and column pruning."""

import re
from bisect import bisect_left, bisect_right

import pytest

from tests.comparison import fetch_rows, plan_text
from wardlens.reports import queries

SORT_KEYS = {
    "report_daily_counts": lambda row: row.incident_date,
    "report_weekly_counts": lambda row: -row.incident_count,
    "report_daily_spikes": lambda row: -row.incident_count,
    "report_weekly_spikes": lambda row: -row.incident_count,
    "report_category_share": lambda row: -row.incident_count,
    "report_severity_by_department": lambda row: -row.total_incidents,
    "report_severe_ratio": lambda row: -row.severity_ratio_pct,
    "report_overdue_share": lambda row: -row.action_count,
    "report_overdue_share_known": lambda row: -row.action_count,
    "report_patients_by_mrn": lambda row: (row.mrn_v2 is None, row.mrn_v2 or ""),
    "report_under_reporting": lambda row: row.incidents_per_staff,
    "report_suspected_duplicates": lambda row: (row.patient_id, row.incident_id),
    "audit_status_share": lambda row: -row.action,
}


@pytest.fixture(params=["sf0.1", "awkward_export", "empty_export"])
def export(request, data_root):
    if request.param.startswith("sf"):
        return str(data_root / request.param)
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", SORT_KEYS)
def test_reports_are_sorted(spark, small_export, name):
    keys = [
        SORT_KEYS[name](row)
        for row in getattr(queries, name)(spark, small_export).collect()
    ]
    assert len(keys) > 1 and keys == sorted(keys)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("report_daily_spikes", {"event_ts"}),
        ("report_delay_summary", {"event_ts", "reported_ts"}),
        ("report_under_reporting", {"staff_id", "department"}),
        ("report_followup_coverage", {"incident_id"}),
        ("audit_category_quality", {"category"}),
        ("audit_severity_mismatch", {"severity", "description"}),
    ],
)
def test_reports_prune_unused_columns(spark, small_export, name, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        plan_text(getattr(queries, name)(spark, small_export)),
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


@pytest.mark.parametrize(
    "name",
    ["department_daily_spikes", "department_month_scorecard", "quality_trend_by_month"],
)
def test_reports_do_not_shuffle_by_staff_id(spark, small_export, name):
    assert "hashpartitioning(staff_id" not in plan_text(
        getattr(queries, name)(spark, small_export)
    )


def test_approx_delay_percentiles_are_within_rank_error_bound(spark, export):
    sql = """SELECT department, list(delay_days ORDER BY delay_days) FROM incident_facts
                WHERE department IS NOT NULL AND delay_days IS NOT NULL GROUP BY 1"""
    exact = dict(fetch_rows(export, sql))
    rows = queries.approx_delay_percentiles(spark, export).collect()
    assert {row.department: row.delay_count for row in rows} == {
        name: len(days) for name, days in exact.items()
    }
    for department, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert estimate in exact[department]
            assert (
                bisect_right(exact[department], estimate)
                >= (quantile - 0.001) * count - 1
            )
            assert (
                bisect_left(exact[department], estimate)
                <= (quantile + 0.001) * count + 1
            )


def test_approx_distinct_patients_are_within_five_percent(spark, export):
    sql = """SELECT category, period, count(*), count(DISTINCT patient_id)
                FROM (SELECT *, unnest([strftime(event_ts, '%Y-%m'), strftime(event_ts, '%Y'), 'all']) AS period
                      FROM incidents WHERE event_ts IS NOT NULL)
                GROUP BY ALL"""
    exact = {row[:3]: row[3] for row in fetch_rows(export, sql)}
    estimated = {
        row[:3]: row[3]
        for row in queries.approx_distinct_patients(spark, export).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, count in exact.items():
        assert abs(estimated[group] - count) <= (max(2, 0.05 * count) if count else 0)


def test_approx_frequent_places_include_heavy_hitters_and_exclude_rare_values(
    spark, export
):
    sql = """SELECT trim(lower(location_raw), ' ') AS place, count(*)
                FROM incidents i JOIN f_incident USING (incident_id)
                WHERE i.location_id IS NULL AND place <> '' GROUP BY 1"""
    exact = dict(fetch_rows(export, sql))
    total = sum(exact.values())
    rows = queries.approx_frequent_unlinked_places(spark, export).collect()
    assert {place for place, count in exact.items() if count >= 0.01 * total} <= {
        row.place_text for row in rows
    }
    for place, estimate, unlinked_total in rows:
        assert unlinked_total == total
        assert exact[place] >= 0.005 * total >= abs(estimate - exact[place])

"""Incident volume reports. Days and weeks without incidents produce no row and are excluded from averages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    to_date,
    weekofyear,
    year,
)

from wardlens.operators.summaries import shares, find_spikes
from wardlens.rules import SPIKE_PERCENTILE


def daily_totals(incidents: DataFrame) -> DataFrame:
    """Pre-aggregate for all trend reports in a single pass: one row per event date, plus one for undated incidents."""
    return incidents.groupBy(to_date("event_ts").alias("incident_date")).agg(
        count("event_ts").alias("incident_count"),
        count_if(col("event_ts").isNull()).alias("undated_count"),
    )


def excluded_incidents(days: DataFrame) -> DataFrame:
    """Count incidents with a null event timestamp, regardless of their quality flag."""
    return days.agg(
        coalesce(F.sum("undated_count"), lit(0)).alias("excluded_incidents")
    )


def daily_counts(days: DataFrame) -> DataFrame:
    """Return incident counts per event date, sorted by date ascending."""
    return _select_dated_counts(days).orderBy("incident_date")


def weekly_counts(days: DataFrame) -> DataFrame:
    """Count incidents per calendar year and ISO week, sorted by count descending. The year column is dropped."""
    return (
        _select_dated_counts(days)
        .groupBy(
            year("incident_date").alias("year"),
            weekofyear("incident_date").alias("week_number"),
        )
        .agg(F.sum("incident_count").alias("incident_count"))
        .orderBy(desc("incident_count"), "year", "week_number")
        .drop("year")
    )


def daily_spikes(days: DataFrame) -> DataFrame:
    """Return the days above the `SPIKE_PERCENTILE` of all daily counts, sorted by count descending."""
    return (
        find_spikes(_select_dated_counts(days), "incident_count", SPIKE_PERCENTILE)
        .withColumnsRenamed({"mean": "avg_daily", "threshold": "p95"})
        .orderBy(desc("incident_count"), "incident_date")
    )


def weekly_spikes(days: DataFrame) -> DataFrame:
    """Return the ISO weeks whose count across all years exceeds the percentile threshold, rounded to one decimal."""
    weekly_totals_df = (
        _select_dated_counts(days)
        .groupBy(weekofyear("incident_date").alias("week_number"))
        .agg(F.sum("incident_count").alias("incident_count"))
    )
    return (
        find_spikes(weekly_totals_df, "incident_count", SPIKE_PERCENTILE, decimals=1)
        .withColumnsRenamed({"mean": "avg_weekly", "threshold": "p95"})
        .orderBy(desc("incident_count"), "week_number")
    )


def category_share(incidents: DataFrame) -> DataFrame:
    """Return the count and percentage per category, sorted by count descending. Null categories get their own row."""
    return shares(incidents, "category", "incident_count", "percentage")


def _select_dated_counts(days: DataFrame) -> DataFrame:
    # Filter on the count: a predicate on the date would be pushed below the aggregation and parse each timestamp twice.
    return days.filter(col("incident_count") > 0).select(
        "incident_date", "incident_count"
    )

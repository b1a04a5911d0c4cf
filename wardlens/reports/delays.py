"""Reporting delay, in days from an incident to its report. Delay statistics exclude incidents with a null delay."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    greatest,
    lit,
    percentile,
    percentile_approx,
    product,
    try_divide,
)

from wardlens.functions.ratios import percentage, ratio
from wardlens.operators.joins import lookup_join
from wardlens.rules import DELAY_LIMITS

# Minimum size of a delay's risk set, as a share of the incidents. Without it, a single incident with a mistyped year
# would be the only one of its age and would imply that all reports take that long.
_MIN_SUPPORT_SHARE = 0.1


def summary(incidents: DataFrame) -> DataFrame:
    """Compute the exact mean, median, minimum and maximum delay from a histogram with one row per delay value."""
    delay, count = col("delay_days"), col("count")
    histogram = incidents.groupBy(delay).agg(F.count(delay).alias("count"))
    return histogram.agg(
        ratio(F.sum(delay * count), F.sum(count), 1).alias("mean_delay"),
        percentile(delay, 0.5, count).alias("median_delay"),
        F.min(delay).alias("min_delay"),
        F.max(delay).alias("max_delay"),
    )


def tails(incidents: DataFrame, limits: Sequence[int] = DELAY_LIMITS) -> DataFrame:
    """Return the percentage of delays strictly greater than each limit."""
    delay = col("delay_days")
    return incidents.agg(
        F.count(delay).alias("total"),
        *(
            percentage(count_if(delay > limit), F.count(delay)).alias(
                f"over_{limit}_pct"
            )
            for limit in limits
        ),
    )


def expected_final_counts(
    incidents: DataFrame, first_day: date, as_of: date, baseline_days: int = 28
) -> DataFrame:
    """Nowcast the final incident count for each day before `as_of`, allowing for late reports.

    Returns a row for every day from `first_day` onwards and for every earlier day with an incident. `reported_count`
    includes all dated incidents except those known to be reported on or after `as_of`. The estimate adds the baseline
    daily count over the last `baseline_days`, scaled by the share still unreported at that day's age, so it is never
    below the reported count.

    That share is estimated from the full delay distribution. The data is right-truncated, as recent incidents cannot
    show long delays yet, so each delay's risk set includes only incidents old enough (the Lynden-Bell estimator).
    """
    age = col("age")
    delay = col("delay_days")
    days = col("days")
    is_observed = (age >= 0) & ~(col("reported_ts") >= lit(as_of)).eqNullSafe(True)
    age_delay_counts = (
        incidents.withColumn("age", datediff(lit(as_of), "event_ts") - 1)
        .groupBy(age, delay)
        .agg(
            count_if(is_observed).alias("dated"),
            count_if(is_observed & delay.isNotNull()).alias("timed"),
        )
        .filter("dated > 0")
    )
    # One row per distinct age or delay in days, so the date range bounds the size of the unpartitioned windows below.
    counts_by_days = (
        age_delay_counts.selectExpr(
            "stack(2, age, dated, timed, 0L, delay_days, 0L, 0L, timed) AS (days, dated, timed, delayed)"
        )
        .union(
            incidents.sparkSession.range((as_of - first_day).days).selectExpr(
                "int(id)", "0", "0", "0"
            )
        )
        .dropna(subset="days")
        .groupBy(days)
        .agg(*(F.sum(name).alias(name) for name in ("dated", "timed", "delayed")))
    )
    days_window = Window.orderBy(days)
    risk_set_size = F.sum(col("delayed") - col("timed")).over(days_window) + col(
        "timed"
    )
    clamped_risk_set_size = greatest(
        risk_set_size,
        _MIN_SUPPORT_SHARE * F.sum("timed").over(Window.partitionBy()),
        lit(1),
    )
    longer_delays_window = Window.orderBy(days.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    completeness = coalesce(product("shorter").over(longer_delays_window), lit(1.0))
    baseline = try_divide(
        *(
            F.sum(name).over(days_window.rangeBetween(0, baseline_days - 1))
            for name in ("dated", "complete")
        )
    )
    return (
        counts_by_days.withColumn("shorter", 1 - col("delayed") / clamped_risk_set_size)
        .withColumn("complete", completeness)
        .filter((days < (as_of - first_day).days) | (col("dated") > 0))
        .select(
            date_sub(lit(as_of), days + 1).alias("incident_date"),
            col("dated").alias("reported_count"),
            F.round(100 * col("complete"), 1).alias("completeness_pct"),
            F.round(
                col("dated") + (1 - col("complete")) * coalesce(baseline, lit(0)), 1
            ).alias("expected_count"),
        )
    )


def percentiles_by_department(
    incidents: DataFrame,
    staff: DataFrame,
    percents: Sequence[int] = (50, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate delay percentiles per department from mergeable sketches, with rank error at most 1 / `accuracy`."""
    staff_departments = staff.select("staff_id", "department").dropna()
    estimates = percentile_approx(
        "delay_days", [percent / 100 for percent in percents], accuracy
    )
    return (
        lookup_join(incidents, staff_departments, "staff_id", "incident_id", "inner")
        .groupBy("department")
        .agg(F.count("delay_days").alias("delay_count"), estimates.alias("estimates"))
        .filter(col("delay_count") > 0)
        .withColumns(
            {
                f"p{percent}": col("estimates")[index]
                for index, percent in enumerate(percents)
            }
        )
        .drop("estimates")
    )

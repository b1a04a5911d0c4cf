"""Reports by department. Incidents belong to their reporter's department, and names are not normalised."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, to_date, when

from wardlens import rules
from wardlens.functions.ratios import percentage, scaled_ratio
from wardlens.operators.joins import lookup_join
from wardlens.operators.summaries import conditional_counts, find_spikes


def aggregate_by_department(
    df: DataFrame,
    staff: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    id_col: str = "incident_id",
) -> DataFrame:
    """Aggregate additive measures by `department` and `group_cols`. Rows without a department are grouped under null.

    Few rows share a staff member and day, so pre-aggregating would gain little. Join first and aggregate once.
    """
    with_department = lookup_join(
        df, staff.select("staff_id", "department"), "staff_id", id_col
    )
    return with_department.groupBy("department", *group_cols).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def department_totals(incidents: DataFrame, staff: DataFrame) -> DataFrame:
    """Count staff and incidents by severity for each department, including null. Four reports share this join."""
    severity = col("severity")
    severity_conditions = {
        level: severity == level for level in rules.SEVERITIES.standard
    } | {"unknown": severity.isNull()}
    counts_by_staff = incidents.groupBy("staff_id").agg(
        count("*").alias("total_incidents"), *conditional_counts(severity_conditions)
    )
    staff_departments = staff.select(
        "staff_id", "department", lit(True).alias("on_staff")
    )
    return (
        counts_by_staff.join(staff_departments, "staff_id", "full")
        .groupBy("department")
        .agg(
            count("on_staff").alias("total_staff"),
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("total_incidents", *severity_conditions)
            ),
        )
    )


def linkage(totals: DataFrame) -> DataFrame:
    """Return the count and percentage of all incidents that are linked to a department."""
    linked_count = when(col("department").isNotNull(), col("total_incidents"))
    return (
        totals.agg(
            F.sum(linked_count).alias("linked_to_department"),
            F.sum("total_incidents").alias("total_incidents"),
        )
        .fillna(0)
        .withColumn(
            "linked_pct",
            percentage(col("linked_to_department"), col("total_incidents")),
        )
    )


def severity_spread(totals: DataFrame) -> DataFrame:
    """Return counts by severity for each department with incidents, highest total first."""
    return (
        _filter_reporting_departments(totals)
        .drop("total_staff")
        .orderBy(desc("total_incidents"), "department")
    )


def severe_ratio(totals: DataFrame) -> DataFrame:
    """Rank departments by their share of severe incidents. The denominator includes incidents with null severity."""
    severe_count = sum(col(level) for level in rules.SEVERE)
    return (
        _filter_reporting_departments(totals)
        .select(
            "department",
            "total_incidents",
            severe_count.alias("high_critical_count"),
            percentage(severe_count, col("total_incidents")).alias(
                "severity_ratio_pct"
            ),
        )
        .orderBy(desc("severity_ratio_pct"), "department")
    )


def under_reporting(totals: DataFrame) -> DataFrame:
    """Return each department's incidents per staff member, lowest first, and the unweighted mean of the rounded ratios."""
    with_ratio = totals.dropna(subset="department").withColumn(
        "hundredths", scaled_ratio(col("total_incidents"), col("total_staff"), 100)
    )
    mean = with_ratio.agg(scaled_ratio(F.sum("hundredths"), count("*"), 1)).scalar()
    return with_ratio.select(
        "department",
        col("total_incidents").alias("incident_count"),
        "total_staff",
        (col("hundredths") / 100).alias("incidents_per_staff"),
        (mean / 100).alias("avg_incidents_per_staff"),
    ).orderBy("incidents_per_staff", "department")


def daily_spikes(incidents: DataFrame, staff: DataFrame) -> DataFrame:
    """Return the days on which a department's count exceeded the spike percentile of its own daily counts."""
    with_date = incidents.withColumn("incident_date", to_date("event_ts"))
    daily_counts = aggregate_by_department(
        with_date, staff, ["incident_date"], {"incident_count": count("incident_date")}
    )
    valid_counts = daily_counts.filter(
        col("department").isNotNull() & (col("incident_count") > 0)
    )
    spikes = find_spikes(
        valid_counts, "incident_count", rules.SPIKE_PERCENTILE, per="department"
    )
    return spikes.withColumnsRenamed({"mean": "avg_daily", "threshold": "p95"})


def _filter_reporting_departments(totals: DataFrame) -> DataFrame:
    return totals.filter(col("department").isNotNull() & (col("total_incidents") > 0))

"""Monthly scorecard for each department."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile

from wardlens.functions.times import month_start
from wardlens.operators.joins import lookup_join
from wardlens.reports.followup import with_action_totals
from wardlens.rules import SEVERE


def monthly_scorecard(
    incidents: DataFrame, actions: DataFrame, staff: DataFrame
) -> DataFrame:
    """Aggregate volume, severity, duplicate, follow-up and median delay metrics per department and event month.

    `incidents` must already have duplicates flagged. The median is exact and is computed from a histogram of delays.
    """
    metrics = {
        "incident_count": count("*"),
        "severe_count": count_if(col("severity").isin(*SEVERE)),
        "duplicate_count": count_if("suspected_duplicate"),
        "with_action_count": count_if(col("action_count") > 0),
        "overdue_action_count": F.sum("overdue_count"),
    }
    with_month_df = incidents.dropna(subset=["event_ts", "staff_id"]).withColumn(
        "event_month", month_start(col("event_ts"))
    )
    with_department_df = lookup_join(
        with_month_df,
        staff.select("staff_id", "department").dropna(),
        "staff_id",
        "incident_id",
        "inner",
    )
    return (
        with_action_totals(with_department_df, actions)
        .groupBy("department", "event_month", "delay_days")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy("department", "event_month")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            percentile("delay_days", 0.5, col("incident_count")).alias("median_delay"),
        )
    )

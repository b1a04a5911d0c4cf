"""Reports on incident follow-up coverage and on-time completion of actions."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    stack,
    struct,
    to_date,
    unix_date,
    when,
)

from wardlens import rules
from wardlens.functions.ratios import percentage
from wardlens.functions.times import days_until
from wardlens.operators.joins import lookup_join
from wardlens.operators.summaries import conditional_counts, shares
from wardlens.reports.departments import aggregate_by_department
from wardlens.sources.scratch import materialize


def with_action_totals(incidents: DataFrame, actions: DataFrame) -> DataFrame:
    """Add action counts and a closure date to each incident. Actions are aggregated first to avoid join fan-out."""
    totals = actions.groupBy("incident_id").agg(
        count("*").alias("action_count"),
        count_if(col("status") == rules.DONE).alias("done_count"),
        count_if(col("overdue_status") == rules.OVERDUE).alias("overdue_count"),
        when(count("completed_date") == count("*"), F.max("completed_date")).alias(
            "closed_on"
        ),
    )
    count_cols = ("action_count", "done_count", "overdue_count")
    return incidents.join(totals, "incident_id", "left").withColumns(
        {c: coalesce(c, lit(0)) for c in count_cols}
    )


def coverage_totals(incidents: DataFrame, actions: DataFrame) -> DataFrame:
    """Return a single row of follow-up counts. Both coverage reports share this join."""
    is_severe = col("severity").isin(*rules.SEVERE)
    has_actions = col("action_count") > 0
    return with_action_totals(incidents, actions).agg(
        count("*").alias("total_incidents"),
        *conditional_counts(
            {
                "incidents_with_actions": has_actions,
                "total_high_critical": is_severe,
                "with_action_count": is_severe & has_actions,
            }
        ),
    )


def coverage(totals: DataFrame) -> DataFrame:
    """Return the counts of incidents with and without an action of any status."""
    total = col("total_incidents")
    with_actions = col("incidents_with_actions")
    return totals.select(
        total,
        with_actions,
        (total - with_actions).alias("incidents_without_actions"),
        percentage(with_actions, total).alias("pct_with_actions"),
    )


def severe_coverage(totals: DataFrame) -> DataFrame:
    """Return the count and percentage of severe incidents that have an action of any status."""
    severe_total = col("total_high_critical")
    with_actions = col("with_action_count")
    return totals.select(
        severe_total,
        with_actions,
        percentage(with_actions, severe_total).alias("with_action_pct"),
    )


def completion_rate(actions: DataFrame) -> DataFrame:
    """Count actions by status and compute the completion rate. The rate excludes actions with unknown status."""
    statuses = {
        "completed": rules.DONE,
        "pending": rules.PENDING,
        "unknown": rules.UNKNOWN,
    }
    counts = actions.agg(
        count("*").alias("total_actions"),
        *conditional_counts(
            {name: col("status") == status for name, status in statuses.items()}
        ),
    )
    completed = col("completed")
    return counts.withColumn(
        "completion_rate_pct", percentage(completed, completed + col("pending"))
    )


def deadline_share(actions: DataFrame) -> DataFrame:
    """Return the count and percentage of actions by deadline class, largest class first."""
    return shares(actions, "overdue_status", "action_count", "percentage")


def known_deadline_share(actions: DataFrame) -> DataFrame:
    """Return action shares by deadline class, excluding indeterminate actions from the output and the denominator."""
    return shares(
        actions,
        "overdue_status",
        "action_count",
        "percentage",
        leave_out=rules.INDETERMINATE,
    )


def incident_summary(incidents: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each incident's follow-up state and, once closed, the days from its report to its last completed action."""
    state = (
        when(col("action_count") == 0, "none")
        .when(col("done_count") == col("action_count"), "closed")
        .when(col("overdue_count") > 0, "overdue")
        .otherwise("open")
    )
    return with_action_totals(incidents, actions).select(
        "incident_id",
        "severity",
        "action_count",
        "done_count",
        "overdue_count",
        state.alias("followup_state"),
        days_until(to_date("reported_ts"), col("closed_on")).alias("days_to_close"),
    )


def recurrence(
    incidents: DataFrame, actions: DataFrame, window_days: int = 90
) -> DataFrame:
    """For each incident with all actions completed, count similar incidents within `window_days` before and after closure.

    Similar incidents have the same location and category. Both counts exclude the incident itself and any incident on
    the closure date. To avoid a pairwise self-join, incidents are aggregated per day and counted with range windows.
    """
    group_cols = ["location_id", "category"]
    day = col("day")
    incident_days = incidents.select(
        "incident_id", *group_cols, unix_date(to_date("event_ts")).alias("own_day")
    )
    with_closure = materialize(
        with_action_totals(incident_days, actions).select(
            *incident_days.columns, "closed_on"
        )
    ).dropna(subset=group_cols)
    closed = with_closure.dropna(subset="closed_on").withColumn(
        "day", unix_date("closed_on")
    )

    event_and_closure_days = stack(
        lit(2), "own_day", lit(1), unix_date("closed_on"), lit(0)
    ).alias("day", "events")
    daily_counts = (
        with_closure.select(*group_cols, event_and_closure_days)
        .dropna()
        .groupBy(*group_cols, day)
        .agg(F.sum("events").alias("events"))
    )
    day_window = Window.partitionBy(*group_cols).orderBy(day)
    later_days_window = (
        Window.partitionBy(*group_cols)
        .orderBy(day.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_events = col("events") > 0
    rolling_counts = daily_counts.withColumn(
        "then", F.min(when(has_events, day)).over(later_days_window)
    ).select(
        *group_cols,
        day,
        F.sum("events").over(day_window.rangeBetween(-window_days, -1)).alias("before"),
        F.sum("events").over(day_window.rangeBetween(1, window_days)).alias("after"),
        F.min(when(has_events, struct(day, "events", "then")))
        .over(later_days_window)
        .alias("next"),
    )

    def count_excluding_self(count_col: str, own_day_offset: Column) -> Column:
        return coalesce(count_col, lit(0)) - own_day_offset.between(
            1, window_days
        ).eqNullSafe(True).cast("int")

    next_is_self = (col("next.day") == col("own_day")) & (col("next.events") == 1)
    return lookup_join(
        closed, rolling_counts, [*group_cols, "day"], "incident_id"
    ).select(
        "incident_id",
        *group_cols,
        col("closed_on").alias("closed_date"),
        count_excluding_self("before", day - col("own_day")).alias("before_count"),
        count_excluding_self("after", col("own_day") - day).alias("after_count"),
        (when(next_is_self, col("next.then")).otherwise(col("next.day")) - day).alias(
            "days_to_recurrence"
        ),
    )


def assignee_workload(actions: DataFrame, staff: DataFrame, as_of: date) -> DataFrame:
    """Return the pending count, overdue count and maximum days overdue for each staff member with pending actions."""
    is_overdue = col("overdue_status") == rules.OVERDUE
    return (
        actions.filter(col("status") == rules.PENDING)
        .groupBy("staff_id")
        .agg(
            count("*").alias("pending_count"),
            count_if(is_overdue).alias("overdue_count"),
            F.max(when(is_overdue, datediff(lit(as_of), "due_date"))).alias(
                "most_days_overdue"
            ),
        )
        .join(staff.select("staff_id", "department"), "staff_id")
    )


def overdue_backlog(
    actions: DataFrame, staff: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count overdue actions per assignee department for each day from `first_day` to `last_day`.

    An action enters the backlog the day after it is due and leaves the day after it is completed. The backlog is a
    running total of these +1/-1 deltas, which avoids exploding each action into one row per day.
    """
    due = col("due_date")
    completed = col("completed_date")
    ever_overdue = actions.filter(
        due.isNotNull() & ((col("status") == rules.PENDING) | (completed > due))
    )
    entry_and_exit = stack(lit(2), due, lit(1), completed, lit(-1)).alias(
        "day", "change"
    )
    deltas = (
        ever_overdue.select("action_id", "staff_id", entry_and_exit)
        .filter(col("day") < lit(last_day))
        .withColumn("backlog_date", greatest(date_add("day", 1), lit(first_day)))
    )
    daily_deltas = aggregate_by_department(
        deltas, staff, ["backlog_date"], {"change": F.sum("change")}, "action_id"
    )
    departments = staff.select("department").dropna().distinct()
    date_spine = departments.withColumn(
        "backlog_date", explode(sequence(lit(first_day), lit(last_day)))
    )
    running_total = F.sum("change").over(
        Window.partitionBy("department").orderBy("backlog_date")
    )
    return date_spine.join(daily_deltas, ["department", "backlog_date"], "left").select(
        "department",
        "backlog_date",
        coalesce(running_total, lit(0)).alias("overdue_count"),
    )

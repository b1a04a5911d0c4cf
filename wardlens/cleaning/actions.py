"""Clean follow-up actions: parse dates, reconcile status, derive overdue status and flag orphans."""

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from wardlens import rules
from wardlens.functions.times import date_flag, date_or_today, parse_date
from wardlens.operators.joins import with_exists_flag


def standardize_actions(raw_actions: DataFrame, as_of: date | None = None) -> DataFrame:
    """Apply the row-level cleaning rules to raw actions, evaluating deadlines at `as_of` (default: today)."""
    raw_status = col("status")
    status = (
        when(col("completed_date").isNotNull() | (raw_status == rules.DONE), rules.DONE)
        .when(raw_status.isin(*rules.PENDING_ALIASES), rules.PENDING)
        .otherwise(rules.UNKNOWN)
    )
    return (
        raw_actions.withColumnRenamed("assigned_staff_id", "staff_id")
        .withColumns(_date_columns())
        .withColumn("status", status)
        .withColumn("overdue_status", classify_deadline(as_of))
    )


def classify_deadline(as_of: date | None = None) -> Column:
    """Classify a clean action by comparing its due date with its completion date if done, or `as_of` if pending."""
    is_done = col("status") == rules.DONE
    is_pending = col("status") == rules.PENDING
    reference_date = when(is_done, col("completed_date")).when(
        is_pending, date_or_today(as_of)
    )
    is_past_due = reference_date > col("due_date")
    return (
        when(is_past_due.isNull(), rules.INDETERMINATE)
        .when(~is_past_due, rules.ON_TIME)
        .when(is_done, rules.LATE_COMPLETED)
        .otherwise(rules.OVERDUE)
    )


def flag_orphans(actions: DataFrame, incidents: DataFrame) -> DataFrame:
    """Set `orphan_flag` on actions whose `incident_id` is null or has no match in `incidents`."""
    flagged = with_exists_flag(
        actions, incidents, "incident_id", row_id="action_id", name="_has_incident"
    )
    return flagged.withColumn("orphan_flag", ~col("_has_incident")).drop(
        "_has_incident"
    )


def clean_actions(
    raw_actions: DataFrame, incidents: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Standardize raw actions and flag orphans."""
    return flag_orphans(standardize_actions(raw_actions, as_of), incidents)


@cache
def _date_columns() -> dict[str, Column]:
    raw_due = col("due_date")
    raw_completed = col("completed_on")
    return {
        "due_date": parse_date(raw_due),
        "due_date_flag": date_flag(raw_due),
        "completed_date": parse_date(raw_completed),
        "completed_date_flag": date_flag(raw_completed),
    }

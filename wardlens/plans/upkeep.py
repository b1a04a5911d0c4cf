"""Incremental maintenance of derived data between full refreshes. Only changed data is recomputed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    datediff,
    explode,
    lit,
    to_date,
    when,
)

from wardlens.cleaning.actions import classify_deadline
from wardlens.duplicates.marks import (
    MATCH_COLUMNS,
    find_affected_reports,
    with_duplicate_marks,
)
from wardlens.functions.times import date_or_today, parse_time
from wardlens.operators.constraints import validate
from wardlens.operators.joins import prefilter_by_keys
from wardlens.plans.feeds import (
    ACTION_CHANGES,
    INCIDENT_CHANGES,
    TRACKED_ACTIONS,
    TRACKED_INCIDENTS,
    VERSION_COLUMNS,
    merge_actions,
    merge_incidents,
)
from wardlens.plans.integrity import write_orphan_references
from wardlens.plans.publish import write_reports_and_audits
from wardlens.rules import PENDING
from wardlens.session import map_concurrently
from wardlens.sources.scratch import materialize, scratch_scope
from wardlens.sources.tables import (
    DUPLICATE_COLUMNS,
    INCIDENTS,
    LOCATIONS,
    PREPARED_PATIENTS,
    Table,
)
from wardlens.sources.warehouse import Warehouse

DAILY_COUNTS = Table(
    "report_daily_counts",
    "incident_date date, incident_count bigint",
    key=("incident_date",),
)


def apply_feeds(
    warehouse: Warehouse,
    incident_messages: DataFrame,
    action_messages: DataFrame,
    as_of: date | None = None,
) -> None:
    """Apply a batch from both change feeds to a previously refreshed warehouse and republish all outputs.

    The resulting tables and reports match a full refresh of the updated records. A key or allowed-value violation
    aborts the run before anything is published. After a failure, retry with the same messages.
    """
    with scratch_scope(warehouse.spark):
        incident_changes = INCIDENT_CHANGES.accept(warehouse, incident_messages)
        INCIDENT_CHANGES.merge_raw(warehouse, incident_changes)
        merge_and_reflag_duplicates(
            warehouse,
            incident_changes,
            warehouse.read(PREPARED_PATIENTS),
            warehouse.read(LOCATIONS),
        )

        action_changes = ACTION_CHANGES.accept(warehouse, action_messages)
        ACTION_CHANGES.merge_raw(warehouse, action_changes)
        merge_actions(
            warehouse,
            action_changes,
            warehouse.read(INCIDENTS),
            warehouse.read(INCIDENT_CHANGES.journal),
            as_of,
        )
        republish(warehouse)


def republish(warehouse: Warehouse) -> None:
    """Validate the stored clean tables, write their orphan references, and republish all reports and audits."""
    clean_tables = (TRACKED_INCIDENTS, TRACKED_ACTIONS)
    # Publishing reads the clean tables many times, so compact them once up front.
    map_concurrently(warehouse.spark, warehouse.compact, clean_tables)
    map_concurrently(
        warehouse.spark,
        lambda table: validate(table, warehouse.read(table)),
        clean_tables,
    )
    map_concurrently(
        warehouse.spark,
        lambda table: write_orphan_references(warehouse, table, tables=warehouse),
        clean_tables,
    )
    write_reports_and_audits(warehouse)


def update_deadline_classes(
    warehouse: Warehouse, as_of: date | None = None
) -> DataFrame:
    """Reclassify stored pending actions for a new as-of date and return those whose deadline class changed."""
    changed = (
        warehouse.read(TRACKED_ACTIONS)
        .filter(col("status") == PENDING)
        .withColumns(
            {
                "old_overdue_status": col("overdue_status"),
                "overdue_status": classify_deadline(as_of),
            }
        )
        .filter(col("overdue_status") != col("old_overdue_status"))
    )
    warehouse.merge(TRACKED_ACTIONS, changed)
    return changed.select(
        "action_id",
        "incident_id",
        "staff_id",
        "due_date",
        "old_overdue_status",
        col("overdue_status").alias("new_overdue_status"),
        datediff(date_or_today(as_of), "due_date").alias("days_overdue"),
    )


def merge_and_reflag_duplicates(
    warehouse: Warehouse,
    accepted_changes: DataFrame,
    patients: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Merge accepted incident messages, update the stored duplicate flags, and return the flag changes.

    A flag can only change for a patient who now has a merged report or a report that references one. Flags are
    recomputed only for those patients' affected reports, and full rows are fetched only where the flag changed.
    """
    duplicate_of_col = "duplicate_of_incident_id"
    before_merge = warehouse.read(INCIDENTS)
    merge_incidents(warehouse, accepted_changes, patients, locations)
    after_merge = warehouse.read(TRACKED_INCIDENTS)

    merged_ids = accepted_changes.select("incident_id")
    own_and_referenced_ids = array_compact(array("incident_id", duplicate_of_col))
    references = after_merge.select(
        "patient_id", explode(own_and_referenced_ids).alias("incident_id")
    )
    affected_keys = materialize(
        prefilter_by_keys(references, merged_ids, "incident_id").join(
            merged_ids, "incident_id", "left_semi"
        )
    )
    affected_reports = warehouse.read_subset(
        INCIDENTS,
        lambda df: find_affected_reports(
            prefilter_by_keys(df, affected_keys, "patient_id"), affected_keys
        ),
    )
    reflagged = with_duplicate_marks(
        materialize(
            affected_reports.select(
                *MATCH_COLUMNS, col(duplicate_of_col).alias("stored_pointer")
            )
        )
    )
    is_changed = ~col(duplicate_of_col).eqNullSafe(col("stored_pointer"))
    changed_flags = materialize(
        reflagged.filter(is_changed).select("incident_id", *DUPLICATE_COLUMNS)
    )
    without_flags = prefilter_by_keys(
        after_merge.drop(*DUPLICATE_COLUMNS), changed_flags, "incident_id"
    )
    warehouse.merge(TRACKED_INCIDENTS, without_flags.join(changed_flags, "incident_id"))

    old = col("old_duplicate_of")
    new = col("new_duplicate_of")
    updated_ids = merged_ids.union(changed_flags.select("incident_id"))
    return (
        before_merge.join(updated_ids, "incident_id", "left_semi")
        .select("incident_id", col(duplicate_of_col).alias("old_duplicate_of"))
        .join(
            changed_flags.select(
                "incident_id", col(duplicate_of_col).alias("new_duplicate_of")
            ),
            "incident_id",
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .withColumn(
            "change_type",
            when(old.isNull(), "marked")
            .when(new.isNull(), "unmarked")
            .otherwise("repointed"),
        )
    )


def restate_counts_from_feed(
    warehouse: Warehouse, reports: DataFrame, messages: DataFrame
) -> DataFrame:
    """Restate the daily counts published from the raw `reports` and return the days that changed.

    `messages` must contain the entire feed since those reports. Each report in the feed is subtracted from its
    original date and, unless withdrawn, added to its latest date. These deltas are applied to the originally
    published counts, so the operation is idempotent.
    """
    latest_changes = INCIDENT_CHANGES.winners(
        messages.select("incident_id", *VERSION_COLUMNS, "withdrawn", "event_ts")
    )
    incident_date = to_date(parse_time(col("event_ts"))).alias("incident_date")
    decrements = reports.join(latest_changes, "incident_id", "left_semi").select(
        incident_date, lit(-1).alias("incident_count")
    )
    increments = latest_changes.filter("NOT withdrawn").select(
        incident_date, lit(1).alias("incident_count")
    )
    restated = (
        warehouse.read_as_replaced(DAILY_COUNTS)
        .unionByName(decrements)
        .unionByName(increments)
        .dropna()
        .groupBy("incident_date")
        .agg(F.sum("incident_count").alias("new_count"))
    )
    stored = warehouse.read(DAILY_COUNTS).withColumnRenamed(
        "incident_count", "old_count"
    )
    changed = materialize(
        stored.join(restated, "incident_date", "full")
        .fillna(0)
        .withColumn("count_change", col("new_count") - col("old_count"))
        .filter(col("count_change") != 0)
    )
    updates = changed.withColumns(
        {"incident_count": col("new_count"), "emptied": col("new_count") == 0}
    )
    warehouse.merge(DAILY_COUNTS, updates, remove_if="emptied")
    return changed

"""Streaming jobs for the change feeds, where messages may arrive out of order and more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from wardlens import rules
from wardlens.cleaning.actions import standardize_actions
from wardlens.cleaning.incidents import standardize_incidents
from wardlens.operators.joins import lookup_join
from wardlens.operators.sequences import KeyedSequences
from wardlens.plans.feeds import INCIDENT_CHANGES, TRACKED_RAW_INCIDENTS
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import Table
from wardlens.sources.warehouse import Warehouse
from wardlens.streaming.sinks import maintain_incremental_view, write_batches

FEED_QUALITY = Table(
    "live_feed_quality",
    "received_date date, delivery_count bigint, message_count bigint, late_count bigint, keyless_count bigint, "
    "withdrawn_count bigint, no_event_time bigint, non_standard_category bigint",
    key=("received_date",),
    bucket_by=("received_date",),
)
WATCH_LIST = Table(
    "live_severe_followup",
    "incident_id bigint, flagged_at timestamp_ntz, first_action_at timestamp_ntz, followed_up boolean",
    key=("incident_id",),
    bucket_by=("incident_id",),
)
STATUS_CHANGES = Table(
    "live_status_changes",
    "message_id bigint, action_id bigint, changed_at timestamp_ntz, old_status string, new_status string",
    key=("action_id", "message_id"),
    bucket_by=("action_id",),
)

_FEED_QUALITY_HISTORY = Table(
    "live_feed_quality_history",
    "message_id bigint, received_date date, deliveries bigint, late_count boolean, keyless_count boolean, "
    "withdrawn_count boolean, no_event_time boolean, non_standard_category boolean",
    key=("message_id",),
    bucket_by=("received_date",),
)
_FOLLOWUP_HISTORY = Table(
    "live_severe_followup_history",
    "incident_id bigint, is_action boolean, changed_at timestamp_ntz",
    key=("incident_id", "is_action", "changed_at"),
    bucket_by=("incident_id",),
)
_STATUS_HISTORY = Table(
    "live_status_changes_history",
    "message_id bigint, action_id bigint, changed_at timestamp_ntz, first_status string, new_status string",
    key=("message_id",),
    bucket_by=("action_id",),
)
_INITIAL_STATUSES = Table(
    "live_status_changes_start",
    "action_id bigint, first_status string",
    bucket_by=("action_id",),
)


def merge_raw_incidents(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Apply each micro-batch of incident messages to the raw incident table as upserts and deletes.

    The change feed's own steps handle compaction of that table, the journal and the quarantine table.
    """

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        INCIDENT_CHANGES.merge_raw(
            warehouse, INCIDENT_CHANGES.accept(warehouse, batch_df, batch_label)
        )

    return write_batches(messages, warehouse, TRACKED_RAW_INCIDENTS, merge_batch)


def monitor_quality(
    messages: DataFrame, warehouse: Warehouse, late_hours: int = 24
) -> DataStreamWriter:
    """Maintain `FEED_QUALITY` metrics by received date. All counts except `delivery_count` deduplicate messages."""
    is_active = ~col("withdrawn")
    quality_flags = {
        "late_count": col("received_at")
        > col("changed_at") + make_dt_interval(hours=lit(late_hours)),
        "keyless_count": isnull("incident_id"),
        "withdrawn_count": col("withdrawn"),
        "no_event_time": is_active & isnull("event_ts"),
        "non_standard_category": is_active
        & (col("category_flag") == rules.NON_STANDARD),
    }
    message_columns = ["message_id", "received_date", *quality_flags]

    def aggregate_daily_metrics(history_df: DataFrame) -> DataFrame:
        deduplicated_df = history_df.groupBy(*message_columns).agg(
            F.sum("deliveries").alias("deliveries")
        )
        return deduplicated_df.groupBy("received_date").agg(
            F.sum("deliveries").alias("delivery_count"),
            count("*").alias("message_count"),
            *(count_if(name).alias(name) for name in quality_flags),
        )

    flagged_df = standardize_incidents(messages).withColumns(
        {"received_date": to_date("received_at"), **quality_flags}
    )
    return maintain_incremental_view(
        flagged_df.select(*message_columns),
        warehouse,
        condense=lambda batch_df: batch_df.groupBy(*message_columns).agg(
            count("*").alias("deliveries")
        ),
        history=_FEED_QUALITY_HISTORY,
        per=["received_date"],
        derive=aggregate_daily_metrics,
        result=FEED_QUALITY,
    )


def watch_severe_incidents(
    incident_messages: DataFrame,
    action_messages: DataFrame,
    warehouse: Warehouse,
    within_days: int = 7,
) -> DataStreamWriter:
    """Maintain `WATCH_LIST`: when each incident was first rated severe, and its first action within `within_days`.

    A late message can move the first rating and its follow-up window earlier, so all action timestamps are retained.
    """
    severe_df = standardize_incidents(incident_messages).filter(
        col("severity").isin(*rules.SEVERE)
    )

    def extract_events(messages: DataFrame, is_action: bool) -> DataFrame:
        active_df = messages.filter("NOT withdrawn AND incident_id IS NOT NULL")
        return active_df.select(
            "incident_id", lit(is_action).alias("is_action"), "changed_at"
        )

    def build_watch_list(history_df: DataFrame) -> DataFrame:
        flagged_df = (
            history_df.filter("NOT is_action")
            .groupBy("incident_id")
            .agg(F.min("changed_at").alias("flagged_at"))
        )
        deadline = col("flagged_at") + make_dt_interval(days=lit(within_days))
        first_actions_df = (
            lookup_join(
                history_df.filter("is_action"),
                flagged_df,
                "incident_id",
                row_id="changed_at",
                how="inner",
            )
            .filter(col("changed_at").between(col("flagged_at"), deadline))
            .groupBy("incident_id")
            .agg(F.min("changed_at").alias("first_action_at"))
        )
        return flagged_df.join(first_actions_df, "incident_id", "left").withColumn(
            "followed_up", isnotnull("first_action_at")
        )

    return maintain_incremental_view(
        extract_events(severe_df, False).unionByName(
            extract_events(action_messages, True)
        ),
        warehouse,
        condense=lambda batch_df: batch_df.distinct(),
        history=_FOLLOWUP_HISTORY,
        per=["incident_id"],
        derive=build_watch_list,
        result=WATCH_LIST,
    )


def track_status_changes(
    messages: DataFrame, warehouse: Warehouse, actions: DataFrame
) -> DataStreamWriter:
    """Maintain `STATUS_CHANGES`: the messages whose status differs from the action's previous status.

    The cleaned `actions` supply the status before each action's first message and are read only on the job's first run
    in a warehouse. Messages are ordered by change time, so a late message can insert, update or delete adjacent rows.
    """
    if not warehouse.location(_INITIAL_STATUSES.name):
        warehouse.replace(
            _INITIAL_STATUSES, actions.withColumnRenamed("status", "first_status")
        )
    warehouse.tidy(_INITIAL_STATUSES)
    status = when(col("withdrawn"), "withdrawn").otherwise(col("status"))
    statuses_df = standardize_actions(messages.dropna(subset="action_id")).select(
        "message_id", "action_id", "changed_at", status.alias("new_status")
    )

    def add_initial_status(batch_df: DataFrame) -> DataFrame:
        return lookup_join(
            batch_df.distinct(),
            warehouse.read_subset(_INITIAL_STATUSES, near=batch_df),
            "action_id",
            "message_id",
        )

    def detect_status_changes(history_df: DataFrame) -> DataFrame:
        sequences = KeyedSequences(
            materialize(history_df.distinct()),
            "action_id",
            ["changed_at", "message_id"],
        )
        return (
            sequences.with_history(carry=["new_status"])
            .withColumn("old_status", coalesce("previous.new_status", "first_status"))
            .filter(~col("old_status").eqNullSafe(col("new_status")))
        )

    return maintain_incremental_view(
        statuses_df,
        warehouse,
        condense=add_initial_status,
        history=_STATUS_HISTORY,
        per=["action_id"],
        derive=detect_status_changes,
        result=STATUS_CHANGES,
    )

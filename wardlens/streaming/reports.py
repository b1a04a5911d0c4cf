"""Streaming jobs for newly submitted raw reports. Each incident appears in the input stream exactly once."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    hour,
    isnull,
    lit,
    make_dt_interval,
    struct,
    to_date,
)
from pyspark.sql.streaming import DataStreamWriter

from wardlens.cleaning.incidents import (
    link_locations,
    link_patients,
    standardize_incidents,
)
from wardlens.duplicates.marks import (
    MATCH_COLUMNS,
    find_affected_reports,
    with_duplicate_marks,
)
from wardlens.functions.times import month_start
from wardlens.operators.changes import diff_by_key
from wardlens.rules import SEVERE
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import DUPLICATE_COLUMNS, INCIDENTS, Table
from wardlens.sources.warehouse import Warehouse
from wardlens.streaming.sinks import write_batches

LIVE_INCIDENTS = INCIDENTS.without(DUPLICATE_COLUMNS, name="live_incident")
LIVE_COUNTS = Table(
    "live_daily_counts",
    "incident_date date, category string, incident_count bigint, severe_count bigint",
    key=("incident_date", "category"),
)
LIVE_DUPLICATE_FLAGS = Table(
    "live_duplicate_marks",
    "incident_id bigint, patient_id bigint, location_id bigint, category string, event_ts timestamp_ntz, "
    "duplicate_of_incident_id bigint",
    key=("incident_id",),
    bucket_by=("patient_id",),
)
LIVE_BURSTS = Table(
    "live_location_bursts",
    "location_id bigint, category string, first_event_ts timestamp_ntz, last_event_ts timestamp_ntz, "
    "incident_count bigint",
    key=("location_id", "category", "first_event_ts"),
)

# All runs, including those below the burst threshold, with the label of the batch that last updated each.
_LOCATION_RUNS = replace(
    LIVE_BURSTS.extended("batch string", "live_location_runs"),
    bucket_by=("location_id", "category"),
)


def clean_reports(
    reports: DataFrame, warehouse: Warehouse, patients: DataFrame, locations: DataFrame
) -> DataStreamWriter:
    """Clean and link reports as they arrive, appending them to `LIVE_INCIDENTS`."""

    def append_batch(batch_df: DataFrame, batch_label: str) -> None:
        warehouse.append(
            LIVE_INCIDENTS,
            link_locations(link_patients(batch_df, patients), locations),
            batch_label,
        )

    standardized_df = standardize_incidents(reports).drop(
        "description", "reported_by_raw", "says_no_harm"
    )
    return write_batches(
        standardized_df,
        warehouse,
        LIVE_INCIDENTS,
        append_batch,
        compacting=[LIVE_INCIDENTS],
    )


def count_reports(reports: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `LIVE_COUNTS` by event date and category. State is one row per group, so it needs no eviction."""
    is_severe = col("severity").isin(*SEVERE)
    counts_df = (
        standardize_incidents(reports)
        .groupBy(to_date("event_ts").alias("incident_date"), "category")
        .agg(
            count("event_ts").alias("incident_count"),
            count_if(is_severe).alias("severe_count"),
        )
        .filter(col("incident_count") > 0)
    )

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        warehouse.merge(LIVE_COUNTS, batch_df)

    return write_batches(
        counts_df, warehouse, LIVE_COUNTS, upsert_batch, compacting=[LIVE_COUNTS]
    )


def mark_duplicates(
    reports: DataFrame, warehouse: Warehouse, patients: DataFrame, locations: DataFrame
) -> DataStreamWriter:
    """Maintain `LIVE_DUPLICATE_FLAGS`: every report linked to a patient, with the incident it duplicates, if any.

    A new report can set or change an existing report's `duplicate_of_incident_id`. Each batch is compared only with
    the existing reports it can affect.
    """
    duplicate_of_column = "duplicate_of_incident_id"

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        linked_df = link_locations(link_patients(batch_df, patients), locations)
        incoming_df = materialize(linked_df.select(*MATCH_COLUMNS)).dropna(
            subset="patient_id"
        )
        existing_df = warehouse.read_subset(
            LIVE_DUPLICATE_FLAGS,
            lambda flags_df: find_affected_reports(flags_df, incoming_df),
            near=incoming_df,
        )
        # Deduplicate reports, since a batch replayed after a restart may already be stored.
        candidates_df = materialize(
            incoming_df.unionByName(
                existing_df.withColumn("stored", lit(True)), allowMissingColumns=True
            )
            .groupBy(*MATCH_COLUMNS)
            .agg(
                F.max("stored").alias("stored"),
                F.max(duplicate_of_column).alias("stored_pointer"),
            )
        )
        is_new_or_changed = isnull("stored") | ~col(duplicate_of_column).eqNullSafe(
            col("stored_pointer")
        )
        warehouse.merge(
            LIVE_DUPLICATE_FLAGS,
            with_duplicate_marks(candidates_df).filter(is_new_or_changed),
        )

    standardized_df = standardize_incidents(reports).select(
        *MATCH_COLUMNS, "patient_key_raw", "location_raw"
    )
    return write_batches(
        standardized_df,
        warehouse,
        LIVE_DUPLICATE_FLAGS,
        upsert_batch,
        compacting=[LIVE_DUPLICATE_FLAGS],
    )


def detect_bursts(
    reports: DataFrame,
    warehouse: Warehouse,
    locations: DataFrame,
    gap_hours: int = 2,
    min_incidents: int = 3,
) -> DataStreamWriter:
    """Maintain `LIVE_BURSTS`: runs of incidents with the same location and category, at most `gap_hours` apart.

    Incidents in the same tumbling window of `gap_hours` always belong to the same run, so each batch is pre-aggregated
    by window. This bounds the work per location by time range rather than incident volume. Only stored runs close to
    the batch's event times are sessionized again.
    """
    group_keys = ["location_id", "category"]
    first_ts = col("first_event_ts")
    last_ts = col("last_event_ts")
    gap = make_dt_interval(hours=lit(gap_hours))
    run_aggregates = [
        F.min(first_ts).alias("first_event_ts"),
        F.max(last_ts).alias("last_event_ts"),
        F.sum("incident_count").alias("incident_count"),
    ]

    def aggregate_by_window(batch_df: DataFrame) -> DataFrame:
        events_df = link_locations(batch_df, locations).selectExpr(
            *group_keys,
            "event_ts AS first_event_ts",
            "event_ts AS last_event_ts",
            "1 AS incident_count"
        )
        grouped = events_df.dropna().groupBy(
            *group_keys, to_date(first_ts), floor(hour(first_ts) / gap_hours)
        )
        return grouped.agg(*run_aggregates).select(LIVE_BURSTS.columns)

    def sessionize(intervals_df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy(*group_keys).orderBy(first_ts)
        run_cutoff = (
            F.max(last_ts).over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
            + gap
        )
        flagged_df = intervals_df.withColumn("after_gap", first_ts > run_cutoff)
        numbered_df = flagged_df.withColumn(
            "run", count_if("after_gap").over(window_spec)
        )
        return numbered_df.groupBy(*group_keys, "run").agg(*run_aggregates).drop("run")

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        incoming_df = materialize(aggregate_by_window(batch_df))
        monthly_groups = incoming_df.groupBy(
            struct(*group_keys).alias("place"), month_start(first_ts)
        )
        time_ranges_df = monthly_groups.agg(
            (F.min(first_ts) - gap).alias("since"),
            (F.max(last_ts) + gap).alias("until"),
        )
        overlaps = (
            (struct(*group_keys) == col("place"))
            & (last_ts >= col("since"))
            & (first_ts <= col("until"))
        )
        nearby_runs_df = materialize(
            warehouse.read_subset(
                _LOCATION_RUNS,
                lambda runs_df: runs_df.join(time_ranges_df, overlaps, "left_semi"),
                incoming_df,
            )
        )
        # Runs are written last, so a replayed batch has already been fully applied if any run carries its label.
        if not nearby_runs_df.filter(col("batch") == batch_label).isEmpty():
            return
        old_runs_df = nearby_runs_df.drop("batch")
        new_runs_df = materialize(sessionize(old_runs_df.unionByName(incoming_df)))
        is_burst = col("incident_count") >= min_incidents
        warehouse.merge(
            LIVE_BURSTS,
            diff_by_key(
                old_runs_df.filter(is_burst),
                new_runs_df.filter(is_burst),
                _LOCATION_RUNS.key,
            ),
            "removed",
        )
        warehouse.merge(
            _LOCATION_RUNS,
            diff_by_key(old_runs_df, new_runs_df, _LOCATION_RUNS.key).withColumn(
                "batch", lit(batch_label)
            ),
            "removed",
        )

    standardized_df = standardize_incidents(reports).select(
        "incident_id", *group_keys, "location_raw", "event_ts"
    )
    return write_batches(
        standardized_df,
        warehouse,
        LIVE_BURSTS,
        merge_batch,
        compacting=[LIVE_BURSTS, _LOCATION_RUNS],
    )

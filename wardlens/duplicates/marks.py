"""Detect and flag incident reports that probably describe the same event.

Two reports for the same patient match when at least two of these criteria hold: same location, same category, and
event dates within one day. Nulls never match.

Pairwise comparison is used only for patients with few reports. Two dates are within one day exactly when they share
a two-day window, and each date falls in two such windows. A report therefore belongs to at most five blocking groups
whose members all match each other, and every match falls within one of them. Linking those groups takes linear work
regardless of how many reports a patient has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, to_date, unix_date

from wardlens.operators.graph import sum_by_component, resolve_chains
from wardlens.operators.joins import lookup_join, sparse_join
from wardlens.operators.sequences import KeyedSequences
from wardlens.operators.skew import fits_broadcast, repartition_by_key
from wardlens.sources.scratch import materialize

MATCH_COLUMNS = ("incident_id", "patient_id", "location_id", "category", "event_ts")

# Up to this many reports per patient, pairwise comparison is cheaper than sorting into blocking groups.
SMALL_HISTORY_THRESHOLD = 64


def prepare_for_matching(incidents: DataFrame) -> DataFrame:
    """Select the match columns of incidents that have a patient. `day` is the event date in days since the epoch."""
    day = unix_date(to_date("event_ts")).alias("day")
    return incidents.dropna(subset="patient_id").select(
        "incident_id", "patient_id", "location_id", "category", day
    )


def build_match_edges(incidents: DataFrame) -> DataFrame:
    """Build edges that connect all matching reports, including one from each report to its next match by id."""
    location_key = {"location_id": col("location_id")}
    category_key = {"category": col("category")}
    date_keys = [{"span": col("day")}, {"span": col("day") - 1}]
    blocking_keys = [
        location_key | category_key,
        *(
            key | date_key
            for key in (location_key, category_key)
            for date_key in date_keys
        ),
    ]
    return KeyedSequences(
        prepare_for_matching(incidents), "patient_id", ["incident_id"]
    ).group_links(blocking_keys)


def compute_duplicate_pointers(incidents: DataFrame) -> DataFrame:
    """Return each report that has a higher-id match, with the lowest such id. Expects materialized input."""
    return (
        _find_pointer_candidates(incidents.select(*MATCH_COLUMNS))
        .groupBy(col("node").alias("incident_id"))
        .agg(
            F.min("patient_id").alias("patient_id"),
            F.min("target").alias("duplicate_of_incident_id"),
        )
    )


def with_duplicate_marks(incidents: DataFrame) -> DataFrame:
    """Recompute `suspected_duplicate` and `duplicate_of_incident_id` on materialized, cleaned incidents."""
    pointers = compute_duplicate_pointers(incidents).drop("patient_id")
    joined = sparse_join(
        incidents.drop("duplicate_of_incident_id"), pointers, "incident_id"
    )
    return joined.withColumn(
        "suspected_duplicate", col("duplicate_of_incident_id").isNotNull()
    )


def find_changed_pointers(marked_incidents: DataFrame) -> DataFrame:
    """Recompute pointers on materialized input and return `incident_id` and `new_pointer` for those that changed."""
    pointer = col("duplicate_of_incident_id")
    old_pointers = marked_incidents.filter(pointer.isNotNull()).select(
        "incident_id", pointer.alias("old_pointer")
    )
    new_pointers = compute_duplicate_pointers(marked_incidents).select(
        "incident_id", pointer.alias("new_pointer")
    )
    return (
        old_pointers.join(new_pointers, "incident_id", "full")
        .filter("NOT old_pointer <=> new_pointer")
        .drop("old_pointer")
    )


def build_duplicate_columns(pointer: Column) -> dict[str, Column]:
    """Build the `suspected_duplicate` and `duplicate_of_incident_id` expressions from a duplicate pointer."""
    return {
        "suspected_duplicate": pointer.isNotNull(),
        "duplicate_of_incident_id": pointer,
    }


def find_affected_reports(marked_incidents: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the reports whose duplicate flags may be affected by `changes`.

    `changes` holds the `incident_id`s added to or removed from each `patient_id`. A report whose pointer is below its
    patient's lowest changed id keeps that pointer and cannot become the target of a new one. New ids are usually the
    highest, so this prunes most rows even for patients with many reports.
    """
    pointer = col("duplicate_of_incident_id")
    min_changed_ids = changes.groupBy("patient_id").agg(
        F.min("incident_id").alias("floor")
    )
    candidates = lookup_join(
        marked_incidents, min_changed_ids, "patient_id", "incident_id", "inner"
    )
    return candidates.filter(pointer.isNull() | (pointer >= col("floor"))).drop("floor")


def resolve_chain_survivors(incidents: DataFrame) -> DataFrame:
    """Resolve each report to the surviving report at the end of its pointer chain, with the hop count."""
    edges = compute_duplicate_pointers(incidents).toDF("node", "patient_id", "target")
    survivors = resolve_chains(edges, near=["patient_id"]).withColumnRenamed(
        "node", "incident_id"
    )
    return incidents.join(survivors, "incident_id", "left").select(
        "incident_id",
        coalesce("target", "incident_id").alias("survivor_id"),
        coalesce("hops", lit(0)).alias("hop_count"),
    )


def cluster_reports(incidents: DataFrame) -> DataFrame:
    """Assign each report to its cluster: the connected component of its direct and transitive matches."""
    nodes = incidents.select(col("incident_id").alias("node"), lit(1).alias("reports"))
    components = sum_by_component(
        nodes, build_match_edges(incidents), near=["patient_id"]
    )
    return components.toDF("incident_id", "cluster_id", "cluster_size")


def _find_pointer_candidates(incidents: DataFrame) -> DataFrame:
    """Return edges from reports to higher-id matches, including the next match. Small inputs aren't worth splitting."""
    if fits_broadcast(incidents):
        return build_match_edges(incidents)
    with_patient = incidents.dropna(subset="patient_id")
    hot_patients = materialize(
        with_patient.groupBy("patient_id")
        .count()
        .filter(col("count") > SMALL_HISTORY_THRESHOLD)
        .drop("count")
    )
    small_histories, large_histories = (
        lookup_join(with_patient, hot_patients, "patient_id", "incident_id", how)
        for how in ("left_anti", "left_semi")
    )
    return _find_matching_pairs(small_histories).unionByName(
        build_match_edges(materialize(large_histories))
    )


def _find_matching_pairs(incidents: DataFrame) -> DataFrame:
    """Self-join to return every match as an edge to the higher id. The cost is quadratic in reports per patient."""
    reports = repartition_by_key(prepare_for_matching(incidents), "patient_id")
    same_patient, same_location, same_category = (
        expr(f"own.{name} = later.{name}")
        for name in ("patient_id", "location_id", "category")
    )
    within_one_day = F.abs(col("own.day") - col("later.day")) <= 1
    join_condition = (
        same_patient
        & expr("own.incident_id < later.incident_id")
        & (
            (same_location & same_category)
            | (within_one_day & (same_location | same_category))
        )
    )
    return (
        reports.alias("own")
        .join(reports.alias("later").hint("merge"), join_condition)
        .selectExpr(
            "own.patient_id", "own.incident_id AS node", "later.incident_id AS target"
        )
    )

"""Reports on patients and their incident histories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    stack,
    to_date,
    unix_date,
)

from wardlens.functions.times import month_start
from wardlens.operators.joins import prefilter_by_keys
from wardlens.operators.sequences import KeyedSequences
from wardlens.sources.scratch import materialize


def register_by_record_number(patients: DataFrame) -> DataFrame:
    """Sort all patients lexicographically by repaired medical record number (MRN), with nulls last."""
    # The patient id tie-breaker also limits skew by letting the sort split equal or null MRNs across tasks.
    return patients.orderBy(asc_nulls_last("mrn_v2"), "patient_id")


def suspected_duplicates(incidents: DataFrame, duplicate_links: DataFrame) -> DataFrame:
    """Return the reports flagged in the stored `duplicate_links` and the reports they reference, sorted by patient."""
    duplicate_of_col = "duplicate_of_incident_id"
    duplicate_and_original = stack(
        lit(2), "incident_id", duplicate_of_col, duplicate_of_col
    ).alias("incident_id", duplicate_of_col)
    linked_ids = duplicate_links.dropna(subset=duplicate_of_col).select(
        duplicate_and_original
    )
    return (
        prefilter_by_keys(incidents.drop(duplicate_of_col), linked_ids, "incident_id")
        .join(
            linked_ids.groupBy("incident_id").agg(
                F.max(duplicate_of_col).alias(duplicate_of_col)
            ),
            "incident_id",
        )
        .withColumn("suspected_duplicate", isnotnull(duplicate_of_col))
        .orderBy("patient_id", "incident_id")
    )


def incident_histories(incidents: DataFrame, recent_days: int = 30) -> DataFrame:
    """Return each dated incident's per-patient sequence number, predecessor and count over the prior `recent_days`."""
    dated_incidents = materialize(
        incidents.select("incident_id", "patient_id", "event_ts")
    ).dropna()
    with_epoch_day = dated_incidents.withColumn("day", unix_date(to_date("event_ts")))
    histories = KeyedSequences(
        with_epoch_day, "patient_id", ["event_ts", "incident_id"]
    ).with_history(recent=("day", recent_days))
    return histories.select(
        "incident_id",
        "patient_id",
        col("position").alias("sequence_number"),
        col("previous.incident_id").alias("previous_incident_id"),
        datediff("event_ts", "previous.event_ts").alias("days_since_previous"),
        col("recent_count").alias(f"prior_{recent_days}_day_count"),
    )


def distinct_patients(incidents: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct patient counts per category by month, by year and overall.

    One HyperLogLog sketch is built per category and month, and merged for the longer periods. The standard error
    is about 1.04 / sqrt(2 ** precision).
    """
    monthly_sketches = (
        incidents.groupBy("category", month_start(col("event_ts")).alias("month"))
        .agg(
            count("event_ts").alias("incidents"),
            hll_sketch_agg("patient_id", precision).alias("sketch"),
        )
        .filter(col("incidents") > 0)
    )
    month_str = col("month").cast("string")
    return (
        monthly_sketches.withColumn(
            "period",
            explode(array(month_str.substr(1, 7), month_str.substr(1, 4), lit("all"))),
        )
        .groupBy("category", "period")
        .agg(
            F.sum("incidents").alias("incident_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("patient_estimate"),
        )
    )

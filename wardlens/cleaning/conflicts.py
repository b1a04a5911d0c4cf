"""Detect data conflicts that cleaning resolves silently, so the records can be corrected at the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, to_date, trim, when

from wardlens import rules
from wardlens.cleaning.actions import standardize_actions
from wardlens.functions.record_numbers import typed_number
from wardlens.operators.joins import lookup_join, union_all


def link_conflicts(
    raw_incidents: DataFrame, patients: DataFrame, locations: DataFrame
) -> DataFrame:
    """Find patient and location ids that differ from every id matched by the incident's raw lookup key.

    Linking trusts the supplied id (`given_id`); `typed_id` is the smallest id matched by the key. Unmatched keys,
    blank locations and record numbers with no digits are not conflicts.
    """
    raw_mrn = col("patient_key_raw")
    raw_location = col("location_raw")
    link_specs = (
        (
            "patient_id",
            when(raw_mrn.rlike("[0-9]"), typed_number(raw_mrn)),
            patients,
            "mrn_v2",
        ),
        (
            "location_id",
            when(trim(raw_location) != "", raw_location),
            locations,
            "location_code",
        ),
    )
    conflict_dfs = []
    for id_col, join_key, lookup_df, lookup_key_col in link_specs:
        incident_keys = raw_incidents.select(
            "incident_id", join_key.alias("key"), col(id_col).alias("given_id")
        ).dropna()
        valid_pairs = lookup_df.select(lookup_key_col, id_col).toDF("key", "given_id")
        min_ids = valid_pairs.groupBy("key").agg(F.min("given_id").alias("typed_id"))
        unmatched = lookup_join(
            incident_keys, valid_pairs, ["key", "given_id"], "incident_id", "left_anti"
        )
        conflicts = lookup_join(
            unmatched, min_ids, "key", "incident_id", "inner", probe=incident_keys
        )
        conflict_dfs.append(
            conflicts.select(
                "incident_id", lit(id_col).alias("column_name"), "given_id", "typed_id"
            )
        )
    return union_all(conflict_dfs)


def action_conflicts(raw_actions: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return actions that fail at least one consistency check, with a boolean column for each conflict type."""
    completed_date = col("completed_date")
    raw_status = col("typed_status")
    event_date = col("event_date")
    checks = {
        "open_but_completed": raw_status.isin(*rules.PENDING_ALIASES)
        & completed_date.isNotNull(),
        "done_without_date": (raw_status == rules.DONE) & completed_date.isNull(),
        "due_before_event": col("due_date") < event_date,
        "completed_before_event": completed_date < event_date,
    }
    actions = standardize_actions(raw_actions.withColumn("typed_status", col("status")))
    events = incidents.select("incident_id", to_date("event_ts").alias("event_date"))
    flagged = lookup_join(actions, events, "incident_id", "action_id").select(
        "action_id",
        "incident_id",
        *(condition.eqNullSafe(True).alias(name) for name, condition in checks.items())
    )
    return flagged.filter(greatest(*checks))

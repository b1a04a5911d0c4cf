"""Duplicate detection for follow-up actions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, sha2, struct, to_json, unhex

from wardlens.operators.joins import lookup_join
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import RAW_ACTIONS


def find_duplicate_actions(raw_actions: DataFrame) -> DataFrame:
    """Return raw actions that match a lower-id action on all other columns, with the lowest matching id.

    Duplicates with no incident are less certain but inflate the metrics just as much, so they are included and flagged
    as `without_incident`. Rows are compared by SHA-256 digest to avoid shuffling arbitrarily long notes.
    """
    row_json = to_json(
        struct(*(column for column in RAW_ACTIONS.columns if column != "action_id"))
    )
    digest = unhex(sha2(row_json, 256)).alias("digest")
    digests = materialize(raw_actions.select("action_id", "incident_id", digest))
    duplicate_groups = materialize(
        digests.groupBy("digest")
        .agg(
            F.min("action_id").alias("original_action_id"),
            count("*").alias("entry_count"),
        )
        .filter(col("entry_count") > 1)
    )
    group_members = lookup_join(
        digests, duplicate_groups, "digest", "action_id", "inner"
    )
    duplicates = group_members.filter(col("action_id") > col("original_action_id"))
    return duplicates.drop("digest").withColumn(
        "without_incident", isnull("incident_id")
    )

"""SCD Type 2 history: every version of each incident, with its validity interval.

The exported report is the first version and has a null `valid_from`. Each feed message adds a version, valid from its
`changed_at` until the next one. Adding messages is idempotent and independent of batching and order.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from wardlens.cleaning.incidents import clean_incidents
from wardlens.operators.changes import diff_by_key
from wardlens.operators.joins import lookup_join
from wardlens.operators.sequences import KeyedSequences
from wardlens.plans.feeds import INCIDENT_CHANGES
from wardlens.sources.scratch import materialize, scratch_scope
from wardlens.sources.tables import DUPLICATE_COLUMNS, INCIDENTS, Table
from wardlens.sources.warehouse import Warehouse

_INCIDENT_VALUES = INCIDENTS.without(
    ("incident_id", *DUPLICATE_COLUMNS), name="incident_values"
)
INCIDENT_HISTORY = Table(
    "incident_history",
    "incident_id bigint, version_number bigint, message_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    f"withdrawn boolean, {_INCIDENT_VALUES.schema}",
    key=("incident_id", "version_number"),
    defaults={
        "version_number": 1,
        "message_id": None,
        "valid_from": None,
        "valid_to": None,
        "withdrawn": False,
    },
    bucket_by=("incident_id",),
)
HISTORY_QUARANTINE = replace(
    INCIDENT_CHANGES.quarantine, name="incident_history_quarantine"
)


def initialize_history(warehouse: Warehouse, incidents: DataFrame) -> None:
    """Overwrite the history with an initial version for each of the clean `incidents`."""
    warehouse.replace(INCIDENT_HISTORY, incidents)
    warehouse.clear(HISTORY_QUARANTINE)


def add_versions(
    warehouse: Warehouse, messages: DataFrame, patients: DataFrame, locations: DataFrame
) -> None:
    """Merge the messages into the history as versions, and quarantine those with a null `incident_id`.

    Only the affected incidents are read and renumbered, and only new or changed versions are written.
    """
    with scratch_scope(warehouse.spark):
        warehouse.merge(
            HISTORY_QUARANTINE, messages.filter(isnull("incident_id")).distinct()
        )
        cleaned = clean_incidents(
            messages.dropna(subset="incident_id"), patients, locations
        )
        value_columns = (
            when(~col("withdrawn"), col(name)).alias(name)
            for name in _INCIDENT_VALUES.columns
        )
        valid_from = col("changed_at").alias("valid_from")
        incoming = materialize(
            cleaned.select(
                "incident_id", "message_id", valid_from, "withdrawn", *value_columns
            )
        )

        affected_ids = incoming.select("incident_id").distinct()
        existing = warehouse.read_subset(
            INCIDENT_HISTORY,
            lambda df: lookup_join(
                df, affected_ids, "incident_id", "version_number", "left_semi"
            ),
            near=affected_ids,
        )
        versions = _with_version_columns(
            materialize(incoming.union(existing.select(incoming.columns)).distinct())
        )
        warehouse.merge(
            INCIDENT_HISTORY, diff_by_key(existing, versions, INCIDENT_HISTORY.key)
        )
    for table in (INCIDENT_HISTORY, HISTORY_QUARANTINE):
        warehouse.tidy(table)


def read_incidents_as_of(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return a snapshot of the clean incidents at the wall-clock time `as_of`, without duplicate flags."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    is_inactive = (
        (col("valid_from") > as_of_ts)
        | (col("valid_to") <= as_of_ts)
        | col("withdrawn")
    )
    return (
        warehouse.read(INCIDENT_HISTORY)
        .filter(~is_inactive.eqNullSafe(True))
        .select("incident_id", *_INCIDENT_VALUES.columns)
    )


def _with_version_columns(versions: DataFrame) -> DataFrame:
    """Add `version_number` and `valid_to`. The exported version has null `valid_from` and `message_id`, and sorts first."""
    sort_keys = {
        "from_feed": isnotnull("message_id"),
        "saved_at": coalesce("valid_from", lit("1970-01-01").cast("timestamp_ntz")),
        "message": coalesce("message_id", lit(0)),
    }
    ranked = KeyedSequences(
        versions.withColumns(sort_keys), "incident_id", list(sort_keys)
    ).with_history()
    numbered = materialize(
        ranked.select(*versions.columns, col("position").alias("version_number"))
    )
    end_times = numbered.selectExpr(
        "incident_id", "version_number - 1 AS version_number", "valid_from AS valid_to"
    )
    return numbered.join(end_times, list(INCIDENT_HISTORY.key), "left")

"""Apply change data capture (CDC) feeds to stored tables incrementally, at a cost proportional to the feed size.

A message either carries a full record or deletes (withdraws) it. Conflicts are resolved by last-write-wins on
`changed_at`, with ties going to the higher `message_id`. A journal keeps each record's latest accepted message,
including tombstones, so stale messages are rejected however late they arrive. Batches are therefore idempotent and
can be applied in any order.
"""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, struct

from wardlens.cleaning.actions import clean_actions, classify_deadline
from wardlens.cleaning.incidents import clean_incidents
from wardlens.functions.times import month_start
from wardlens.operators.changes import latest_per_key
from wardlens.operators.joins import lookup_join
from wardlens.session import run_concurrently
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import (
    ACTION_FEED,
    ACTIONS,
    INCIDENT_FEED,
    INCIDENTS,
    RAW_ACTIONS,
    RAW_INCIDENTS,
    Table,
)
from wardlens.sources.warehouse import Warehouse

# The stored tables, extended with the id of the message that last wrote each row (null if no message has).
TRACKED_RAW_INCIDENTS = RAW_INCIDENTS.extended("message_id bigint")
TRACKED_RAW_ACTIONS = RAW_ACTIONS.extended("message_id bigint")
TRACKED_INCIDENTS = INCIDENTS.extended("message_id bigint")
TRACKED_ACTIONS = ACTIONS.extended("message_id bigint")

# The columns that order the messages for a single record.
VERSION_COLUMNS = ("changed_at", "message_id")


@dataclass(frozen=True)
class ChangeFeed:
    """A table of change messages and the raw table they apply to."""

    table: Table
    records: Table

    @property
    def key(self) -> str:
        return self.records.id

    @property
    def journal(self) -> Table:
        """The table of accepted messages. Compaction keeps only the latest per key among the writes it combines."""
        return replace(
            self.table, name=f"{self.table.name}_journal", bucket_by=(self.key,)
        )

    @property
    def quarantine(self) -> Table:
        """The table of messages with a null record key, deduplicated by message id."""
        return replace(
            self.table, name=f"{self.table.name}_quarantine", key=("message_id",)
        )

    def winners(self, messages: DataFrame) -> DataFrame:
        """Return the latest message for each non-null record key in `messages`."""
        return latest_per_key(
            messages.dropna(subset=self.key), self.key, VERSION_COLUMNS
        )

    def accept(
        self, warehouse: Warehouse, messages: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Quarantine messages with a null key, and return the latest per key unless the journal has a newer one.

        Accepted messages are journalled before any table changes. A replayed message is accepted again, so a failed
        merge can be completed by retrying its batch. Only the journal buckets for the incoming keys are read.
        """
        warehouse.tidy(self.journal, condense=self.winners)
        warehouse.tidy(self.quarantine)
        version = struct(*VERSION_COLUMNS)
        latest_version = col("newest")
        journal_versions = (
            warehouse.read_subset(self.journal, near=messages)
            .groupBy(self.key)
            .agg(F.max(version).alias("newest"))
        )
        candidates = lookup_join(
            self.winners(messages), journal_versions, self.key, "message_id"
        )
        accepted, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(
                self.journal,
                candidates.filter(
                    latest_version.isNull() | (version >= latest_version)
                ),
                label,
            ),
            lambda: warehouse.merge(
                self.quarantine, messages.filter(isnull(self.key)).distinct()
            ),
        )
        return accepted

    def merge_raw(self, warehouse: Warehouse, accepted: DataFrame) -> None:
        """Upsert and delete raw records in a single merge, without cleaning them."""
        warehouse.merge(self.records, accepted, remove_if="withdrawn")
        warehouse.tidy(self.records)

    def start_over(self, warehouse: Warehouse) -> None:
        """Clear the journal and the quarantine after a new export has replaced the records they refer to."""
        warehouse.clear(self.journal)
        warehouse.clear(self.quarantine)


INCIDENT_CHANGES = ChangeFeed(INCIDENT_FEED, TRACKED_RAW_INCIDENTS)
ACTION_CHANGES = ChangeFeed(ACTION_FEED, TRACKED_RAW_ACTIONS)


def split_by_arrival_month(messages: DataFrame) -> list[DataFrame]:
    """Split the messages into one batch per calendar month of arrival, earliest first, partitioning them in one pass."""
    partitioned = materialize(
        messages.withColumn("month", month_start(col("received_at"))), by="month"
    )
    months = sorted(
        month for (month,) in partitioned.select("month").distinct().collect()
    )
    return [
        partitioned.filter(col("month") == lit(month)).drop("month") for month in months
    ]


def merge_incidents(
    warehouse: Warehouse, accepted: DataFrame, patients: DataFrame, locations: DataFrame
) -> None:
    """Upsert and delete clean incidents in a single merge, cleaning only the `accepted` messages.

    Upserted rows have no duplicate flags until the flags are recomputed.
    """
    warehouse.merge(
        TRACKED_INCIDENTS,
        clean_incidents(accepted, patients, locations),
        remove_if="withdrawn",
    )
    warehouse.tidy(TRACKED_INCIDENTS)


def merge_actions(
    warehouse: Warehouse,
    accepted: DataFrame,
    incidents: DataFrame,
    incident_messages: DataFrame,
    as_of: date | None,
) -> None:
    """Upsert and delete clean actions in a single merge, cleaning only the `accepted` messages.

    The same merge updates any other action whose overdue status has changed as of `as_of`, or whose incident was
    inserted into or deleted from `incidents` by `incident_messages`, which must hold all incident messages so far.
    """
    latest_messages = INCIDENT_CHANGES.winners(
        incident_messages.select("incident_id", *VERSION_COLUMNS, "withdrawn")
    )
    deletion_flags = materialize(
        latest_messages.selectExpr("incident_id", "withdrawn AS incident_gone")
    )
    derived_columns = {
        "overdue_status": classify_deadline(as_of),
        "orphan_flag": coalesce("incident_gone", "orphan_flag"),
    }

    incoming = clean_actions(
        lookup_join(accepted, deletion_flags, "incident_id", "action_id"),
        incidents,
        as_of,
    )
    stale = (
        lookup_join(
            warehouse.read(TRACKED_ACTIONS), deletion_flags, "incident_id", "action_id"
        )
        .filter(
            greatest(*(col(name) != value for name, value in derived_columns.items()))
        )
        .join(accepted, "action_id", "left_anti")
        .withColumn("withdrawn", lit(False))
    )
    changes = incoming.unionByName(stale, allowMissingColumns=True).withColumns(
        derived_columns
    )
    warehouse.merge(TRACKED_ACTIONS, changes, remove_if="withdrawn")
    warehouse.tidy(TRACKED_ACTIONS)

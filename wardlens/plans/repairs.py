"""Fill missing values in the stored clean incidents from unambiguous repair proposals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from wardlens.cleaning import proposals
from wardlens.duplicates.marks import (
    MATCH_COLUMNS,
    find_changed_pointers,
    build_duplicate_columns,
)
from wardlens.functions.text import folded
from wardlens.operators.joins import lookup_join, prefilter_by_keys, sparse_join
from wardlens.plans.feeds import TRACKED_INCIDENTS
from wardlens.plans.upkeep import republish
from wardlens.rules import CATEGORIES, SEVERITIES
from wardlens.sources.scratch import materialize, scratch_scope
from wardlens.sources.tables import (
    LOCATIONS,
    RAW_ACTIONS,
    RAW_INCIDENTS,
    REPAIR_LOG,
    STAFF,
)
from wardlens.sources.warehouse import Warehouse

_VOCABULARY_COLUMNS = ("category", "severity")
_FILLABLE_COLUMNS = ("staff_id", "location_id", *_VOCABULARY_COLUMNS)
_DUPLICATE_OF_COLUMN = "duplicate_of_incident_id"
_LOGGED_COLUMNS = (*_FILLABLE_COLUMNS, _DUPLICATE_OF_COLUMN)


def repair_incidents(warehouse: Warehouse) -> DataFrame:
    """Fill null staff ids, location ids, categories and severities, recompute duplicate flags, and republish.

    All other values and flags are unchanged. Returns the stored repair log, with one row per changed value. The log is
    written before the table, so a retry recovers from a failure between the two writes. The repair is idempotent.
    """
    with scratch_scope(warehouse.spark):
        proposed = materialize(_get_proposed_values(warehouse))
        changed = materialize(
            _find_changed_rows(warehouse.read(TRACKED_INCIDENTS), proposed)
        )
        log_entries = changed.select(
            "incident_id", inline(array(*map(_build_log_entry, _LOGGED_COLUMNS)))
        )
        warehouse.merge(
            REPAIR_LOG,
            log_entries.filter(~col("old_value").eqNullSafe(col("new_value"))),
        )
        warehouse.merge(TRACKED_INCIDENTS, changed)
        republish(warehouse)
    return warehouse.read(REPAIR_LOG)


def _find_changed_rows(incidents: DataFrame, proposed: DataFrame) -> DataFrame:
    """Return the incidents changed by a proposal or a new duplicate pointer, with prior values in the `old` struct.

    Incidents are prefiltered by key so that full rows are shuffled only for those with an update.
    """
    changed_pointers = find_changed_pointers(
        materialize(_build_duplicate_match_input(incidents, proposed))
    ).withColumn("repointed", lit(True))
    updates = materialize(proposed.join(changed_pointers, "incident_id", "full"))
    duplicate_of = when(col("repointed"), col("new_pointer")).otherwise(
        col(_DUPLICATE_OF_COLUMN)
    )
    return (
        prefilter_by_keys(incidents, updates, "incident_id")
        .join(updates, "incident_id")
        .withColumn("old", struct(*_LOGGED_COLUMNS))
        .withColumns(
            {name: _coalesce_with_proposed(name) for name in _FILLABLE_COLUMNS}
            | build_duplicate_columns(duplicate_of)
        )
        .filter(~col("old").eqNullSafe(struct(*_LOGGED_COLUMNS)))
    )


def _build_duplicate_match_input(
    incidents: DataFrame, proposed: DataFrame
) -> DataFrame:
    """Return each incident's stored duplicate pointer and its match columns, with nulls filled from the proposals."""
    fillable_match_columns = [
        name for name in _FILLABLE_COLUMNS if name in MATCH_COLUMNS
    ]
    relevant_proposals = proposed.filter(
        " OR ".join(f"proposed.{name} IS NOT NULL" for name in fillable_match_columns)
    )
    joined = sparse_join(
        incidents.select(*MATCH_COLUMNS, _DUPLICATE_OF_COLUMN),
        relevant_proposals,
        "incident_id",
    )
    return joined.withColumns(
        {name: _coalesce_with_proposed(name) for name in fillable_match_columns}
    ).drop("proposed")


def _coalesce_with_proposed(name: str) -> Column:
    return coalesce(name, f"proposed.{name}")


def _get_proposed_values(warehouse: Warehouse) -> DataFrame:
    """Return a `proposed` struct of single-candidate ids and spelling corrections for each incident that has any."""
    raw_incidents = warehouse.read(RAW_INCIDENTS)
    is_unambiguous = col("candidate_count") == 1
    staff_matches = proposals.match_staff_by_badge(
        raw_incidents, warehouse.read(RAW_ACTIONS), warehouse.read(STAFF)
    )
    location_matches = proposals.fuzzy_match_locations(
        raw_incidents, warehouse.read(LOCATIONS)
    )
    suggestions = materialize(proposals.find_unmapped_spellings(raw_incidents)).dropna(
        subset="suggestion"
    )
    is_nonstandard = ~col("category").isin(*CATEGORIES.standard) | ~col(
        "severity"
    ).isin(*SEVERITIES.standard)
    raw_values = raw_incidents.filter(is_nonstandard).unpivot(
        "incident_id", list(_VOCABULARY_COLUMNS), "field_name", "text"
    )
    raw_values = raw_values.withColumn("spelling", folded(col("text")))
    spelling_corrections = lookup_join(
        raw_values, suggestions, ["field_name", "spelling"], "incident_id", "inner"
    ).select(
        "incident_id",
        *(
            when(col("field_name") == name, col("suggestion")).alias(name)
            for name in _VOCABULARY_COLUMNS
        ),
    )
    return (
        staff_matches.filter(is_unambiguous & (col("record_type") == "incident"))
        .select(col("row_id").alias("incident_id"), "staff_id")
        .unionByName(
            location_matches.filter(is_unambiguous).select(
                "incident_id", "location_id"
            ),
            allowMissingColumns=True,
        )
        .unionByName(spelling_corrections, allowMissingColumns=True)
        .groupBy("incident_id")
        .agg(
            struct(*(F.max(name).alias(name) for name in _FILLABLE_COLUMNS)).alias(
                "proposed"
            )
        )
    )


def _build_log_entry(name: str) -> Column:
    old_value = col(f"old.{name}").cast("string")
    new_value = col(name).cast("string")
    return struct(
        lit(name).alias("column_name"),
        old_value.alias("old_value"),
        new_value.alias("new_value"),
    )

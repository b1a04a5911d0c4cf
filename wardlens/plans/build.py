"""Build the clean tables using write-audit-publish: each is published only if the written data passes validation.

`raw` is the source of the raw tables: an export, or the warehouse once they have been loaded into it. Rebuilding a
table resets its change feed, since the old table's journal would reject messages that the new table still needs.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from wardlens.cleaning.actions import clean_actions
from wardlens.cleaning.incidents import clean_incidents
from wardlens.cleaning.patients import repair_record_numbers
from wardlens.duplicates.marks import with_duplicate_marks
from wardlens.operators.constraints import validate
from wardlens.plans.feeds import ACTION_CHANGES, INCIDENT_CHANGES
from wardlens.sources.tables import (
    ACTIONS,
    INCIDENTS,
    LOCATIONS,
    PREPARED_PATIENTS,
    RAW_ACTIONS,
    RAW_INCIDENTS,
    REPAIR_LOG,
    TableReader,
)
from wardlens.sources.warehouse import Warehouse


def write_patients(warehouse: Warehouse, patients: DataFrame) -> DataFrame:
    """Write the patient register with repaired record numbers. `patients` may be raw or already prepared."""
    return warehouse.replace(PREPARED_PATIENTS, repair_record_numbers(patients))


def write_incidents(
    warehouse: Warehouse, raw: TableReader, patients: DataFrame
) -> DataFrame:
    """Write the clean incidents, linked to the prepared `patients`, with no duplicates flagged yet."""
    incidents = clean_incidents(raw.read(RAW_INCIDENTS), patients, raw.read(LOCATIONS))
    stored = warehouse.replace(INCIDENTS, incidents, check=partial(validate, INCIDENTS))
    INCIDENT_CHANGES.start_over(warehouse)
    warehouse.clear(REPAIR_LOG)
    return stored


def write_actions(
    warehouse: Warehouse, raw: TableReader, as_of: date | None = None
) -> DataFrame:
    """Write the clean actions, classifying deadlines relative to `as_of`, which defaults to today."""
    actions = clean_actions(raw.read(RAW_ACTIONS), raw.read(RAW_INCIDENTS), as_of)
    stored = warehouse.replace(ACTIONS, actions, check=partial(validate, ACTIONS))
    ACTION_CHANGES.start_over(warehouse)
    return stored


def write_duplicate_flags(warehouse: Warehouse) -> DataFrame:
    """Recompute the two duplicate flag columns of the stored incidents, leaving all other columns unchanged."""
    return warehouse.replace(INCIDENTS, with_duplicate_marks(warehouse.read(INCIDENTS)))

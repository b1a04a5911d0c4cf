"""Cleaned views of an export, computed on demand for queries that need no persisted table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlens.cleaning.actions import flag_orphans, standardize_actions
from wardlens.cleaning.incidents import (
    clean_incidents,
    link_locations,
    link_patients,
    standardize_incidents,
)
from wardlens.cleaning.patients import repair_record_numbers
from wardlens.rules import SNAPSHOT_DATE
from wardlens.sources.export import ParquetExport
from wardlens.sources.tables import LOCATIONS, PATIENTS, RAW_ACTIONS, RAW_INCIDENTS


class Snapshot(ParquetExport):
    """An export as of a given date. The views require different joins, so use the cheapest one that fits."""

    def __init__(
        self, spark: SparkSession, export_dir: str, as_of: date = SNAPSHOT_DATE
    ):
        super().__init__(spark, export_dir)
        self.as_of = as_of

    def patients(self) -> DataFrame:
        """Return patients with repaired record numbers."""
        return repair_record_numbers(self.read(PATIENTS))

    def incidents(self) -> DataFrame:
        """Return standardized incidents, with patient and location ids left as entered."""
        return standardize_incidents(self.read(RAW_INCIDENTS))

    def incidents_with_patients(self) -> DataFrame:
        """Return standardized incidents with missing patient ids filled in."""
        return link_patients(self.incidents(), self.patients())

    def incidents_with_locations(self) -> DataFrame:
        """Return standardized incidents with missing location ids filled in."""
        return link_locations(self.incidents(), self.read(LOCATIONS))

    def linked_incidents(self) -> DataFrame:
        """Return fully cleaned incidents, without duplicate flags."""
        return clean_incidents(
            self.read(RAW_INCIDENTS), self.patients(), self.read(LOCATIONS)
        )

    def actions(self) -> DataFrame:
        """Return standardized actions, without the orphan flag."""
        return standardize_actions(self.read(RAW_ACTIONS), self.as_of)

    def linked_actions(self) -> DataFrame:
        """Return fully cleaned actions, including the orphan flag."""
        return flag_orphans(self.actions(), self.read(RAW_INCIDENTS))

"""Clean incident reports: parse values, add quality flags and fill missing foreign keys from free-text fields."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wardlens import rules
from wardlens.functions.record_numbers import typed_number
from wardlens.functions.text import (
    first_phrase_label,
    contains_any_phrase,
    standard_value,
    vocabulary_flag,
)
from wardlens.functions.times import days_until, parse_time, time_flag
from wardlens.operators.joins import fill_missing_ids
from wardlens.operators.skew import repartition_if_small


def standardize_incidents(raw_incidents: DataFrame) -> DataFrame:
    """Apply the row-level cleaning rules to raw incidents in one projection. Other columns pass through."""
    standardized = raw_incidents.withColumns(_standardized_columns())
    return standardized.withColumn(
        "delay_days", days_until(col("event_ts"), col("reported_ts"))
    )


def link_patients(incidents: DataFrame, patients: DataFrame) -> DataFrame:
    """Fill a null `patient_id` by matching the raw record number. `patients` must have repaired record numbers."""
    mrn = typed_number(col("patient_key_raw"))
    return fill_missing_ids(
        incidents, patients, "patient_id", mrn, col("mrn_v2"), row_id="incident_id"
    )


def link_locations(incidents: DataFrame, locations: DataFrame) -> DataFrame:
    """Fill a null `location_id` where `location_raw` exactly matches a location code."""
    raw_location = col("location_raw")
    location_code = col("location_code")
    return fill_missing_ids(
        incidents,
        locations,
        "location_id",
        raw_location,
        location_code,
        row_id="incident_id",
    )


def get_unmatched_location_incidents(
    incidents: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return incidents whose `location_id` is still null after `link_locations`."""
    is_missing = col("location_id").isNull()
    return link_locations(incidents.filter(is_missing), locations).filter(is_missing)


def clean_incidents(
    raw_incidents: DataFrame, patients: DataFrame, locations: DataFrame
) -> DataFrame:
    """Standardize and link raw incidents. Duplicates are flagged separately because that needs the full dataset."""
    incidents = standardize_incidents(
        repartition_if_small(raw_incidents, "incident_id")
    )
    return link_locations(link_patients(incidents, patients), locations).drop(
        "link_source"
    )


@cache
def _standardized_columns() -> dict[str, Column]:
    """Build the value and flag expressions. They are applied in one step so that each flag sees the raw text."""
    description = col("description")
    columns = {
        "category_reclassified": first_phrase_label(description, rules.KEY_PHRASES),
        "says_no_harm": contains_any_phrase(description, rules.NO_HARM_PHRASE),
    }
    for name in ("event_ts", "reported_ts"):
        columns[name] = parse_time(col(name))
        columns[f"{name}_flag"] = time_flag(col(name))
    for name, vocabulary in (
        ("category", rules.CATEGORIES),
        ("severity", rules.SEVERITIES),
    ):
        columns[name] = standard_value(col(name), vocabulary)
        columns[f"{name}_flag"] = vocabulary_flag(col(name), vocabulary)
    return columns

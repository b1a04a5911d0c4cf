"""Repair medical record numbers (MRNs) in the patient table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wardlens.functions.record_numbers import (
    expected_record_number,
    repair_record_number,
)


def repair_record_numbers(patients: DataFrame) -> DataFrame:
    """Add `mrn_v2`, the repaired MRN used as the join key for incidents. It is null if the MRN is unreliable."""
    return patients.withColumn(
        "mrn_v2", repair_record_number(col("mrn_norm"), col("patient_id"))
    )


def get_repair_outcomes(patients: DataFrame) -> DataFrame:
    """Classify the MRN repair outcome for each patient. `patients` must already have `mrn_v2`.

    An "irregular" MRN is kept but differs from the expected MRN for that patient.
    """
    original_mrn = col("mrn_norm")
    repaired_mrn = col("mrn_v2")
    outcome = (
        when(original_mrn.isNull(), "missing")
        .when(repaired_mrn.isNull(), "discarded")
        .when(repaired_mrn != original_mrn, "repaired")
        .when(repaired_mrn == expected_record_number(col("patient_id")), "correct")
        .otherwise("irregular")
    )
    return patients.select(
        "patient_id", original_mrn, repaired_mrn, outcome.alias("outcome")
    )

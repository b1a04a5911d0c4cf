"""Parsing and repair of medical record numbers, where a capital letter O is often typed in place of a digit."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, overlay, when

from wardlens.functions.text import extract_digits, zero_pad
from wardlens.rules import RECORD_NUMBER_WIDTH


def expected_record_number(patient_id: Column) -> Column:
    """Return the expected record number, which is the zero-padded patient id."""
    return zero_pad(patient_id.cast("string"), RECORD_NUMBER_WIDTH)


def repair_record_number(record_number: Column, patient_id: Column) -> Column:
    """Repair a record number that matches the expected one except for a trailing O.

    Numbers without an O are returned unchanged. Any other number containing an O becomes null.
    """
    expected = expected_record_number(patient_id)
    mistyped = overlay(expected, lit("O"), length(expected))
    return when(~record_number.contains("O"), record_number).when(
        record_number == mistyped, expected
    )


def typed_number(text: Column) -> Column:
    """Extract the record number from a key entered on a report, or null if an O makes a digit ambiguous."""
    return when(
        ~text.contains("O"), zero_pad(extract_digits(text), RECORD_NUMBER_WIDTH)
    )

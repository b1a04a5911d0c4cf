"""Tests for standardizing register fields. All insurers, phone numbers and addresses are synthetic."""

from tests.comparison import fetch_rows
from tests.exports import write_export
from wardlens.cleaning.queries import standardize_register_fields


def test_infers_canonical_spellings_from_register_data(spark, tmp_path, as_if_large):
    raw_values = {
        "insurer_raw": ["Acme Care"] * 9
        + ["ACME CARE", "Acme Care Ltd.", "Acm Care", "Apex Care", "", None],
        "insurance_model": ["free choice"] * 3
        + ["FREE_CHOICE", "tbc"]
        + ["model 1"] * 9
        + ["model 2"],
        "ward_class": ["shared"] * 9
        + ["sha.", "sin.", "single", "xyz.", "semiprivate", "semipriva."],
    }
    patients = [
        {field: value} for field, values in raw_values.items() for value in values
    ]
    export_dir = write_export(
        tmp_path,
        core_patient=[
            {"patient_id": i, **patient} for i, patient in enumerate(patients)
        ],
        core_person=[
            {
                "person_id": 1,
                "phone": "+999 000 000 001",
                "address": "1 Mock Cres., Testby",
            },
            {"person_id": 2, "phone": "0000.000.002", "address": "no fixed abode"},
        ],
    )
    rows = standardize_register_fields(spark, export_dir).collect()
    actual = {row.raw_value: (row.standard_value, row.outcome) for row in rows}
    unchanged = [
        "Acme Care",
        "Apex Care",
        "free choice",
        "model 1",
        "model 2",
        "shared",
        "single",
        "xyz.",
    ]
    assert actual == {
        **{value: (value, "standard") for value in [*unchanged, "semiprivate"]},
        **dict.fromkeys(
            ["ACME CARE", "Acme Care Ltd.", "Acm Care"], ("Acme Care", "rewritten")
        ),
        **dict.fromkeys([None, "", "tbc"], (None, "missing")),
        "FREE_CHOICE": ("free choice", "rewritten"),
        "sha.": ("shared", "rewritten"),
        "semipriva.": ("semiprivate", "rewritten"),
        "sin.": ("single", "rewritten"),
        "+999 000 000 001": ("+999000000001", "rewritten"),
        "0000.000.002": ("+999000000002", "rewritten"),
        "1 Mock Cres., Testby": ("1 Mock Crescent, Testby", "rewritten"),
        "no fixed abode": (None, "unrecognised"),
    }


def test_returns_one_row_per_record_field_and_merges_variants(spark, small_export):
    rows = standardize_register_fields(spark, small_export).collect()
    sql = """SELECT 2 * (SELECT count(*) FROM core_person) + 3 * (SELECT count(*) FROM core_patient)
                       + (SELECT count(*) FROM core_location)"""
    assert (
        [(len(rows),)]
        == [(len({row[:3] for row in rows}),)]
        == fetch_rows(small_export, sql)
    )

    def get_standard_values(field):
        return {row.standard_value for row in rows if row.field == field} - {None}

    assert get_standard_values("ward_class") == {"shared", "twin", "single"}
    assert get_standard_values("insurance_model") == {
        "free choice",
        "gatekeeper",
        "network",
        "phone first",
    }
    assert len(get_standard_values("insurer_raw")) == 9


def test_empty_registers_yield_no_rows(spark, empty_export):
    assert standardize_register_fields(spark, empty_export).isEmpty()

"""Unit tests for the row-level cleaning rules. All malformed values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import create_df
from wardlens import rules
from wardlens.cleaning.actions import standardize_actions
from wardlens.functions import contacts, ratios, record_numbers, text, times
from wardlens.session import setting


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "legacy"])
def any_session(request, spark, daylight_saving):
    with setting(spark, "spark.sql.ansi.enabled", request.param):
        yield


def assert_function_outputs(spark, expected, *functions):
    """Assert that each input string in `expected` produces its mapped output (a tuple for multiple functions)."""
    df = create_df(spark, "typed string", [(raw,) for raw in expected])
    results = df.select(
        "typed", *(function(col("typed")) for function in functions)
    ).collect()
    assert {
        raw: tuple(values) if len(values) > 1 else values[0] for raw, *values in results
    } == expected


def test_parses_both_timestamp_formats(spark):
    expected = {
        "04.03.2024 09:15": (datetime(2024, 3, 4, 9, 15), None),
        "2024-03-04 09:15:07": (datetime(2024, 3, 4, 9, 15, 7), None),
        "2024-03-04 09:15:07.9+05:00": (datetime(2024, 3, 4, 9, 15, 7), None),
        "2024-03-04 09:15:7": (datetime(2024, 3, 4, 9, 15), None),
        "29.02.2024 23:59\n": (datetime(2024, 2, 29, 23, 59), None),
        "2024-03-31 02:30": (datetime(2024, 3, 31, 2, 30), None),
        "2024-03-04 09:15 or AROUND then": (datetime(2024, 3, 4, 9, 15), "unparsable"),
    }
    assert_function_outputs(spark, expected, times.parse_time, times.time_flag)


def test_invalid_timestamps_parse_to_null(spark):
    missing = [None, "", "  ", " ?? ", "n/a"]
    unparsable = [
        "Yesterday",
        "2024-13-04 09:15",
        "29.02.2023 09:15",
        "0000-03-04 09:15",
        "2024-03-04 09:15:60",
    ]
    unflagged = [
        "soon",
        "N/A",
        "\t",
        "2024-03-04",
        "2024-00-04 09:15",
        " 2024-03-04 09:15",
        "4.3.2024 09:15",
    ]
    expected = {
        raw: (None, flag)
        for flag, raw_values in (
            ("missing", missing),
            ("unparsable", unparsable),
            (None, unflagged),
        )
        for raw in raw_values
    }
    assert_function_outputs(spark, expected, times.parse_time, times.time_flag)


def test_date_parsing_is_strict(spark):
    unparsable = [
        "??",
        "N/A",
        "2024",
        "2024-3-4",
        "2024-02-30",
        "2024-00-01",
        "0000-01-01",
        "2024-03-04\n",
    ]
    expected = {
        "2024-02-29": (date(2024, 2, 29), None),
        "0001-01-01": (date.min, None),
        **dict.fromkeys([None, " ", " n/a"], (None, "missing")),
        **dict.fromkeys(unparsable, (None, "unparsable")),
    }
    assert_function_outputs(spark, expected, times.parse_date, times.date_flag)


def test_delay_counts_calendar_days_but_compares_full_timestamps(spark):
    expected = {
        "2024-03-05 00:01": 1,
        "2024-03-04 23:59": 0,
        "2024-03-04 23:58": None,
        "soon": None,
    }
    event_ts = times.parse_time(lit("2024-03-04 23:59"))
    assert_function_outputs(
        spark,
        expected,
        lambda reported: times.days_until(event_ts, times.parse_time(reported)),
    )


def test_extracts_approximate_hour(spark):
    expected = {
        "around 12am": 0,
        "Around 12 PM": 12,
        "around 09am or around 7pm": 19,
        "around 13pm": None,
        "2pm": None,
    }
    assert_function_outputs(spark, expected, times.rough_hour)


@pytest.mark.parametrize(
    "vocabulary, expected",
    [
        (
            rules.CATEGORIES,
            {
                " FALL ": ("fall", None),
                "fal": ("fall", "non-standard"),
                None: (None, "missing"),
            },
        ),
        (
            rules.CATEGORIES,
            dict.fromkeys(["", "??", "fall\t", "flood"], (None, "non-standard")),
        ),
        (
            rules.SEVERITIES,
            {
                "LOW": ("low", None),
                "H": ("high", "non-standard"),
                "n/a": (None, "non-standard"),
            },
        ),
        (rules.SEVERITIES, dict.fromkeys([None, " ", " ?? "], (None, "missing"))),
    ],
)
def test_standardizes_and_flags_vocabulary_values(spark, vocabulary, expected):
    assert_function_outputs(
        spark,
        expected,
        lambda raw: text.standard_value(raw, vocabulary),
        lambda raw: text.vocabulary_flag(raw, vocabulary),
    )


def test_first_listed_phrase_takes_precedence_regardless_of_position(spark):
    expected = {
        "Documentation missing after a DELAYED visit": "delay",
        "quiet\n" * 9000 + "patient nearly fell": "fall",
        "wrong  dose administered": None,
        None: None,
    }
    assert_function_outputs(
        spark, expected, lambda raw: text.first_phrase_label(raw, rules.KEY_PHRASES)
    )


def test_nearest_word_counts_code_points_and_breaks_ties_alphabetically(spark):
    expected = {
        "fa😀l": (1, "fall"),
        "xall": (1, "call"),
        "flal": (2, "fall"),
        "": None,
        "flood": None,
    }
    assert_function_outputs(
        spark, expected, lambda raw: text.nearest_word(raw, ["fall", "call"], 2)
    )


@pytest.mark.parametrize(
    "patient_id, expected",
    [
        (64, {"00006O": "000064", "000009": "000009", "00006o": "00006o", "": ""}),
        (64, dict.fromkeys(["00007O", "O00064", "6O", "00006O\n", None])),
        (1234567, {"123456O": "1234567", "12345O": None}),
    ],
)
def test_record_number_repair(spark, patient_id, expected):
    assert_function_outputs(
        spark,
        expected,
        lambda raw: record_numbers.repair_record_number(raw, lit(patient_id)),
    )


def test_normalizes_free_text_record_numbers(spark):
    expected = {
        "no. 6 4": "000064",
        "": "000000",
        "12345678": "12345678",
        "PN-00006O": None,
        None: None,
    }
    assert_function_outputs(spark, expected, record_numbers.typed_number)


def test_ratios_round_half_up_exactly(spark):
    cases = [
        (201, 200, 1.01),
        (29, 200, 0.15),
        (1, 3, 0.33),
        (0, 5, 0.0),
        (5, 0, None),
        (2**62, 2**61, 2.0),
    ]
    df = create_df(spark, "part bigint, whole bigint, expected double", cases)
    assert (
        df.select("part", "whole", ratios.ratio(df.part, df.whole, 2)).collect()
        == cases
    )


def test_standardizes_phone_numbers(spark):
    expected = {
        "(0012) 345-678": "+999012345678",
        "+44 012 345 678": "+44012345678",
        "ext. 12": None,
        "012345": None,
    }
    assert_function_outputs(
        spark, expected, lambda raw: contacts.standardize_phone(raw, lit("+999"))
    )


def test_standardizes_addresses(spark):
    expected = {
        " c/o warden\r\n9  Mock Cres., Testby\n": "c/o warden, 9 Mock Crescent, Testby",
        "1 St. Mock St.": "1 St. Mock Street",
        "no fixed abode": None,
    }
    assert_function_outputs(spark, expected, contacts.standard_address)


def test_derives_action_status_and_overdue_status(spark):
    cases = [
        ("open", "2026-01-05", "2026-01-05", "done", "on_time"),
        (None, "2026-01-05", "2026-01-06", "done", "late_completed"),
        ("done", "2026-01-05", "n/a", "done", "indeterminate"),
        ("wip", "2026-01-09", None, "pending", "overdue"),
        ("open", "2026-01-10", "", "pending", "on_time"),
        ("open", "asap", None, "pending", "indeterminate"),
        ("Done", "2026-01-05", None, "unknown", "indeterminate"),
    ]
    raw_df = create_df(
        spark,
        "status string, due_date string, completed_on string",
        [case[:3] for case in cases],
    )
    actions_df = standardize_actions(raw_df, as_of=date(2026, 1, 10))
    assert actions_df.select("status", "overdue_status").collect() == [
        case[3:] for case in cases
    ]


def test_as_of_date_defaults_to_today(spark):
    rows = [("open", "2000-01-01", None), ("open", "9999-01-01", None)]
    actions_df = standardize_actions(
        create_df(spark, "status string, due_date string, completed_on string", rows)
    )
    assert [action.overdue_status for action in actions_df.collect()] == [
        "overdue",
        "on_time",
    ]

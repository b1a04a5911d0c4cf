"""Tests for parsing rows serialized as quoted text. All malformed lines are synthetic."""

import random

from tests.comparison import create_df
from tests.exports import HIGHEST_ID, LOWEST_ID
from wardlens.sources.quoted_lines import parse_lines
from wardlens.sources.tables import Table

NOTES = Table("notes", "id bigint, text string, author_id bigint", key=("id",))


def parse_notes(spark, lines):
    return parse_lines(
        create_df(spark, "line_text string", zip(lines)), NOTES
    ).collect()


def test_rows_round_trip_through_quoted_text(spark):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(["'", "''", ",", "NULL", "\n", " ", "\\", "é😀"], k=n % 7))
        for n in range(500)
    ]
    rows = [(LOWEST_ID, None, HIGHEST_ID), (0, "it's " * 100_000, None)]
    rows += [(i, text, -i) for i, text in enumerate(texts)]

    def quote(value):
        return "NULL" if value is None else "'" + str(value).replace("'", "''") + "'"

    parsed_lines = parse_notes(spark, [",".join(map(quote, row)) for row in rows])
    assert [(line.record, line.fault) for line in parsed_lines] == [
        (row, None) for row in rows
    ]


def test_flags_malformed_lines_and_invalid_ids(spark):
    malformed = [
        None,
        "",
        "'1',NULL",
        "'1',NULL,NULL,",
        "'1',null,NULL",
        "'1','it's',NULL",
        "'1',NULL,NULL\n",
    ]
    bad_ids = [
        "NULL",
        "'NULL'",
        "''",
        "'1.0'",
        "'1e3'",
        "'\t1'",
        "'１'",
        f"'{HIGHEST_ID + 1}'",
    ]
    expected = {
        "' +007 ',NULL,NULL": None,
        "'1',NULL,'x'": "bad_id",
        **dict.fromkeys(malformed, "malformed"),
        **{f"{value},NULL,NULL": "bad_id" for value in bad_ids},
    }
    assert {
        line.line_text: line.fault for line in parse_notes(spark, expected)
    } == expected

"""Duplicate marking on large tables must match an all-pairs comparison without shuffling unmarked rows."""

import random
from datetime import datetime
from itertools import combinations

from pyspark.sql.functions import spark_partition_id

from tests.comparison import create_df
from wardlens.duplicates import marks
from wardlens.sources.scratch import materialize

SCHEMA = (
    "incident_id bigint, patient_id bigint, location_id bigint, category string, event_ts timestamp_ntz, "
    "duplicate_of_incident_id bigint"
)


def brute_force_pointers(incidents):
    pointers = {}
    for (incident_id, patient_id, location_id, category, event_ts, _), (
        other_id,
        *other,
    ) in combinations(incidents, 2):
        within_one_day = (
            bool(event_ts and other[3]) and abs(event_ts.day - other[3].day) <= 1
        )
        score = (
            (location_id is not None and location_id == other[1])
            + (category is not None and category == other[2])
            + within_one_day
        )
        if patient_id is not None and patient_id == other[0] and score >= 2:
            pointers.setdefault(incident_id, other_id)
    return pointers


def test_changed_pointers_match_brute_force_for_small_and_large_histories(
    spark, as_if_large
):
    rng = random.Random(6)
    patient_ids = [
        *[1] * 200,
        *[2] * marks.SMALL_HISTORY_THRESHOLD,
        *[3] * (marks.SMALL_HISTORY_THRESHOLD + 1),
        *[None, *range(4, 30)] * 5,
    ]
    rng.shuffle(patient_ids)
    timestamps = [
        None,
        *(datetime(2025, 5, day, hour) for day in range(1, 7) for hour in (0, 23)),
    ]
    column_choices = ([None, 1, 2, 3], [None, "fall", "delay"], timestamps)
    incidents = [
        (n, patient_id, *map(rng.choice, column_choices), None)
        for n, patient_id in enumerate(patient_ids)
    ]
    expected = brute_force_pointers(incidents)
    old_pointers = {
        n: rng.choice([None, -1, expected.get(n)]) for n in range(len(incidents))
    }

    incidents_df = materialize(
        create_df(
            spark,
            SCHEMA,
            [(*incident[:-1], old_pointers[incident[0]]) for incident in incidents],
        )
    )
    changed_rows = sorted(marks.find_changed_pointers(incidents_df).collect())
    assert changed_rows == [
        (n, expected.get(n))
        for n, pointer in old_pointers.items()
        if pointer != expected.get(n)
    ]


def test_marking_does_not_shuffle_unmarked_rows(spark, as_if_large):
    incidents = [(n, max(n, 10), 1, "fall", None, None) for n in range(1000)]
    marked_df = marks.with_duplicate_marks(
        materialize(create_df(spark, SCHEMA, incidents).coalesce(1))
    )
    rows = marked_df.withColumn("task", spark_partition_id()).collect()
    pointers = {
        row.incident_id: row.duplicate_of_incident_id
        for row in rows
        if row.suspected_duplicate
    }
    assert len(rows) == 1000 and pointers == {n: n + 1 for n in range(10)}
    assert len({row.task for row in rows if not row.suspected_duplicate}) == 1

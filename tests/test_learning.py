"""Tests that evaluate models on held-out rows. All descriptions in this file are synthetic."""

import math
from itertools import islice, product

import pytest

from tests.comparison import fetch_rows
from tests.exports import write_export
from wardlens.learning import queries
from wardlens.learning.classifier import MODEL_QUALITY
from wardlens.rules import CATEGORIES

BEFORE = "2024-12-31 23:59"
AFTER = "2025-01-01 00:00"
CLASSIFIERS = [
    queries.learn_category_from_description,
    queries.learn_severe_incident_risk,
    queries.learn_late_action_risk,
]


def read_model_metrics(warehouse):
    return dict(warehouse.read(MODEL_QUALITY).select("metric", "value").collect())


def read_classifier_metrics(warehouse):
    metrics = read_model_metrics(warehouse)
    assert 1 < metrics.pop("iterations") < 1000
    return metrics


def compute_roc_auc(rows):
    """Return the test-set ROC AUC: the probability that a positive row scores above a negative one."""
    positive = [score for _, split, label, score in rows if split == "test" and label]
    negative = [
        score for _, split, label, score in rows if split == "test" and not label
    ]
    return sum((p > n) + (p == n) / 2 for p in positive for n in negative) / (
        len(positive) * len(negative)
    )


def fetch_labelled_splits(export_dir, sql):
    """Return sorted (id, split, label) rows from a SQL query that selects `id`, `label` and `time`."""
    split = "CASE WHEN label IS NULL THEN 'unlabelled' WHEN time < DATE '2025-01-01' THEN 'train' ELSE 'test' END"
    return sorted(
        fetch_rows(
            export_dir, f"SELECT id, {split}, label FROM ({sql}) AS t (id, label, time)"
        )
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_category_classifier_meets_accuracy_threshold_on_test_split(
    spark, data_root, warehouse, scale
):
    export_dir = str(data_root / scale)
    rows = queries.learn_category_from_description(
        spark, export_dir, warehouse.root
    ).collect()
    labels = "SELECT incident_id, category, reported_ts FROM incidents"
    assert sorted(row[:3] for row in rows) == fetch_labelled_splits(export_dir, labels)
    assert all(
        row.predicted_category in CATEGORIES.standard and 0 <= row.confidence <= 1
        for row in rows
    )
    is_correct = [
        row.predicted_category == row.category for row in rows if row.split == "test"
    ]
    assert sum(is_correct) / len(is_correct) >= 0.7
    assert read_classifier_metrics(warehouse) == {
        "accuracy": pytest.approx(sum(is_correct) / len(is_correct))
    }


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize(
    "query, labels, floor",
    [
        (
            queries.learn_severe_incident_risk,
            "SELECT incident_id, severity IN ('high', 'critical'), reported_ts FROM incidents",
            0.75,
        ),
        (
            queries.learn_late_action_risk,
            "SELECT action_id, completed_date > due_date, due_date FROM actions WHERE due_date IS NOT NULL",
            0.65,
        ),
    ],
    ids=["severe", "late"],
)
def test_risk_models_meet_auc_threshold_on_test_split(
    spark, data_root, warehouse, scale, query, labels, floor
):
    export_dir = str(data_root / scale)
    rows = query(spark, export_dir, warehouse.root).collect()
    assert sorted(row[:3] for row in rows) == fetch_labelled_splits(export_dir, labels)
    assert all(0 <= row[3] <= 1 for row in rows)
    auc = compute_roc_auc(rows)
    assert auc >= floor
    assert read_classifier_metrics(warehouse) == {
        "areaUnderROC": pytest.approx(auc, abs=0.005)
    }


def reports(test_category, test_severity):
    records = [
        *[(BEFORE, "fall", "high", "slipped and broke a wrist")] * 4,
        *[(BEFORE, "delay", "low", "waited for the scan")] * 4,
        (BEFORE, None, None, "slipped and broke a wrist"),
        (AFTER, test_category, test_severity, "slipped and broke a wrist"),
        (None, test_category, test_severity, None),
        (
            AFTER,
            test_category,
            test_severity,
            "nothing. " * 5000 + "waited for the scan",
        ),
    ]
    columns = ("reported_ts", "category", "severity", "description")
    return [
        {"incident_id": i, **dict(zip(columns, record))}
        for i, record in enumerate(records)
    ]


@pytest.mark.parametrize("query", CLASSIFIERS[:2])
def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path, query):
    def predictions(name, *labels):
        rows = query(
            spark, write_export(tmp_path / name, f_incident=reports(*labels))
        ).collect()
        return {row.incident_id: row[3:] for row in rows}

    relabelled = (
        ("other", "high")
        if query is queries.learn_category_from_description
        else ("fall", "low")
    )
    assert predictions("first", "fall", "high") == predictions("second", *relabelled)


def test_held_out_action_outcomes_do_not_leak_into_late_risk(spark, tmp_path):
    def probabilities(name, **outcome):
        past = [(1, "2024-05-09")] * 4 + [(2, "2024-04-01")] * 4
        actions = [
            {"assigned_staff_id": staff, "due_date": "2024-05-01", "completed_on": day}
            for staff, day in past
        ]
        actions += [
            {"assigned_staff_id": staff, "due_date": "2025-05-01", **outcome}
            for staff in (1, 2, None)
        ]
        export_dir = write_export(
            tmp_path / name,
            core_staff=[
                {"staff_id": 1, "role": "porter"},
                {"staff_id": 2, "role": "nurse"},
            ],
            f_action_item=[
                {"action_id": i, **action} for i, action in enumerate(actions)
            ],
        )
        return dict(
            queries.learn_late_action_risk(spark, export_dir)
            .select("action_id", "late_probability")
            .collect()
        )

    late_risk = probabilities(
        "late", completed_on="2025-09-09", status="done", note="took ages"
    )
    assert late_risk == probabilities(
        "early", completed_on="2025-04-04", status="open", note=None
    )
    assert late_risk[8] > late_risk[9]


def test_classifier_uses_rare_term_in_large_vocabulary(spark, tmp_path):
    filler = " ".join(
        map("".join, islice(product("abcdefghijklmnopqrst", repeat=4), 100_000))
    )
    records = [
        (BEFORE, "fall", f"{filler} zimmer"),
        (BEFORE, "delay", f"{filler} queue"),
    ]
    records += [(AFTER, None, "zimmer"), (AFTER, None, "queue")]
    columns = ("incident_id", "reported_ts", "category", "description")
    export_dir = write_export(
        tmp_path,
        f_incident=[dict(zip(columns, (i, *rec))) for i, rec in enumerate(records)],
    )
    rows = (
        queries.learn_category_from_description(spark, export_dir)
        .orderBy("incident_id")
        .collect()
    )
    assert [row.predicted_category for row in rows] == [
        "fall",
        "delay",
        "fall",
        "delay",
    ]


def test_long_descriptions_are_not_truncated(spark, tmp_path):
    df = queries.learn_category_from_description(
        spark, write_export(tmp_path, f_incident=reports("other", "low"))
    )
    predicted = dict(df.select("incident_id", "predicted_category").collect())
    assert (predicted[8], predicted[9], predicted[11]) == ("fall", "fall", "delay")


def test_handles_single_class_training_set(spark, tmp_path):
    records = [
        {
            "incident_id": 1,
            "reported_ts": BEFORE,
            "category": "fall",
            "severity": "low",
        },
        {"incident_id": 2},
    ]
    path = write_export(tmp_path, f_incident=records)
    assert [
        row[3:]
        for row in queries.learn_category_from_description(spark, path).collect()
    ] == [("fall", 1.0)] * 2
    assert [
        row.severe_probability
        for row in queries.learn_severe_incident_risk(spark, path).collect()
    ] == [None] * 2


@pytest.mark.parametrize("query", CLASSIFIERS)
def test_empty_training_set_yields_null_predictions(spark, tmp_path, query):
    export_dir = write_export(
        tmp_path,
        f_incident=[
            {
                "incident_id": 1,
                "reported_ts": AFTER,
                "category": "fall",
                "severity": "low",
            }
        ],
        f_action_item=[
            {"action_id": 1, "due_date": "2025-01-01", "completed_on": "2025-01-02"}
        ],
    )
    (row,) = query(spark, export_dir).collect()
    assert row.split == "test" and set(row[3:]) == {None}


@pytest.mark.parametrize("query", CLASSIFIERS)
def test_edge_case_rows_get_valid_probabilities(spark, awkward_export, query):
    assert all(0 <= row[-1] <= 1 for row in query(spark, awkward_export).collect())


@pytest.mark.parametrize(
    "scale, allowed", [("sf0.001", 1.1), ("sf0.01", 1.1), ("sf0.1", 0.95)]
)
def test_forecast_rmse_is_within_allowed_ratio_of_mean_baseline(
    spark, data_root, warehouse, scale, allowed
):
    path = str(data_root / scale)
    rows = queries.forecast_daily_incidents(spark, path, warehouse.root).collect()
    counts = dict(
        fetch_rows(
            path,
            "SELECT (category, incident_date), count(*) FROM incident_facts GROUP BY ALL",
        )
    )
    sql = """SELECT category, count(*) / (DATE '2025-12-01' - DATE '2023-01-01') FROM incident_facts
                WHERE incident_date BETWEEN '2023-01-01' AND '2025-11-30' GROUP BY 1"""
    means = dict(fetch_rows(path, sql))

    def rmse(predict):
        return math.sqrt(
            sum((predict(row) - row.actual_count) ** 2 for row in rows) / len(rows)
        )

    metrics = {
        "rmse": rmse(lambda row: row.forecast_count),
        "baseline_rmse": rmse(lambda row: means[row.category]),
    }
    assert len({row[:2] for row in rows}) == len(rows) == 280
    assert all(
        row.actual_count == counts.get(row[:2], 0) and row.forecast_count >= 0
        for row in rows
    )
    assert metrics["rmse"] <= allowed * metrics["baseline_rmse"]
    assert read_model_metrics(warehouse) == pytest.approx(metrics)


@pytest.mark.parametrize(
    "past",
    [[], ["2025-11-30 23:59"], ["2023-01-01 00:00"] * 500],
    ids=["none", "one", "one day"],
)
def test_forecast_ignores_held_out_events_and_handles_sparse_history(
    spark, tmp_path, past
):
    timestamps = [*past, *["2025-12-01 00:00"] * 50]
    records = [
        {"incident_id": i, "category": "fall", "event_ts": ts}
        for i, ts in enumerate(timestamps)
    ]
    rows = queries.forecast_daily_incidents(
        spark, write_export(tmp_path, f_incident=records)
    ).collect()
    assert len(rows) == 280 and sum(row.actual_count for row in rows) == 50
    assert all(0 <= row.forecast_count < 1 for row in rows)


def test_themes_include_distinctive_phrases_and_exclude_boilerplate(spark, tmp_path):
    samples = [
        ("fall", "someone slipped on ice"),
        ("other", "the dentures went missing"),
        (None, "the dentures went missing"),
        ("violence", "a chair was thrown"),
        ("near miss", "caught just in time"),
        ("delay", "the scan was delayed"),
    ]
    records = [
        {
            "incident_id": i,
            "category": category,
            "description": f"During the night shift, {text}.",
        }
        for i, (category, text) in enumerate(samples * 5)
    ]
    df = queries.discover_description_themes(
        spark, write_export(tmp_path, f_incident=[*records, {"incident_id": -1}])
    )
    assert {
        row.theme: (row.incident_count, row.usual_category, row.suggestion)
        for row in df.collect()
    } == {
        "the dentures went missing": (10, "other", "new category"),
        "someone slipped on ice": (5, "fall", "key phrase"),
        "a chair was thrown": (5, "violence", "key phrase"),
        "caught just in time": (5, "near miss", "key phrase"),
    }


def test_discovers_short_themes_and_themes_without_matching_category(spark, tmp_path):
    mixed_categories = ("equipment failure", "near miss", "other")
    samples = [
        *(
            (category, "Power cut in the whole building")
            for category in mixed_categories * 20
        ),
        *[("other", "Dentures went missing")] * 30,
        *[("fall", "Slipped")] * 15,
        *[("violence", "Verbal abuse")] * 15,
    ]
    records = [
        {
            "incident_id": i,
            "category": category,
            "description": text + ". Family informed" * (i % 2),
        }
        for i, (category, text) in enumerate(samples)
    ]
    df = queries.discover_description_themes(
        spark, write_export(tmp_path, f_incident=records)
    )
    assert {
        row.theme: (row.incident_count, row.suggestion) for row in df.collect()
    } == {
        "power cut in the whole building": (60, "new category"),
        "dentures went missing": (30, "new category"),
        "slipped": (15, "key phrase"),
        "verbal abuse": (15, "key phrase"),
    }


def test_themes_generalise_to_unseen_descriptions(spark, data_root, small_export):
    themes = queries.discover_description_themes(spark, small_export).collect()
    sql = """SELECT lower(description), i.category FROM incidents i JOIN f_incident USING (incident_id)
                WHERE category_reclassified IS NULL AND i.category IS NOT NULL AND description IS NOT NULL"""
    seen = {text for text, _ in fetch_rows(small_export, sql)}
    unseen = [
        (text, category)
        for text, category in fetch_rows(str(data_root / "sf0.1"), sql)
        if text not in seen
    ]
    rules = [(row.theme, row.usual_category) for row in themes]
    predictions = [
        next((predicted for phrase, predicted in rules if phrase in text), None)
        for text, _ in unseen
    ]
    is_correct = [
        predicted == category
        for predicted, (_, category) in zip(predictions, unseen)
        if predicted
    ]
    assert len(is_correct) / len(unseen) > 0.7
    assert sum(is_correct) / len(is_correct) > 0.8


def test_empty_export_yields_no_themes(spark, empty_export):
    assert queries.discover_description_themes(spark, empty_export).isEmpty()

"""Predict the probability that an incident is severe and that an action will be completed late."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, datediff, log2, when

from wardlens.functions.text import folded
from wardlens.learning import classifier
from wardlens.operators.joins import lookup_join
from wardlens.rules import SEVERE
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import Table
from wardlens.sources.warehouse import Warehouse

SEVERE_RISK = Table(
    "severe_risk",
    "incident_id bigint, split string, is_severe boolean, severe_probability double",
    key=("incident_id",),
    defaults={"severe_probability": None},
)
LATE_RISK = Table(
    "late_risk",
    "action_id bigint, split string, is_late boolean, late_probability double",
    key=("action_id",),
    defaults={"late_probability": None},
)


def predict_severe_risk(
    warehouse: Warehouse, incidents: DataFrame, test_from: date
) -> DataFrame:
    """Train on the description and category of rated incidents reported before `test_from`, and score all incidents."""
    is_severe = col("severity").isin(*SEVERE)
    tokens = concat(
        classifier.distinct_words(col("description")),
        classifier.categorical_tokens(category=col("category")),
    )
    examples = incidents.select(
        "incident_id",
        classifier.split_by_time(is_severe, col("reported_ts"), test_from).alias(
            "split"
        ),
        is_severe.alias("is_severe"),
        tokens.alias("words"),
    )
    return _train_and_store_risk(warehouse, SEVERE_RISK, examples)


def predict_late_risk(
    warehouse: Warehouse,
    actions: DataFrame,
    incidents: DataFrame,
    staff: DataFrame,
    test_from: date,
) -> DataFrame:
    """Train on completed actions due before `test_from`, and score every action that has a due date.

    To avoid leakage, features use only what is known at assignment: the assignee, the incident and the time allowed.
    """
    due_date = col("due_date")
    dated_actions = actions.dropna(subset="due_date").withColumn(
        "is_late", col("completed_date") > due_date
    )
    assignees = staff.select("staff_id", "department", "role")
    incident_details = incidents.select(
        "incident_id", "severity", "category", "reported_ts"
    )
    enriched_df = lookup_join(
        lookup_join(dated_actions, assignees, "staff_id", "action_id"),
        incident_details,
        "incident_id",
        "action_id",
        probe=dated_actions,
    )
    days_allowed = datediff(due_date, "reported_ts")
    examples = enriched_df.select(
        "action_id",
        classifier.split_by_time(col("is_late"), due_date, test_from).alias("split"),
        "is_late",
        classifier.categorical_tokens(
            department=folded(col("department")),
            role=folded(col("role")),
            severity=col("severity"),
            category=col("category"),
            time_allowed=when(days_allowed < 1, -1).otherwise(
                F.round(log2(days_allowed))
            ),
        ).alias("words"),
    )
    return _train_and_store_risk(warehouse, LATE_RISK, examples)


def _train_and_store_risk(
    warehouse: Warehouse, table: Table, examples: DataFrame
) -> DataFrame:
    """Train, score and evaluate. If the training set lacks either class, skip training and store null probabilities."""
    *_, outcome_col, probability_col = table.columns
    model_name = f"{table.name}_model"
    label_columns = {"label": col(outcome_col).cast("double")}
    examples = materialize(examples.withColumns(label_columns))
    label_counts = classifier.count_by_label(examples, "train")
    if len(label_counts) < 2:
        return warehouse.replace(table, examples)

    classifier.fit(warehouse, model_name, examples, size=sum(label_counts.values()))
    scored_df = classifier.with_probabilities(warehouse, model_name, examples)
    stored_df = warehouse.replace(
        table, scored_df.withColumn(probability_col, classifier.class_probability(1))
    )
    auc_evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability_col)
    classifier.evaluate_model(
        warehouse, model_name, stored_df.withColumns(label_columns), auc_evaluator
    )
    return stored_df

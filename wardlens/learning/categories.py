"""Predict an incident's category from its description."""

from datetime import date

from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, array_position, col, lit, struct

from wardlens.learning import classifier
from wardlens.rules import CATEGORIES
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import Table
from wardlens.sources.warehouse import Warehouse

MODEL_NAME = "category_model"
SUGGESTIONS = Table(
    "category_suggestions",
    "incident_id bigint, split string, category string, predicted_category string, confidence double",
    key=("incident_id",),
    defaults={"predicted_category": None, "confidence": None},
)


def suggest_categories(
    warehouse: Warehouse, incidents: DataFrame, test_start_date: date
) -> DataFrame:
    """Train on labelled incidents reported before `test_start_date`, and write a suggestion for every incident."""
    category = col("category")
    examples = materialize(
        incidents.select(
            "incident_id",
            "category",
            classifier.split_by_time(
                category, col("reported_ts"), test_start_date
            ).alias("split"),
            _category_index(category).alias("label"),
            classifier.distinct_words(col("description")).alias("words"),
        )
    )
    train_label_counts = classifier.count_by_label(examples, "train")
    if not train_label_counts:
        return warehouse.replace(SUGGESTIONS, examples)

    classifier.fit(
        warehouse, MODEL_NAME, examples, size=sum(train_label_counts.values())
    )
    candidates = [
        struct(
            classifier.class_probability(label).alias("confidence"),
            lit(CATEGORIES.standard[label]).alias("predicted_category"),
        )
        for label in map(int, train_label_counts)
    ]
    top_prediction = array_max(array(candidates))
    scored = classifier.with_probabilities(warehouse, MODEL_NAME, examples).withColumn(
        "best", top_prediction
    )
    suggestions = warehouse.replace(SUGGESTIONS, scored.select("*", "best.*"))

    predicted = col("predicted_category")
    indexed = suggestions.withColumns(
        {"label": _category_index(category), "prediction": _category_index(predicted)}
    )
    classifier.evaluate_model(
        warehouse,
        MODEL_NAME,
        indexed,
        MulticlassClassificationEvaluator(metricName="accuracy"),
    )
    return suggestions


def _category_index(category: Column) -> Column:
    return (array_position(lit(list(CATEGORIES.standard)), category) - 1).cast("double")

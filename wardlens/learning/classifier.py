"""Train, save, apply and evaluate a logistic regression classifier.

Each example has a `words` array, a `split` of "train", "test" or "unlabelled", and a `label` holding its zero-based
class index.
"""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from wardlens.sources.tables import Table
from wardlens.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MODEL_QUALITY = Table(
    "model_quality",
    "model string, metric string, value double",
    key=("model", "metric"),
)

# Words are hashed into this many features, which bounds the model size without dropping any word.
_NUM_FEATURES = 2**20
# Training stops at the convergence tolerance. Spark also requires an iteration limit, so use the maximum.
_TOLERANCE, _NO_ITERATION_LIMIT = 1e-4, 2**31 - 1
# Regularization is roughly equivalent to this many uninformative examples, so it weakens as the training set grows.
_PRIOR_EXAMPLES = 100


def distinct_words(text: Column) -> Column:
    """Tokenize the full text into distinct words, so that repetition in long texts adds no weight.

    Text without words gets a placeholder token, because a blank description is also informative.
    """
    words = array_distinct(regexp_extract_all(lower(text), lit(r"\p{L}++"), 0))
    return when(text.rlike(r"\p{L}"), words).otherwise(lit(["(no words)"]))


def categorical_tokens(**features: Column) -> Column:
    """Encode categorical features as tokens such as "severity=high". Null values get their own token."""
    return array(
        *(concat_ws("", lit(f"{name}="), value) for name, value in features.items())
    )


def split_by_time(label: Column, timestamp: Column, test_start_date: date) -> Column:
    """Assign a chronological train/test split, because a deployed model always scores rows newer than its training data."""
    return (
        when(label.isNull(), "unlabelled")
        .when(timestamp < lit(test_start_date), "train")
        .otherwise("test")
    )


def count_by_label(examples: DataFrame, split: str) -> dict[float, int]:
    """Count the examples per label in the given split."""
    return dict(
        examples.filter(col("split") == split).groupBy("label").count().collect()
    )


def fit(warehouse: Warehouse, model_name: str, examples: DataFrame, size: int) -> None:
    """Fit to convergence on the train split, save the model as `model_name`, and record its iteration count.

    `size` is the number of training rows. Only hashed features that occur in them get a weight, so a small vocabulary
    produces a small model.
    """
    hashes_expr = f"array_distinct(transform(words, word -> string(pmod(xxhash64(word), {_NUM_FEATURES}))))"
    stages = [
        SQLTransformer(statement=f"SELECT *, {hashes_expr} AS hashes FROM __THIS__"),
        CountVectorizer(
            inputCol="hashes", outputCol="features", vocabSize=_NUM_FEATURES
        ),
        LogisticRegression(
            maxIter=_NO_ITERATION_LIMIT,
            tol=_TOLERANCE,
            regParam=_PRIOR_EXAMPLES / size,
            aggregationDepth=3,
        ),
    ]
    model = Pipeline(stages=stages).fit(examples.filter(col("split") == "train"))
    warehouse.save(f"_models/{model_name}", model.save)
    _upsert_metric(
        warehouse, model_name, "iterations", model.stages[-1].summary.totalIterations
    )


def with_probabilities(
    warehouse: Warehouse, model_name: str, examples: DataFrame
) -> DataFrame:
    """Score the examples with the saved model, adding a `probabilities` array with one entry per class."""
    scored = PipelineModel.load(warehouse.location(f"_models/{model_name}")).transform(
        examples
    )
    return scored.select(
        *examples.columns, vector_to_array("probability").alias("probabilities")
    )


def class_probability(label: int) -> Column:
    """Return the probability of one class, rounded because the last digits vary with task completion order."""
    return F.round(col("probabilities")[label], 6)


def evaluate_model(
    warehouse: Warehouse, model_name: str, scored: DataFrame, evaluator: Evaluator
) -> None:
    """Evaluate the model on the test split and record the metric in `MODEL_QUALITY`, or null if the split is empty."""
    test_df = scored.filter(col("split") == "test")
    metric_value = None if test_df.isEmpty() else evaluator.evaluate(test_df)
    logger.info(
        "%s reaches %s %s on the test rows",
        model_name,
        evaluator.getMetricName(),
        metric_value,
    )
    _upsert_metric(warehouse, model_name, evaluator.getMetricName(), metric_value)


def _upsert_metric(
    warehouse: Warehouse, model_name: str, metric: str, value: float | None
) -> None:
    metric_df = warehouse.spark.sql("SELECT ?, ?, ?", args=[model_name, metric, value])
    warehouse.merge(MODEL_QUALITY, metric_df.toDF(*MODEL_QUALITY.columns))

"""Forecast incident counts per day and category."""

import math
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    datediff,
    explode,
    lit,
    sequence,
    sin,
    sqrt,
    to_date,
    var_pop,
    when,
)

from wardlens.learning.classifier import MODEL_QUALITY
from wardlens.rules import CATEGORIES
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import Table
from wardlens.sources.warehouse import Warehouse

FORECAST = Table(
    "daily_forecast",
    "category string, forecast_date date, actual_count bigint, forecast_count double, baseline_count double",
    key=("category", "forecast_date"),
)

_DAYS_PER_YEAR = 365.25
# Expected effect size of weekday, season or one year of trend on the log of the daily total.
_TYPICAL_EFFECT = 0.2


def forecast_counts(
    warehouse: Warehouse,
    incidents: DataFrame,
    train_from: date,
    forecast_from: date,
    days: int,
) -> DataFrame:
    """Train on the period from `train_from` up to `forecast_from`, and store a forecast for the next `days` days.

    The baseline is each category's mean count. The forecast scales it by a volume factor from a Poisson regression
    of daily totals on weekday, season and trend; a single category is too sparse to estimate those effects.
    The RMSE of both the forecast and the baseline is recorded in `MODEL_QUALITY`.
    """
    date_col = col("forecast_date")
    daily_counts = materialize(
        _build_dense_daily_counts(
            incidents, train_from, forecast_from + timedelta(days - 1)
        )
    )
    is_train = date_col < lit(forecast_from)
    daily_totals = materialize(
        daily_counts.filter(is_train)
        .groupBy(date_col)
        .agg(F.sum("actual_count").alias("label"))
    )

    baseline = avg(when(is_train, col("actual_count"))).over(
        Window.partitionBy("category")
    )
    future_df = _with_volume_factor(
        daily_counts.withColumn("baseline_count", baseline).filter(~is_train),
        daily_totals,
        forecast_from,
    )
    forecast_df = future_df.withColumn(
        "forecast_count", col("baseline_count") * col("busyness")
    )

    stored_df = warehouse.replace(FORECAST, forecast_df)
    rmse_df = stored_df.agg(
        _rmse("forecast_count").alias("rmse"),
        _rmse("baseline_count").alias("baseline_rmse"),
    )
    metrics_df = rmse_df.unpivot(
        lit(FORECAST.name).alias("model"), rmse_df.columns, "metric", "value"
    )
    warehouse.merge(MODEL_QUALITY, metrics_df)
    return stored_df


def _with_volume_factor(
    future_df: DataFrame, daily_totals: DataFrame, origin: date
) -> DataFrame:
    """Add `busyness`, the predicted daily total as a multiple of the mean, fitted on the historical daily totals.

    Regularization grows with the relative variance of the totals, since noisier days carry less information. This
    limits overfitting to outlier days or a very sparse history.
    """
    num_days, mean, variance = daily_totals.agg(
        count("*"), avg("label"), var_pop("label")
    ).first()
    if not variance:
        return future_df.withColumn("busyness", lit(1.0))
    features = {"features": _calendar_features(col("forecast_date"), origin)}
    reg_param = variance / mean**2 / (num_days * _TYPICAL_EFFECT**2)
    regression = GeneralizedLinearRegression(
        family="poisson", regParam=reg_param, tol=1e-4
    )
    model = regression.fit(daily_totals.withColumns(features))
    return model.transform(future_df.withColumns(features)).withColumn(
        "busyness", col("prediction") / mean
    )


def _build_dense_daily_counts(
    incidents: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return `actual_count` for every standard category and day, filling missing combinations with 0."""
    observed_counts = incidents.groupBy(
        "category", to_date("event_ts").alias("forecast_date")
    ).count()
    return (
        incidents.sparkSession.tvf.explode(lit(list(CATEGORIES.standard)))
        .toDF("category")
        .withColumn("forecast_date", explode(sequence(lit(first_day), lit(last_day))))
        .join(observed_counts, ["category", "forecast_date"], "left")
        .select(
            "category", "forecast_date", coalesce("count", lit(0)).alias("actual_count")
        )
    )


def _calendar_features(date_col: Column, origin: date) -> Column:
    years = datediff(date_col, lit(origin)) / _DAYS_PER_YEAR
    weekday_dummies = [
        (F.weekday(date_col) == weekday).cast("double") for weekday in range(1, 7)
    ]
    return array_to_vector(
        array(years, sin(math.tau * years), cos(math.tau * years), *weekday_dummies)
    )


def _rmse(prediction_col: str) -> Column:
    return sqrt(avg((col(prediction_col) - col("actual_count")) ** 2))

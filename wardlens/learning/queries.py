"""Entry points that train and apply each model on an export folder.

Models, scores and the `model_quality` table are written to the warehouse at `target`, or by default to a new
warehouse in the shared checkpoint folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlens.cleaning.incidents import standardize_incidents
from wardlens.cleaning.snapshot import Snapshot
from wardlens.learning import categories, forecast, risks, themes
from wardlens.operators.skew import repartition_if_small
from wardlens.sources.tables import RAW_INCIDENTS, STAFF
from wardlens.sources.warehouse import Warehouse

# The export's last year is held out as the classifiers' test set.
TEST_FROM = date(2025, 1, 1)


def learn_category_from_description(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Suggest a category for every incident, for use when the reported category is missing or unreliable."""
    return categories.suggest_categories(
        Warehouse(spark, target),
        _load_incidents_with_descriptions(spark, folder),
        test_from,
    )


def learn_severe_incident_risk(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Predict each incident's probability of being high or critical, to rank unrated ones and flag unusual ratings."""
    return risks.predict_severe_risk(
        Warehouse(spark, target),
        _load_incidents_with_descriptions(spark, folder),
        test_from,
    )


def learn_late_action_risk(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Predict each action's probability of late completion, so at-risk actions can be followed up early."""
    snapshot = Snapshot(spark, folder)
    return risks.predict_late_risk(
        Warehouse(spark, target),
        snapshot.actions(),
        snapshot.incidents(),
        snapshot.read(STAFF),
        test_from,
    )


def forecast_daily_incidents(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    train_from: date = date(2023, 1, 1),
    forecast_from: date = date(2025, 12, 1),
    days: int = 28,
) -> DataFrame:
    """Return forecast and actual incident counts per category and day, as a reference for spike detection."""
    incidents = Snapshot(spark, folder).incidents()
    forecast_df = forecast.forecast_counts(
        Warehouse(spark, target), incidents, train_from, forecast_from, days
    )
    return forecast_df.drop("baseline_count")


def discover_description_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Find recurring themes that match no key phrase, as candidates for new key phrases and categories."""
    return themes.extract_description_themes(
        _load_incidents_with_descriptions(spark, folder)
    )


def _load_incidents_with_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Load standardized incidents, repartitioning small inputs to parallelize text processing."""
    return standardize_incidents(
        repartition_if_small(Snapshot(spark, folder).read(RAW_INCIDENTS), "incident_id")
    )

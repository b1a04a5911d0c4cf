"""Similarity scores for a patient's reports: one point each for location, category and event dates within one day."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lag, lit, struct, when

from wardlens.duplicates.marks import prepare_for_matching
from wardlens.operators.pairs import find_adjacent_pairs
from wardlens.operators.skew import repartition_by_key, find_hot_keys


def count_pairs_by_score(incidents: DataFrame) -> DataFrame:
    """Return the exact pair count per score for each patient with multiple reports. Expects materialized input.

    Counts are derived from group sizes without generating the pairs, so the cost is linear in the number of reports.
    """
    reports = prepare_for_matching(incidents).drop("incident_id")
    is_hot_key = find_hot_keys(reports, ["patient_id"]).test
    # Shuffle regular patients once and aggregate within partitions. Hot keys skip the repartition to avoid skew.
    return _count_pairs(
        repartition_by_key(reports.filter(~is_hot_key), "patient_id")
    ).unionByName(_count_pairs(reports.filter(is_hot_key)))


def find_full_match_pairs(incidents: DataFrame) -> DataFrame:
    """Return the report pairs that match on all three criteria. Expects materialized input."""
    pairs = find_adjacent_pairs(
        prepare_for_matching(incidents),
        ["patient_id", "location_id", "category"],
        "day",
        "incident_id",
    )
    return pairs.selectExpr(
        "first AS incident_a",
        "second AS incident_b",
        "patient_id",
        "apart AS days_apart",
    )


def _count_pairs(reports: DataFrame) -> DataFrame:
    """Count the pairs that match on each subset of the criteria, then derive per-score counts by inclusion-exclusion.

    Reports are counted per day for each grouping set of location and category. The windows run over those daily
    counts, so their size is bounded by the number of distinct days regardless of how many reports a patient has.
    """
    group_columns = ["patient_id", "location_id", "category"]
    grouping_sets = array(
        *map(
            _group_key,
            [(), ("location_id",), ("category",), ("location_id", "category")],
        )
    )
    exploded = reports.select("patient_id", "day", inline(grouping_sets)).dropna(
        subset="criteria"
    )

    day_window = Window.partitionBy(*group_columns).orderBy("day")
    day = col("day")
    criteria = col("criteria")
    count = col("count").cast("decimal(18,0)")
    preceding_count = F.sum("count").over(day_window) - col("count")
    previous_day_count = when(
        lag(day).over(day_window) == day - 1, lag("count").over(day_window)
    ).otherwise(0)
    # Each pair is counted twice here, so the totals are halved in the final aggregation.
    pair_counts = (
        exploded.groupBy(*group_columns, criteria, day)
        .count()
        .withColumn("any_time", count * (count - 1 + 2 * preceding_count))
        .withColumn(
            "close",
            when(
                day.isNotNull(), count * (count - 1 + 2 * previous_day_count)
            ).otherwise(0),
        )
    )
    sum_0, sum_1, sum_2, sum_3 = (
        F.sum(
            when(criteria == subset_size, col("any_time"))
            .when(criteria == subset_size - 1, col("close"))
            .otherwise(0)
        )
        for subset_size in range(4)
    )
    doubled_counts = (
        sum_0 - sum_1 + sum_2 - sum_3,
        sum_1 - 2 * sum_2 + 3 * sum_3,
        sum_2 - 3 * sum_3,
        sum_3,
    )
    return (
        pair_counts.groupBy("patient_id")
        .agg(
            F.sum(when(criteria == 0, col("count"))).alias("incident_count"),
            *(
                (doubled / 2).cast("bigint").alias(f"pairs_score_{score}")
                for score, doubled in enumerate(doubled_counts)
            ),
        )
        .filter(col("incident_count") > 1)
    )


def _group_key(compared: tuple[str, ...]) -> Column:
    """Build a report's grouping key from the `compared` columns, or null if any of them is null."""
    key_fields = [
        (col(name) if name in compared else lit(None)).alias(name)
        for name in ("location_id", "category")
    ]
    all_not_null = reduce(and_, map(isnotnull, compared), lit(True))
    return when(all_not_null, struct(lit(len(compared)).alias("criteria"), *key_fields))

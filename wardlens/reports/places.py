"""Reports on incident locations."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    inline,
    lit,
    row_number,
    spark_partition_id,
)

from wardlens.functions.text import folded
from wardlens.rules import SEVERE

_SKETCHES_PER_MERGE = 1000


def hotspots(incidents: DataFrame, locations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` registered locations per category, ranked by severe incident count, then by total count."""
    counts = incidents.groupBy("category", "location_id").agg(
        count_if(col("severity").isin(*SEVERE)).alias("severe_count"),
        count("category").alias("incident_count"),
    )
    rank_window = Window.partitionBy("category").orderBy(
        desc("severe_count"), desc("incident_count"), "location_id"
    )
    return (
        counts.filter(col("incident_count") > 0)
        .join(locations, "location_id")
        .select(
            "category", "location_id", "location_code", "severe_count", "incident_count"
        )
        .withColumn("place_rank", row_number().over(rank_window))
        .filter(col("place_rank") <= top_n)
    )


def frequent_unlinked_places(
    unlinked_incidents: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find free-text locations that make up at least `min_share` of the non-empty values, using a top-k sketch.

    The sketch has a fixed size that keeps its error below a tenth of `min_share`. A threshold of 0.75 * `min_share`
    therefore gives no false negatives, and no false positives with a share below half of `min_share`.
    """
    location_names = unlinked_incidents.select(
        folded(col("location_raw")).alias("place")
    ).filter(col("place") != "")
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    # Merge sketches in two stages so that no single task has to merge one from every other task.
    # Grouping by a constant returns no rows on empty input, where a global merge of zero sketches would fail.
    return (
        location_names.groupBy(floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .agg(
            expr(f"approx_top_k_accumulate(place, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("named"),
        )
        .groupBy(lit("all"))
        .agg(
            expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
            ).alias("leaders"),
            F.sum("named").alias("unlinked_total"),
        )
        .select(
            inline("leaders").alias("place_text", "count_estimate"), "unlinked_total"
        )
        .filter(col("count_estimate") >= 0.75 * min_share * col("unlinked_total"))
    )

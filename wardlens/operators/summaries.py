"""Summary statistics that compare grouped counts with their totals."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    desc,
    inline,
    lit,
    struct,
)

from wardlens.functions.ratios import percentage, ratio


def shares(
    df: DataFrame,
    by: str,
    count_name: str,
    share_name: str,
    decimals: int = 1,
    leave_out: str | None = None,
) -> DataFrame:
    """Return the count of each value of `by`, including null, and its percentage of the counted rows, largest first."""
    # Count conditionally, as a filter would be pushed down and evaluate the expression behind `by` a second time.
    count = (
        F.count("*") if leave_out is None else count_if(~col(by).eqNullSafe(leave_out))
    )
    counts = df.groupBy(by).agg(count.alias(count_name)).filter(col(count_name) > 0)
    total = counts.agg(F.sum(count_name)).scalar()
    return counts.withColumn(
        share_name, percentage(col(count_name), total, decimals)
    ).orderBy(desc(count_name), asc_nulls_last(by))


def find_spikes(
    counts: DataFrame,
    count_column: str,
    percentile: float,
    per: str | None = None,
    decimals: int = 6,
) -> DataFrame:
    """Return rows whose `count_column` is strictly above the interpolated percentile, overall or within each `per` group.

    Adds that `threshold` and the `mean`. The threshold is rounded to `decimals` before comparing; the default only
    removes floating-point noise, which could make a count appear to exceed a threshold that it equals.
    """
    aggregates = {
        "threshold": F.percentile(count_column, percentile),
        "total": F.sum(count_column),
        "buckets": F.count(count_column),
    }
    if per:
        aggregates = {
            name: agg.over(Window.partitionBy(per)) for name, agg in aggregates.items()
        }
    stats = struct(*(agg.alias(name) for name, agg in aggregates.items()))
    return (
        counts.withColumn("_level", stats if per else counts.agg(stats).scalar())
        .withColumns(
            {
                "mean": ratio(col("_level.total"), col("_level.buckets"), 1),
                "threshold": F.round(
                    col("_level.threshold").cast("decimal(28,6)"), decimals
                ).cast("double"),
            }
        )
        .filter(col(count_column) > col("threshold"))
        .drop("_level")
    )


def aggregate_per_column(
    df: DataFrame, columns: Iterable[str], **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Apply each of `agg_funcs` to every column in a single pass, returning one row per `column_name`."""

    def build_column_stats(column: str) -> Column:
        aggregates = (
            agg_func(column).alias(name) for name, agg_func in agg_funcs.items()
        )
        return struct(lit(column).alias("column_name"), *aggregates)

    return df.agg(array(*map(build_column_stats, columns)).alias("entries")).select(
        inline("entries")
    )


def conditional_counts(conditions: Mapping[str, Column]) -> list[Column]:
    """Return one named aggregate per condition, counting the rows where it is true."""
    return [count_if(condition).alias(name) for name, condition in conditions.items()]

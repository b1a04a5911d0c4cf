"""Change detection for incremental writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key according to `order_by`.

    Partial aggregation means each task shuffles one row per key rather than every version.
    """
    value_cols = [column for column in df.columns if column != key]
    return (
        df.groupBy(key)
        .agg(max_by(struct(*value_cols), struct(*order_by)).alias("last"))
        .select(key, "last.*")
    )


def diff_by_key(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows inserted or updated in `new_df`, plus the keys deleted from `old_df`, flagged as `removed`.

    Both inputs must have unique, non-null keys.
    """
    values = struct(*(column for column in old_df.columns if column not in key_cols))
    return (
        old_df.select(*key_cols, values.alias("before"))
        .join(new_df.select(*key_cols, values.alias("after")), list(key_cols), "full")
        .filter(~col("before").eqNullSafe(col("after")))
        .select(*key_cols, "after.*", col("after").isNull().alias("removed"))
    )

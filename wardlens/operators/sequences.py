"""Skew-tolerant window operations that never sort all rows of a hot key in one task.

Each hot key is range-partitioned into consecutive slices. Windows run within a slice, and one summary row per slice
carries state across slice boundaries. Every other key is a single slice and costs the same as a plain window.
These operators read their input more than once, so it should be stored or materialized.
"""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    get,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from wardlens.operators.joins import lookup_join
from wardlens.operators.skew import (
    HotKeys,
    repartition_by_key,
    find_hot_keys,
    get_shuffle_partitions,
)

_SLICE_COLUMN = "_slice"
_BOUNDARIES_PER_TASK = 4


class KeyedSequences:
    """Rows partitioned by `key` and ordered by the `order_by` columns, which must be non-null and have no ties."""

    def __init__(self, df: DataFrame, key: str, order_by: Sequence[str]):
        self._key = key
        self._order = list(order_by)
        hot_keys = find_hot_keys(df, [key])
        self._rows = (
            _with_slice_ids(df, hot_keys, [key, *order_by])
            if hot_keys.row_count
            else df.withColumn(_SLICE_COLUMN, lit(0))
        )
        self._hot_rows = self._rows.filter(hot_keys.test)

    def with_history(
        self, carry: Sequence[str] = (), recent: tuple[str, int] | None = None
    ) -> DataFrame:
        """Add the 1-based `position` and `previous`, a struct of the preceding row's ordering and `carry` columns.

        With `recent=(column, n)`, also add `recent_count`: the number of rows with the same key whose integer `column`
        is between 1 and n less than the current row's.
        """
        row_struct = struct(*self._order, *carry)
        slice_window = Window.partitionBy(self._key, _SLICE_COLUMN).orderBy(
            *self._order
        )
        key_window = Window.partitionBy(self._key).orderBy(_SLICE_COLUMN)
        slice_stats = self._hot_rows.groupBy(self._key, _SLICE_COLUMN).agg(
            count("*").alias("size"), F.max(row_struct).alias("last")
        )
        slice_offsets = slice_stats.select(
            self._key,
            _SLICE_COLUMN,
            (F.sum("size").over(key_window) - col("size")).alias("_rows_before"),
            lag("last").over(key_window).alias("_last_before"),
        )
        # Safe to broadcast: there is one row per slice, so the size depends only on the shuffle partition count.
        numbered = self._rows.join(
            broadcast(slice_offsets), [self._key, _SLICE_COLUMN], "left"
        ).withColumns(
            {
                "position": row_number().over(slice_window)
                + coalesce("_rows_before", lit(0)),
                "previous": coalesce(
                    lag(row_struct).over(slice_window), "_last_before"
                ),
            }
        )
        if recent:
            numbered = self._with_recent_count(numbered, *recent)
        return numbered.drop(_SLICE_COLUMN, "_rows_before", "_last_before")

    def group_links(self, groupings: Sequence[Mapping[str, Column]]) -> DataFrame:
        """Return an edge from each row to the next row in every group it belongs to, as (key, `node`, `target`).

        Each grouping maps names to values that rows with the same key must share; a row with a null in any of them is
        excluded from that grouping. Groupings with the same names form groups together. `order_by` must be a single id
        column. A group of n rows yields n - 1 edges, enough to connect it without all n * (n - 1) / 2 pairs.
        """
        (id_column,) = self._order
        field_names = list(
            dict.fromkeys(name for grouping in groupings for name in grouping)
        )
        group_keys = inline(
            array(*(_build_group_key(grouping, field_names) for grouping in groupings))
        )

        def explode_groups(df: DataFrame) -> DataFrame:
            return df.select(
                self._key, _SLICE_COLUMN, col(id_column).alias("node"), group_keys
            ).dropna("all", subset=field_names)

        group_columns = [self._key, _SLICE_COLUMN, *field_names]
        # Repartition before exploding so that each row is shuffled once rather than once per group.
        intra_slice_edges = explode_groups(
            repartition_by_key(self._rows, self._key, _SLICE_COLUMN)
        ).withColumn(
            "target",
            lead("node").over(Window.partitionBy(*group_columns).orderBy("node")),
        )
        cross_slice_edges = (
            explode_groups(self._hot_rows)
            .groupBy(*group_columns)
            .agg(F.min("node").alias("first"), F.max("node").alias("node"))
            .withColumn(
                "target",
                lead("first").over(
                    Window.partitionBy(self._key, *field_names).orderBy(_SLICE_COLUMN)
                ),
            )
        )
        columns = (self._key, "node", "target")
        return (
            intra_slice_edges.select(*columns)
            .unionByName(cross_slice_edges.select(*columns))
            .dropna(subset="target")
        )

    def _with_recent_count(
        self, df: DataFrame, column: str, lookback: int
    ) -> DataFrame:
        slice_window = Window.partitionBy(self._key, _SLICE_COLUMN).orderBy(column)

        def count_up_to(offset: int) -> Column:
            return count("*").over(
                slice_window.rangeBetween(Window.unboundedPreceding, offset)
            )

        lookback_window = (
            Window.partitionBy(self._key).orderBy(column).rangeBetween(-lookback, -1)
        )
        hot_key_counts = (
            self._hot_rows.groupBy(self._key, column)
            .count()
            .select(
                self._key,
                column,
                F.sum("count").over(lookback_window).alias("_across_slices"),
            )
        )
        counted = df.withColumn(
            "recent_count", count_up_to(-1) - count_up_to(-lookback - 1)
        )
        return (
            lookup_join(
                counted, hot_key_counts, [self._key, column], row_id=self._order[-1]
            )
            .withColumn("recent_count", coalesce("_across_slices", "recent_count"))
            .drop("_across_slices")
        )


def _build_group_key(
    grouping: Mapping[str, Column], field_names: Sequence[str]
) -> Column:
    all_not_null = reduce(and_, (value.isNotNull() for value in grouping.values()))
    return when(
        all_not_null,
        struct(*(grouping.get(name, lit(None)).alias(name) for name in field_names)),
    )


def _with_slice_ids(
    df: DataFrame, hot_keys: HotKeys, order_by: Sequence[str]
) -> DataFrame:
    """Give each hot-key row a slice id: the number of boundaries at or before it. A few boundaries are sampled per task."""
    sample_rate = min(
        1.0, _BOUNDARIES_PER_TASK * get_shuffle_partitions(df) / hot_keys.row_count
    )
    sampled = df.select(*order_by).sample(sample_rate, seed=1).filter(hot_keys.test)
    (boundaries_json,) = sampled.agg(
        to_json(sort_array(collect_list(struct(*order_by))))
    ).first()
    boundaries = json.loads(boundaries_json)

    # Binary search with one projection per level, which unlike a higher-order function stays in whole-stage codegen.
    sliced = df.withColumns(
        {_SLICE_COLUMN: lit(0), "_place": when(hot_keys.test, struct(*order_by))}
    )
    for level in reversed(range(len(boundaries).bit_length())):
        midpoints = from_json(
            lit(json.dumps(boundaries[2**level - 1 :: 2 ** (level + 1)])),
            ArrayType(sampled.schema),
        )
        upper_half = when(col("_place") >= get(midpoints, _SLICE_COLUMN), 1).otherwise(
            0
        )
        sliced = sliced.withColumn(_SLICE_COLUMN, 2 * col(_SLICE_COLUMN) + upper_half)
    return sliced.drop("_place")

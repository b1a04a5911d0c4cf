"""Size and skew heuristics for choosing join and partitioning strategies. They affect performance only, never results."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit, octet_length, when, xxhash64

# Maximum decompressed size of a broadcast table, as a multiple of the broadcast threshold.
_MAX_EXPANSION_FACTOR = 10
_BYTES_PER_VALUE = 24

# Session config for the fraction of rows sampled to detect hot keys.
HOT_KEY_SAMPLE_RATE_CONF = "spark.wardlens.hotKeyProbeRate"
_DEFAULT_SAMPLE_RATE = "0.01"
_MIN_SAMPLE_COUNT = 5

# An input is repartitioned if it has fewer file splits than cores, but enough data to keep a few tasks busy.
_SPLIT_BYTES = 2**23
_MIN_TASK_BYTES = 2**17
_MIN_TASKS = 4

# Session config for the maximum average number of rows per task in `repartition_by_key`.
ROWS_PER_TASK_CONF = "spark.wardlens.gatheredRowsPerTask"
_DEFAULT_ROWS_PER_TASK = "150000"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, preferring AQE's initial partition count if it is set."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast.

    Spark's size estimate must be within the session's `autoBroadcastJoinThreshold`. That estimate is based on
    compressed file sizes, so unless it is far below the threshold the uncompressed data is measured too.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = _estimate_size_bytes(df)
    if estimated_bytes > threshold:
        return False
    return (
        estimated_bytes * _MAX_EXPANSION_FACTOR <= threshold
        or _measure_size_bytes(df) <= threshold * _MAX_EXPANSION_FACTOR
    )


def repartition_if_small(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a small input by `columns` to increase parallelism ahead of expensive per-row work.

    Larger inputs are returned unchanged, so the shuffle size is bounded.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_size_bytes(df)
    num_partitions = min(cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions, *columns)
        if num_partitions >= _MIN_TASKS and size_bytes < cores * _SPLIT_BYTES
        else df
    )


def repartition_by_key(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a materialized `df` by `columns`, so that later grouping by any superset of them needs no shuffle.

    The partition count grows with the row count, in multiples of the core count. Spark would size partitions by
    compressed shuffle bytes, a poor guide to the memory that narrow rows need once exploded, grouped and sorted.
    """
    spark = df.sparkSession
    min_partitions = df.count() / int(
        spark.conf.get(ROWS_PER_TASK_CONF, _DEFAULT_ROWS_PER_TASK)
    )
    if min_partitions <= 1:
        return repartition_if_small(df.repartition(*columns), *columns)
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(cores * ceil(min_partitions / cores), *columns)


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys, identified by their `fingerprint` hashes, with each key's estimated share of the rows."""

    fingerprint: Column
    shares: Mapping[int, float]
    row_count: int

    @cached_property
    def test(self) -> Column:
        """Predicate that is true for rows with a hot key. It matches approximately `row_count` rows."""
        return self.fingerprint.isin(*self.shares) if self.shares else lit(False)

    def pieces(self, total_splits: int) -> Column:
        """Return the number of splits for a row's key, given `total_splits` for the whole table; 1 if the key is not hot."""
        hashes_by_splits = defaultdict(list)
        for key_hash, share in self.shares.items():
            hashes_by_splits[2 ** int(share * total_splits).bit_length()].append(
                key_hash
            )
        cases = (
            when(self.fingerprint.isin(hashes), num_splits)
            for num_splits, hashes in hashes_by_splits.items()
        )
        return coalesce(*cases, lit(1))


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> HotKeys:
    """Find the non-null keys that would each fill at least half of an average shuffle partition.

    There are at most two such keys per partition regardless of data size, and only their hashes are collected.
    """
    max_hot_keys = 2 * get_shuffle_partitions(df)
    sample_rate = float(
        df.sparkSession.conf.get(HOT_KEY_SAMPLE_RATE_CONF, _DEFAULT_SAMPLE_RATE)
    )
    fingerprint = xxhash64(*key)
    sampled = (
        df.select(*key)
        .sample(sample_rate, seed=0)
        .dropna()
        .select(fingerprint.alias("fingerprint"))
    )
    counts = dict(
        sampled.rollup("fingerprint")
        .count()
        .orderBy(desc("count"))
        .take(max_hot_keys + 1)
    )
    sample_size = counts.pop(None, 0)
    hot_counts = {
        key_hash: count
        for key_hash, count in counts.items()
        if count >= max(sample_size / max_hot_keys, _MIN_SAMPLE_COUNT)
    }
    return HotKeys(
        fingerprint,
        {key_hash: count / sample_size for key_hash, count in hot_counts.items()},
        round(sum(hot_counts.values()) / sample_rate),
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _measure_size_bytes(df: DataFrame) -> int:
    length_aggs = [
        F.sum(octet_length(column)) for column, dtype in df.dtypes if dtype == "string"
    ]
    row_count, *string_bytes = df.agg(F.count("*"), *length_aggs).first()
    return row_count * len(df.columns) * _BYTES_PER_VALUE + sum(
        filter(None, string_bytes)
    )

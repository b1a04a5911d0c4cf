"""Skew-tolerant joins for data where one join key, or null, accounts for a large share of the rows."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from wardlens.operators.skew import (
    fits_broadcast,
    find_hot_keys,
    get_shuffle_partitions,
)
from wardlens.sources.scratch import materialize

# Salts hash to partitions at random, so several per task are needed to balance the load.
_SALTS_PER_TASK = 16
# Maximum number of 64-bit words in a Bloom filter, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 2**21


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    row_id: str,
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join a large `df` to a `lookup` table with few rows per key. `how` is "left", "inner", "left_semi" or "left_anti".

    A side that is small enough is broadcast. Otherwise rows with hot or null keys are salted by a hash of `row_id`,
    each hot key in proportion to its size, and only the lookup rows for hot keys are replicated across the salts.
    Pass `probe` to inspect the keys in a cheaper DataFrame that contains all of them, such as `df` before an earlier join.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup = lookup.dropna(subset=join_keys)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), join_keys, how)
    probe_keys = (df if probe is None else probe).select(*join_keys)
    if fits_broadcast(probe_keys):
        lookup = lookup.join(broadcast(probe_keys), join_keys, "left_semi")
        # Even when the keys are small, the full rows may be wide enough to overload the task that gets a hot key.
        if fits_broadcast(df):
            return df.join(lookup, join_keys, how)

    total_salts = _SALTS_PER_TASK * get_shuffle_partitions(df)
    salts_per_key = find_hot_keys(probe_keys, join_keys).pieces(total_salts)
    num_salts = when(reduce(or_, map(isnull, join_keys)), total_salts).otherwise(
        salts_per_key
    )
    salted = df.withColumn("_salt", pmod(F.hash(row_id), num_salts))
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `on` is definitely not in `keys` and rows where it may be.

    Only the second part needs the exact join. The Bloom filter is stored as one row per word, so its size is bounded;
    beyond tens of millions of keys its false positive rate keeps rising. `keys` should be stored or materialized.
    """
    key_hash = xxhash64(on)
    word_index = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    bit_positions = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", expr("1L"), position) for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return df.join(broadcast(bloom_filter), may_match, "left_anti"), df.join(
        broadcast(bloom_filter), may_match, "left_semi"
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Drop most rows of a large `df` whose `on` is not in the materialized `keys`, ahead of an inner or semi join."""
    return df if fits_broadcast(df) else split_by_bloom_filter(df, keys, on)[1]


def sparse_join(df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Left join a materialized `df` to a `lookup` that matches few of its rows. Definite non-matches skip the shuffle."""
    if fits_broadcast(df):
        return df.join(lookup, on, "left")
    lookup = materialize(lookup)
    unmatched, candidates = split_by_bloom_filter(df, lookup, on)
    return candidates.join(lookup, on, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def with_exists_flag(
    df: DataFrame, ids: DataFrame, on: str, row_id: str, name: str
) -> DataFrame:
    """Add a boolean column `name` indicating whether the value of `on` exists in `ids`, which must be distinct."""
    flagged = lookup_join(df, ids.select(on, lit(True).alias(name)), on, row_id)
    return flagged.withColumn(name, col(name).isNotNull())


def fill_missing_ids(
    df: DataFrame,
    reference: DataFrame,
    id_column: str,
    match_key: Column,
    reference_key: Column,
    row_id: str,
) -> DataFrame:
    """Fill nulls in `id_column` with the smallest id in `reference` whose `reference_key` equals the row's `match_key`.

    Adds `link_source`: "given" if the id was already present, "filled" if it was looked up, otherwise "none".
    """
    has_id = col(id_column).isNotNull()
    reference_ids = reference.select(reference_key.alias("_key"), id_column)
    id_lookup = reference_ids.groupBy("_key").agg(F.min(id_column).alias("_found"))
    keyed = df.withColumn("_key", when(~has_id, match_key))
    if fits_broadcast(reference_ids):
        joined = keyed.join(broadcast(id_lookup), "_key", "left")
    else:
        # Most rows already have an id and can skip the shuffle.
        looked_up = lookup_join(keyed.filter(~has_id), id_lookup, "_key", row_id)
        joined = df.filter(has_id).unionByName(looked_up, allowMissingColumns=True)
    link_source = (
        when(has_id, "given")
        .when(col("_found").isNotNull(), "filled")
        .otherwise("none")
    )
    filled = joined.withColumns(
        {id_column: coalesce(id_column, "_found"), "link_source": link_source}
    )
    return filled.drop("_key", "_found")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)

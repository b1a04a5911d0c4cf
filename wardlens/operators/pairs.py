"""Approximate matching using equi-joins instead of a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from wardlens.operators.joins import lookup_join
from wardlens.operators.skew import get_shuffle_partitions
from wardlens.sources.scratch import materialize


def find_adjacent_pairs(
    df: DataFrame,
    key: Sequence[str],
    bin_column: str,
    row_id: str,
    tile_rows: int = 500,
) -> DataFrame:
    """Return pairs with equal `key` whose integer `bin_column` differs by at most 1, as (key, `first`, `second`, `apart`).

    The cost is proportional to the number of pairs returned. An oversized (key, bin) block is split into tiles of about
    `tile_rows` rows, which are distributed across tasks. `df` is read several times.
    """
    block_key = [*key, bin_column]
    df = df.select(*block_key, row_id).dropna()
    oversized_blocks = materialize(
        df.groupBy(*block_key)
        .agg(ceil(count("*") / tile_rows).alias("tiles"))
        .filter(col("tiles") > 1)
    )
    num_tiles = coalesce("tiles", lit(1))

    tiled = lookup_join(df, oversized_blocks, block_key, row_id).select(
        *block_key,
        pmod(xxhash64(row_id), num_tiles).alias("tile"),
        col(row_id).alias("host")
    )
    shifted = df.withColumn("apart", explode(lit([0, 1]))).withColumn(
        bin_column, col(bin_column) - col("apart")
    )
    replicated = lookup_join(shifted, oversized_blocks, block_key, row_id).select(
        *block_key,
        explode(sequence(lit(0), num_tiles - 1)).alias("tile"),
        col(row_id).alias("guest"),
        "apart"
    )
    # An explicit partition count stops AQE from coalescing tiles, which are small as input but produce many pairs.
    return (
        tiled.repartition(get_shuffle_partitions(df), *block_key, "tile")
        .join(replicated, [*block_key, "tile"])
        .filter((col("apart") == 1) | (col("host") < col("guest")))
        .select(
            *key,
            least("host", "guest").alias("first"),
            greatest("host", "guest").alias("second"),
            "apart"
        )
    )


def join_within_one_edit(
    texts: DataFrame, words: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join distinct `text` values to distinct `word` values within edit distance 1, adding the distance as `edits`.

    Two such strings become equal after deleting at most one character from each, so the deletion variants serve as the
    join key. The alphabet size and string length bound how many distinct strings can share a variant.
    """
    max_word_length = words.agg(F.max(length("word"))).scalar()
    return (
        texts.filter(length("text") <= max_word_length + 1)
        .withColumn("_deletion", _explode_deletion_hashes("text"))
        .join(
            words.withColumn("_deletion", _explode_deletion_hashes("word")),
            [*on, "_deletion"],
        )
        .drop("_deletion")
        .withColumn("edits", levenshtein("text", "word", 1))
        .filter(col("edits") >= 0)
        .distinct()
    )


def _explode_deletion_hashes(column: str) -> Column:
    """Explode a string into the distinct hashes of itself and its single-character deletion variants."""
    positions = sequence(lit(1), length(column) + 1)
    hashes = transform(
        positions, lambda position: xxhash64(overlay(column, lit(""), position, 1))
    )
    return explode(array_distinct(hashes))

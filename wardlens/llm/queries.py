"""Queries that run the corpus operators with production settings on the tables in a corpus folder.

A corpus folder contains the `documents`, `pages`, `labels` and `benchmark` tables, each stored as `NAME.parquet`.
"""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from wardlens.llm import (
    bpe,
    decontamination,
    language_model,
    licenses,
    near_duplicates,
    quality,
    sharding,
    toxicity,
    url_filter,
)
from wardlens.operators.skew import repartition_if_small
from wardlens.sources.scratch import materialize
from wardlens.sources.warehouse import Warehouse

# Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", url_filter.ALLOW),
    ("example.com", "/en/", url_filter.BLOCK),
    ("www.example.com", "/en/", url_filter.ALLOW),
    ("net", "/es/", url_filter.BLOCK),
    ("net", "/fr/", url_filter.BLOCK),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.3


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a recurrent model trained on 6/7 of the corpus."""
    docs = read_documents(spark, folder)
    is_held_out = _is_held_out(folds=7)
    model = language_model.train(docs.filter(~is_held_out))
    train_tokens = lit(model.vocabulary.total).cast("bigint")
    scored = language_model.score(docs, model).withColumns(
        {"held_out": is_held_out, "train_tokens": train_tokens}
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the crawl policy's allow or block verdict for each page, with the matching rule."""
    rules = spark.createDataFrame(
        pa.table(list(map(list, zip(*URL_RULES))), ["host", "path", "verdict"])
    )
    return url_filter.classify_urls(
        read_table(spark, folder, "pages"), url_filter.build_index(rules)
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, and whether deduplication keeps the document."""
    classes = near_duplicates.assign_duplicate_classes(read_documents(spark, folder))
    return classes.withColumn("kept", col("doc_id") == col("class_id"))


def token_digests(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and of the decoded text."""
    return bpe.round_trip(read_documents(spark, folder), load_codec(tokenizer)).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        _list_digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main quality counts, the rules it fails, and whether it is kept."""
    base_metrics = lit([threshold.measure for threshold in quality.BASE_THRESHOLDS])
    return quality.assess_quality(read_documents(spark, folder)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("failed", base_metrics).alias("base_failed"),
        "kept",
        array_join("failed", ",").alias("failed_rules"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words in benchmark passages, with a count and digest of the matched items."""
    hits = decontamination.find_contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return hits.select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        _list_digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on 75% of the labels."""
    docs = read_documents(spark, folder)
    scored = toxicity.score(
        docs, toxicity.train(docs, read_training_labels(spark, folder))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(folds=4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences detected in each document and the containment score of its best match."""
    return licenses.scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        size("matches").cast("bigint").alias("n_matches"),
        array_join("licenses", ",").alias("licenses"),
        array_max("matches.containment").alias("best_containment"),
    )


def shard_assignments(
    spark: SparkSession, folder: str, target: str | None = None, shards: int = 16
) -> DataFrame:
    """Assign each document a shard and position, balancing shards by bytes. The slot map is written to `target`."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = materialize(
        read_table(spark, folder, "documents").select(
            "doc_id",
            (length(text_bytes).cast("bigint") + 1).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            xxhash64(text_bytes).alias("text_hash"),
        )
    )
    slot_map = sharding.rebalance(
        Warehouse(spark, target), records, col("size"), shards, group_col="text_hash"
    )
    return sharding.assign_shards(records, slot_map, group_col="text_hash").selectExpr(
        *(
            "doc_id",
            "size",
            "text_crc32",
            "'bytes' AS law",
            "shard",
            "position AS slot",
        ),
        *(
            "CAST(NULL AS int) AS grown_shard",
            "virtual_slot",
            f"{slot_map.version} AS map_version",
        ),
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to parallelize expensive text processing."""
    return repartition_if_small(read_table(spark, folder, "documents"), "doc_id")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training split of the labels. The other 25% is held out for evaluation."""
    return read_table(spark, folder, "labels").filter(~_is_held_out(folds=4))


def load_codec(path: str | None = None) -> bpe.BytePairCodec:
    """Load the tokenizer at `path`, defaulting to the standard tokenizer file in $TOKENIZER_DIR."""
    return bpe.BytePairCodec(
        path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _is_held_out(folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)


def _list_digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)

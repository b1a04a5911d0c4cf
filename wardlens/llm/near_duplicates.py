"""Cluster near-duplicate documents by the weighted Jaccard similarity of their bags of word shingles.

Words are split on ASCII whitespace, with A to Z lower-cased. A text shorter than a shingle counts as one shingle.
Null is treated as empty, and all texts without words are duplicates of each other. Two texts are joined by an edge if
their exact similarity meets the threshold, and each connected component is a duplicate class.

1. Exact duplicates are collapsed into one node, so a group of copies costs the same as a single text.
2. Nodes that agree on a band of their BagMinHash signatures share an LSH bucket. Each is verified only against the
   bucket's pivot (its most frequent text), which resolves most buckets of any size with one comparison per member.
3. A bucket that still spans several classes may contain undiscovered edges. Its members go through a lossless prefix
   filter (Xiao et al., 2008), which only pairs texts from different classes that can still meet the threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    isnull,
    least,
    left,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sha2,
    shiftleft,
    struct,
    unhex,
)

from wardlens.llm.arrays import to_list_array, to_struct_array
from wardlens.llm.bag_minhash import Bags, compute_band_keys, compute_signatures
from wardlens.llm.tasks import apply_vectorized
from wardlens.operators.graph import connected_components
from wardlens.operators.joins import lookup_join, split_by_bloom_filter
from wardlens.sources.scratch import materialize

# Tolerance added to bounds so that floating-point error can't exclude a pair that is exactly on the threshold.
_EPSILON = 1e-6
# When two texts share a prefix shingle, the smaller one is the "host". They form a candidate pair if each one's size
# is at most the other's `reach` (maximum partner size).
_HOST_COLUMNS = (
    "component AS other",
    "node AS target",
    "size AS host_size",
    "reach AS host_reach",
)
_CANDIDATE_CONDITION = (
    "component != other AND host_size <= least(size, reach) AND size <= host_reach"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6

    @property
    def miss_probability(self) -> float:
        """Probability that two texts exactly on the threshold share no bucket (0.00006 by default)."""
        return (1 - self.threshold**self.band_rows) ** self.bands


def assign_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    config: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return one row per input row with its `class_id` (smallest id in the class) and `class_size` (row count).

    Duplicate rows are counted separately. Rows with a null id are assigned a class like any other row; `class_id` is
    null if every id in the class is null.
    """
    rows, digest_classes = _compute_digest_classes(docs, id_col, text_col, config)
    rows_with_class = lookup_join(
        rows, digest_classes.select("digest", "class_id", "class_size"), "digest", "row"
    )
    return rows_with_class.select(col("id").alias(id_col), "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    config: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep exactly one unmodified row per class, one with the smallest id. Rows without duplicates aren't shuffled."""
    _, digest_classes = _compute_digest_classes(docs, id_col, text_col, config)
    duplicate_digests = materialize(
        digest_classes.filter(col("class_size") > 1).select("digest", "is_first")
    )
    unique_docs, candidate_docs = split_by_bloom_filter(
        _pack_with_digest(docs, id_col, text_col), duplicate_digests, "digest"
    )
    first_per_digest = candidate_docs.groupBy("digest").agg(
        min_by("doc", struct(isnull("id"), "id")).alias("doc")
    )
    deduplicated = first_per_digest.join(duplicate_digests, "digest", "left").filter(
        "is_first IS NOT FALSE"
    )
    return unique_docs.select("doc.*").union(deduplicated.select("doc.*"))


def _pack_with_digest(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = coalesce(text_col, lit(""))
    digest = unhex(left(sha2(text, 256), lit(32)))
    return docs.select(
        struct("*").alias("doc"), col(id_col).alias("id"), digest.alias("digest")
    )


def _compute_digest_classes(
    docs: DataFrame, id_col: str, text_col: str, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `id` and `digest`, and each digest's class. `is_first` marks the class representative."""
    hashed_docs = _pack_with_digest(docs, id_col, text_col).select(
        "id", "digest", col("doc")[text_col].alias("text")
    )
    bands = _bands(col("text"), config).alias("bands")
    rows = materialize(
        hashed_docs.select("id", "digest", bands).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    nodes = materialize(
        rows.groupBy("digest").agg(
            F.min("row").alias("node"),
            F.min("id").alias("id"),
            count("*").alias("copies"),
            any_value("bands").alias("bands"),
        )
    )
    bucket_members = materialize(_get_bucket_members(nodes))

    # Shuffle only the texts that share a bucket with another text.
    candidate_nodes = materialize(
        nodes.join(bucket_members.select("node").distinct(), "node").select(
            "digest", "node"
        )
    )
    _, candidate_docs = split_by_bloom_filter(
        hashed_docs.drop("id"), candidate_nodes, "digest"
    )
    texts = materialize(
        candidate_docs.dropDuplicates(["digest"])
        .join(candidate_nodes, "digest")
        .select("node", "text")
    )

    labeled_nodes = nodes.drop("bands").join(
        _find_connected_components(bucket_members, texts, config), "node", "left"
    )
    labeled_nodes = materialize(
        labeled_nodes.withColumn("component", coalesce("component", "node"))
    )
    class_stats = labeled_nodes.groupBy("component").agg(
        F.min("id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min(struct(isnull("id"), "id", "digest"))["digest"].alias("first"),
    )
    return rows, lookup_join(
        labeled_nodes, class_stats, "component", "node"
    ).withColumn("is_first", col("digest") == col("first"))


def _bands(text: Column, config: SimilarityConfig) -> Column:
    def hash_batch(texts: pa.Array) -> pa.Array:
        signatures = compute_signatures(
            Bags.of_shingles(texts, config.shingle_words),
            config.bands * config.band_rows,
        )
        return to_list_array(
            compute_band_keys(signatures, config.bands).ravel(),
            np.arange(len(texts) + 1) * config.bands,
        )

    return apply_vectorized(hash_batch, text, "array<bigint>", slice_bytes=2**19)


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the `bucket`, `node` and `pivot` for every member of a bucket with more than one node."""
    entries = nodes.select("node", "copies", explode("bands").alias("bucket"))
    # The pivot is the node with the most copies, with ties broken by smallest node id. Packing both into one
    # integer lets a plain min aggregate select it.
    rank = col("node") - shiftleft(least("copies", lit(127)).cast("bigint"), 56)
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min(rank).alias("rank"), count("*").alias("size"))
        .filter("size > 1")
    )
    pivots = materialize(
        shared_buckets.select("bucket", pmod("rank", lit(2**56)).alias("pivot"))
    )
    _, candidate_entries = split_by_bloom_filter(
        entries.drop("copies"), pivots, "bucket"
    )
    return lookup_join(candidate_entries, pivots, "bucket", "node", "inner")


def _find_connected_components(
    bucket_members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the `component` of each `node` in `texts`, accounting for all similarity edges within each bucket."""
    non_pivots = bucket_members.filter("node != pivot")
    edges = texts.selectExpr("node", "node AS target")
    edges = edges.union(
        _verified(non_pivots.selectExpr("node", "pivot AS target"), texts, config)
    )
    components = connected_components(edges, ["target"])

    labeled_members = non_pivots.join(components, "node")
    unresolved_buckets = (
        labeled_members.groupBy("bucket").agg(_has_multiple_classes()).filter("mixed")
    )
    unresolved_nodes = lookup_join(
        labeled_members,
        unresolved_buckets,
        "bucket",
        "node",
        "left_semi",
        probe=non_pivots,
    )
    prefixes = _compute_prefix_shingles(
        texts.join(unresolved_nodes.select("node", "component").distinct(), "node"),
        config,
    )

    # Compare against each shingle's most central text first. This merges large clusters early and avoids
    # pairwise comparisons between their members.
    new_edges = _verified(_pairs_with_central_hosts(prefixes), texts, config)
    if not new_edges.isEmpty():
        edges = edges.union(new_edges)
        components = connected_components(edges, ["target"])
        prefixes = materialize(prefixes.drop("component").join(components, "node"))
    new_edges = _verified(_pairs_with_all_hosts(prefixes), texts, config)
    return (
        components
        if new_edges.isEmpty()
        else connected_components(edges.union(new_edges), ["target"])
    )


def _has_multiple_classes() -> Column:
    return (F.min("component") != F.max("component")).alias("mixed")


def _verified(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the (`node`, `target`) pairs whose exact similarity meets the threshold."""

    def compute_similarity(batch: pa.StructArray) -> pa.Array:
        encoded = pa.concat_arrays(batch.flatten()).dictionary_encode(
            null_encoding="encode"
        )
        bags = Bags.of_shingles(encoded.dictionary, config.shingle_words)
        return pa.array(
            [
                bags.similarity(*pair)
                for pair in encoded.indices.to_numpy().reshape(2, -1).T
            ],
            pa.float64(),
        )

    pairs = materialize(pairs.select("node", "target").distinct())
    if pairs.isEmpty():
        return pairs
    with_node_text = lookup_join(pairs, texts, "node", "target", "inner")
    text_pairs = lookup_join(
        with_node_text,
        texts.toDF("target", "other_text"),
        "target",
        "node",
        "inner",
        probe=pairs,
    )
    is_similar = (
        apply_vectorized(compute_similarity, struct("text", "other_text"), "double")
        >= config.threshold
    )
    return materialize(text_pairs.filter(is_similar).select("node", "target"))


def _compute_prefix_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each node's prefix: the shingles that could be the rarest it shares with a similar text in another class.

    With shingles ordered rarest first, the overlap of two texts is at most the node's remaining weight from their
    first shared shingle onwards. `reach` is the maximum partner size for which that overlap meets the threshold.
    Shingles that occur in only one class are dropped, since they can't contribute to an overlap between classes.
    """

    def build_bags(batch: pa.Array) -> pa.Array:
        elements, weights, bounds, sizes = Bags.of_shingles(batch, config.shingle_words)
        entries = to_struct_array(
            shingle=elements.view(np.int64),
            weight=weights,
            size=np.repeat(sizes, np.diff(bounds)),
        )
        return to_list_array(entries, bounds)

    bags = apply_vectorized(
        build_bags, col("text"), "array<struct<shingle:bigint, weight:int, size:int>>"
    )
    postings = materialize(
        texts.withColumn("bag", bags).select("node", "component", inline("bag"))
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(count("*").alias("texts"), _has_multiple_classes())
        .filter("mixed")
    )
    suffix_window = (
        Window.partitionBy("node")
        .orderBy(desc("texts"), "shingle")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    suffix_weight = col("rest") + _EPSILON
    size = col("size")
    threshold = config.threshold
    return materialize(
        lookup_join(postings, shared_shingles, "shingle", "node", "inner")
        .withColumn("rest", F.sum("weight").over(suffix_window))
        .filter(suffix_weight >= threshold * size)
        .select(
            "shingle",
            "node",
            "component",
            "size",
            floor(suffix_weight * (1 + 1 / threshold) - size).alias("reach"),
        )
    )


def _pairs_with_central_hosts(prefixes: DataFrame) -> DataFrame:
    hosts = prefixes.filter("reach >= size").selectExpr("shingle", *_HOST_COLUMNS)
    most_central = max_by(
        struct(*hosts.columns[1:]), expr("struct(host_reach / host_size, target)")
    )
    central_hosts = (
        hosts.groupBy("shingle")
        .agg(most_central.alias("host"))
        .select("shingle", "host.*")
    )
    return lookup_join(prefixes, central_hosts, "shingle", "node", "inner").filter(
        _CANDIDATE_CONDITION
    )


def _pairs_with_all_hosts(prefixes: DataFrame) -> DataFrame:
    """Generate candidate pairs by pruning on per-class size bounds, then joining to the remaining classes' members."""
    hosts = prefixes.filter("reach >= size").selectExpr("shingle", *_HOST_COLUMNS)
    class_bounds = hosts.groupBy("shingle", "other").agg(
        F.min("host_size").alias("host_size"), F.max("host_reach").alias("host_reach")
    )
    candidate_classes = (
        lookup_join(prefixes, class_bounds, "shingle", "node", "inner")
        .filter(_CANDIDATE_CONDITION)
        .drop("host_size", "host_reach")
    )
    return lookup_join(
        hosts, materialize(candidate_classes), ["shingle", "other"], "target", "inner"
    ).filter(_CANDIDATE_CONDITION)

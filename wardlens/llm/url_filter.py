"""URL allowlist and blocklist filtering, with host and path rules stored in memory-mapped arrays sorted by digest.

A rule matches its host and all subdomains when the rule's path is a prefix of the URL's path. Among matching rules,
the longest combined host and path takes precedence, with ties broken by the longer host.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from wardlens.llm.storage import create_file
from wardlens.llm.tasks import ship_library, apply_vectorized
from wardlens.operators.joins import lookup_join
from wardlens.sources.scratch import materialize, new_scratch_path

ALLOW, BLOCK = "allow", "block"

# Must match the seed of Spark's xxhash64, which computes the stored digests.
_SEED = 42
_FILE_BYTES = 2**26
_ENTRY_BYTES = 32


@dataclass(frozen=True)
class RuleIndex:
    """URL rule index. `entries` maps each rule `key` to its `verdict`, and each host to its rules' `path_lengths`.

    `files` lists the sorted index shards distributed to every executor, and is empty if the index is too large.
    `host_labels` is the maximum number of labels in any rule's host.
    """

    entries: DataFrame
    files: tuple[str, ...]
    host_labels: int


class DigestArray:
    """Index entries sorted by `digest`. When memory-mapped, only the pages that a lookup accesses are read."""

    def __init__(self, entries: pa.RecordBatch):
        self.entries = entries
        self._digests = entries["digest"].to_numpy()

    def find(self, digests: np.ndarray, keys: pa.Array) -> np.ndarray:
        """Return the index of each key, or -1 if absent. Stored keys are compared to rule out hash collisions."""
        indices = np.full(len(digests), -1)
        cursor, stop = (
            np.searchsorted(self._digests, digests, side) for side in ("left", "right")
        )
        while len(pending := np.flatnonzero(cursor < stop)):
            is_match = pc.equal(
                self.entries["key"].take(cursor[pending]), keys.take(pending)
            ).to_numpy(zero_copy_only=False)
            indices[pending[is_match]] = cursor[pending[is_match]]
            cursor += 1
        return indices


def build_index(
    rules: DataFrame, max_bytes: int = 2**32, file_bytes: int = _FILE_BYTES
) -> RuleIndex:
    """Index `rules` (`host`, `path`, `verdict`) and copy the index to each executor's disk if it fits in `max_bytes`.

    A null path is treated as empty and matches every path. Rules with no host, no verdict, or a path that cannot prefix
    a URL path are dropped. An unknown verdict raises an error. If a rule has both verdicts, block takes precedence.
    """
    spark = rules.sparkSession
    host = col("host")
    path = col("path")
    verdict = col("verdict")
    checked_verdict = when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        raise_error(concat(lit("verdict "), verdict))
    )
    valid_rules = (
        rules.dropna(subset="verdict")
        .select(
            _lower_ascii(host).alias("host"),
            coalesce(path, lit("")).alias("path"),
            checked_verdict.alias("verdict"),
        )
        .filter(host.rlike(r"\A[^/]+\z") & ((path == "") | path.startswith("/")))
    )
    entries = materialize(
        valid_rules.select(concat(host, path).alias("key"), "verdict")
        .unionByName(
            valid_rules.select(host.alias("key"), F.length(path).alias("length")),
            allowMissingColumns=True,
        )
        .groupBy("key")
        .agg(
            F.max(verdict).alias("verdict"), collect_set("length").alias("path_lengths")
        )
    )
    label_count = size(split(substring_index("key", "/", 1), r"\."))
    index_bytes, host_labels = entries.agg(
        F.sum(octet_length("key") + _ENTRY_BYTES), F.max(label_count)
    ).first()
    if not index_bytes or index_bytes > max_bytes:
        return RuleIndex(entries, (), host_labels or 1)

    index_dir = new_scratch_path(spark, "url-rules")
    shard_names = [
        f"url-rules-{uuid.uuid4().hex}.arrow"
        for _ in range(1 + index_bytes // file_bytes)
    ]

    def write_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.drop_columns("file").sort_by("digest").combine_chunks()
        with create_file(
            f"{index_dir}/{shard_names[key[0].as_py()]}"
        ) as file, pa.ipc.new_file(file, table.schema) as writer:
            writer.write_table(table)
        return pa.table({"file": [key[0].as_py()]})

    ship_library(spark)
    sharded = entries.withColumn("digest", xxhash64("key")).withColumn(
        "file", pmod("digest", lit(len(shard_names)))
    )
    written = {
        shard_names[row.file]
        for row in sharded.groupBy("file")
        .applyInArrow(write_shard, "file bigint")
        .collect()
    }
    for name in written:
        spark.sparkContext.addFile(f"{index_dir}/{name}")
    return RuleIndex(
        entries,
        tuple(name if name in written else "" for name in shard_names),
        host_labels,
    )


def classify_urls(
    pages: DataFrame,
    index: RuleIndex,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Return `host`, `path`, the best matching `rule` and `verdict` for every row, even with a null or duplicate id.

    The host runs from the first "://" to the next "/", "?" or "#", with ASCII letters lowercased. The path follows it,
    up to "?" or "#". Both are empty if the URL is null or has no "://". If no rule matches, `rule` is null and the
    verdict is `default`. No shuffle is needed unless the index was too large to distribute, in which case the same keys
    are looked up with joins.
    """
    host, path = (
        regexp_extract(coalesce(url_col, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    urls = pages.select(
        col(id_col).alias("id"), _lower_ascii(host).alias("host"), path.alias("path")
    )
    suffixes = [
        substring_index("host", ".", -label_count)
        for label_count in range(1, index.host_labels + 1)
    ]
    urls = urls.withColumn("domains", array_distinct(array(suffixes)))
    classified = (
        _match_by_index_lookup(urls, index.files)
        if index.files
        else _match_by_join(urls, index.entries)
    )
    verdict = coalesce("best.verdict", lit(default))
    return classified.select(
        col("id").alias(id_col), "host", "path", "best.rule", verdict.alias("verdict")
    )


def _match_by_index_lookup(urls: DataFrame, files: Sequence[str]) -> DataFrame:
    def find_best_rules(batch: pa.StructArray) -> pa.Array:
        domains = batch.field("domains")
        paths = batch.field("path").to_pylist()
        url_indices = np.repeat(
            np.arange(len(batch)), domains.value_lengths().to_numpy()
        ).tolist()
        host_matches = _lookup_keys(
            files, domains.flatten().to_pylist(), "key", "path_lengths"
        )
        candidates = sorted(
            (
                len(host) + length,
                len(host),
                url_indices[idx],
                host + paths[url_indices[idx]][:length],
            )
            for idx, host, lengths in host_matches
            for length in lengths
            if length <= len(paths[url_indices[idx]])
        )
        best_rules = [None] * len(batch)
        for idx, rule, verdict in sorted(
            _lookup_keys(files, [key for *_, key in candidates], "key", "verdict")
        ):
            best_rules[candidates[idx][2]] = {"rule": rule, "verdict": verdict}
        return pa.array(
            best_rules, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    return urls.withColumn(
        "best",
        apply_vectorized(
            find_best_rules, struct("domains", "path"), "rule string, verdict string"
        ),
    )


def _lookup_keys(files: Sequence[str], keys: list[str], *columns: str) -> list[tuple]:
    """For each key found in the index, return its position in `keys` followed by the entry's `columns`."""
    digests = np.fromiter(
        (xxhash.xxh64_intdigest(key.encode(), _SEED) for key in keys), np.uint64
    ).view(np.int64)
    key_array = pa.array(keys, pa.string())
    shard_ids = digests % len(files)
    hits = []
    for shard_id, name in enumerate(files):
        if name:
            shard = _load_mmap_index(name)
            key_idx = np.flatnonzero(shard_ids == shard_id)
            entry_idx = shard.find(digests[key_idx], key_array.take(key_idx))
            entries = shard.entries.take(entry_idx[entry_idx >= 0])
            hits += zip(
                key_idx[entry_idx >= 0].tolist(),
                *(entries[column].to_pylist() for column in columns),
            )
    return hits


@lru_cache(maxsize=256)
def _load_mmap_index(name: str) -> DigestArray:
    return DigestArray(
        pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0)
    )


def _match_by_join(urls: DataFrame, entries: DataFrame) -> DataFrame:
    urls = materialize(urls.withColumn("row", monotonically_increasing_id()))
    host_matches = lookup_join(
        urls.select("row", "path", explode("domains").alias("key")),
        entries,
        "key",
        "row",
        "inner",
    )
    candidates = (
        host_matches.withColumn("length", explode("path_lengths"))
        .filter(col("length") <= F.length("path"))
        .select(
            "row",
            F.length("key").alias("host_length"),
            concat("key", left("path", "length")).alias("key"),
        )
    )
    best_rule = max_by(
        struct(col("key").alias("rule"), "verdict"),
        struct(F.length("key"), "host_length"),
    )
    rule_matches = (
        lookup_join(candidates, entries, "key", "row", "inner")
        .groupBy("row")
        .agg(best_rule.alias("best"))
    )
    return urls.join(rule_matches, "row", "left")


def _lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count_distinct, length, lit, octet_length

from tests.comparison import bag
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from wardlens.llm import queries, sharding


def assert_contiguous_positions(shard_positions):
    by_shard = defaultdict(list)
    for shard, position in shard_positions:
        by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in by_shard.values()
    )


def spread(df, size_col="size"):
    shard_sizes = [total for _, total in df.groupBy("shard").sum(size_col).collect()]
    return len(shard_sizes), (max(shard_sizes) - min(shard_sizes)) / (
        sum(shard_sizes) / len(shard_sizes)
    )


def test_rebalance_updates_stored_slot_map_and_limits_data_movement(spark, warehouse):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "1 + id % 997 AS size"
    )
    initial, unchanged, scaled_up, scaled_down = (
        sharding.rebalance(warehouse, docs_df, col("size"), n) for n in (16, 16, 17, 8)
    )
    for slot_map in (initial, scaled_up, scaled_down):
        num_shards, imbalance = spread(
            docs_df.withColumn("shard", slot_map.shard(slot_map.slot()))
        )
        assert num_shards == slot_map.shards and imbalance <= 0.01

    assert not unchanged.moved_since(initial)
    assert {scaled_up.shard_of[slot] for slot in scaled_up.moved_since(initial)} >= {16}
    assert (
        docs_df.filter(
            initial.shard(initial.slot()) != scaled_up.shard(scaled_up.slot())
        ).count()
        < 1.3 * 30_000 / 17
    )
    assert all(
        scaled_up.shard_of[slot] >= 8 for slot in scaled_down.moved_since(scaled_up)
    )
    assert [
        sharding.load_slot_map(warehouse, version) for version in (1, 3, None, 9)
    ] == [initial, scaled_up, scaled_down, None]


def test_duplicates_share_a_shard_except_for_hot_keys(spark, warehouse, as_if_large):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'a copy', string(id % 3000)) AS text"
    )
    slot_map = sharding.rebalance(warehouse, docs_df, length("text"), 16)
    sharded_df = sharding.assign_shards(docs_df, slot_map)
    assert len(slot_map.spread) == 1 and sharding.load_slot_map(warehouse) == slot_map
    shards_per_text_df = sharded_df.groupBy("text").agg(
        count_distinct("shard").alias("shards")
    )
    assert shards_per_text_df.filter("shards > 1").collect() == [("a copy", 16)]
    num_shards, imbalance = spread(sharded_df.withColumn("size", length("text")))
    assert num_shards == 16 and imbalance < 0.02
    assert_contiguous_positions(sharded_df.select("shard", "position").collect())


def test_write_shards_preserves_edge_case_rows(spark, warehouse, tmp_path):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    slot_map = sharding.rebalance(warehouse, docs_df, octet_length("text"), 3)
    sharding.write_shards(
        sharding.assign_shards(docs_df.withColumn("shard", lit("old")), slot_map),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert bag(written_df.select(docs_df.columns)) == bag(docs_df)
    assert all(
        slot_map.shard_of[row.virtual_slot] == row.shard for row in written_df.collect()
    )
    assert_contiguous_positions(written_df.select("shard", "position").collect())


def test_rebalance_handles_empty_table_and_rejects_more_shards_than_slots(
    spark, warehouse
):
    docs_df = documents(spark, [])
    slot_map = sharding.rebalance(warehouse, docs_df, lit(1), 4, slots=8)
    assert (
        slot_map.shard_of == (0, 1, 2, 3, 0, 1, 2, 3)
        and sharding.assign_shards(docs_df, slot_map).isEmpty()
    )
    with pytest.raises(ValueError, match="8 slots"):
        sharding.rebalance(warehouse, docs_df, lit(1), 9)


def test_shard_assignments_are_complete_and_balanced(spark, small_export):
    assignments_df = queries.shard_assignments(spark, small_export)
    docs = pq.read_table(f"{small_export}/documents.parquet").to_pylist()
    texts = [(doc["doc_id"], doc["text"].encode()) for doc in docs]
    assert bag(assignments_df.select("doc_id", "size", "text_crc32")) == Counter(
        (i, len(t) + 1, zlib.crc32(t)) for i, t in texts
    )
    num_shards, imbalance = spread(assignments_df)
    assert num_shards == 16 and imbalance < 0.01
    assert_contiguous_positions(assignments_df.select("shard", "slot").collect())

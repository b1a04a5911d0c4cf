"""Test the generic operators against brute-force results, and check partition balance under key skew."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.comparison import bag, create_df, plan_text
from tests.exports import HIGHEST_ID, LOWEST_ID
from tests.settings import LARGE_DATA_CONF, applied
from wardlens.operators import changes, graph, pairs, skew, summaries
from wardlens.operators.joins import lookup_join, split_by_bloom_filter
from wardlens.operators.sequences import KeyedSequences
from wardlens.session import setting
from wardlens.sources.scratch import materialize


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark, as_if_large):
    """Yield a DataFrame whose keys are one third 0, one third null and one third unique, with 16 shuffle partitions."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    with setting(spark, "spark.sql.shuffle.partitions", "16"):
        yield spark.range(30_000).withColumn("key", key)


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    hot_keys = skew.find_hot_keys(skewed, ["key"])
    assert hot_keys.row_count == 10_000
    assert skewed.filter(hot_keys.test).select("key").distinct().collect() == [(0,)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(0, 20_000, 2).selectExpr(
        "nullif(id, 2) AS key", "id * 10 AS value"
    )
    assert bag(lookup_join(skewed, lookup_df, "key", "id", how)) == bag(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_lookup_distributes_hot_and_null_keys(spark, skewed):
    lookup_df = spark.range(20_000).toDF("key")
    assert largest_partition_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_partition_share(lookup_join(skewed, lookup_df, "key", "id")) < 0.08


def test_lookup_broadcasts_only_below_size_threshold(spark):
    small_df = spark.range(10).selectExpr("id", "id AS key")
    large_df = spark.range(100_000).selectExpr("id", "id AS key")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1k"):
        assert "BroadcastHashJoin LeftOuter" in plan_text(
            lookup_join(large_df, small_df.drop("id"), "key", "id")
        )
        assert "Broadcast" not in plan_text(
            lookup_join(large_df, large_df.drop("id"), "key", "id")
        )
        joined_df = lookup_join(
            small_df, large_df.selectExpr("key", "-id AS value"), "key", "id"
        )
        assert "BroadcastHashJoin LeftSemi" in plan_text(joined_df)
        assert sorted(joined_df.collect()) == [(n, n, -n) for n in range(10)]


def test_lookup_distributes_wide_rows_even_when_keys_are_broadcastable(spark, skewed):
    wide_df = materialize(
        skewed.withColumn(
            "text", expr("concat(sha2(string(id), 512), sha2(string(-id), 512))")
        )
    )
    lookup_df = spark.range(10**6).selectExpr("id AS key", "-id AS value")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1m"):
        joined_df = lookup_join(wide_df, lookup_df, "key", "id", probe=skewed)
        assert "BroadcastHashJoin LeftSemi" in plan_text(joined_df)
        assert largest_partition_share(joined_df) < 0.08
        assert joined_df.filter("value <=> -key").count() == 30_000


def test_lookup_does_not_broadcast_table_that_is_large_uncompressed(spark):
    df = spark.range(10**6).selectExpr("id", "id AS key")
    for length, expect_broadcast in ((1, True), (5000, False)):
        lookup_df = materialize(
            spark.range(10_000).selectExpr(
                "id AS key", f"repeat('x', {length}) AS note"
            )
        )
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "200k"):
            assert "Broadcast" in plan_text(df.join(lookup_df, "key", "left"))
            assert (
                "Broadcast" in plan_text(lookup_join(df, lookup_df, "key", "id"))
            ) == expect_broadcast


def test_history_matches_brute_force_across_slices(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([1, 1, 2, n]),
            rng.randrange(40),
            rng.randint(LOWEST_ID, HIGHEST_ID),
        )
        for n in range(600)
    ]
    expected = Counter()
    for key, day, row_id in rows:
        preceding = sorted(
            (d, i) for k, d, i in rows if k == key and (d, i) < (day, row_id)
        )
        recent_count = sum(1 <= day - d <= 5 for d, _ in preceding)
        expected[
            row_id,
            len(preceding) + 1,
            preceding[-1] if preceding else None,
            recent_count,
        ] += 1

    sequences = KeyedSequences(
        create_df(spark, "key int, day int, id bigint", rows), "key", ["day", "id"]
    )
    assert (
        bag(
            sequences.with_history(recent=("day", 5)).select(
                "id", "position", "previous", "recent_count"
            )
        )
        == expected
    )


def test_history_splits_hot_key_with_identical_timestamps(skewed):
    df = skewed.dropna().withColumn("time", lit(0))
    history_df = KeyedSequences(df, "key", ["time", "id"]).with_history()
    assert largest_partition_share(history_df.filter("position > 0")) < 0.2
    assert history_df.filter("key = 0 AND position <> id / 3 + 1").isEmpty()


def test_group_links_connect_consecutive_ids_in_each_group(spark, as_if_large):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([1, 1, n % 40]),
            n,
            rng.choice([None, *"abc"]),
            rng.choice([None, 1, 2]),
        )
        for n in range(500)
    ]
    groups = defaultdict(list)
    for key, row_id, *values in rows:
        for value in filter(None, values):
            groups[key, value].append(row_id)
    expected = Counter(
        (key, *edge) for (key, _), ids in groups.items() for edge in zip(ids, ids[1:])
    )

    sequences = KeyedSequences(
        create_df(spark, "key int, id bigint, colour string, size int", rows),
        "key",
        ["id"],
    )
    assert (
        bag(sequences.group_links([{"colour": col("colour")}, {"size": col("size")}]))
        == expected
    )


@pytest.fixture(params=["several partitions", "one partition in tiny chunks"])
def graph_layout(request, spark):
    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        graph.CHUNK_EDGES_CONF: "16",
    }
    multi_partition_conf = LARGE_DATA_CONF | {graph.CHUNK_EDGES_CONF: "128"}
    with applied(
        spark,
        (
            multi_partition_conf
            if request.param == "several partitions"
            else single_partition_conf
        ),
    ):
        yield


def test_resolves_chains_across_partitions(spark, graph_layout):
    nodes = [LOWEST_ID, HIGHEST_ID, 2**53 + 1, *range(300)]
    random.Random(3).shuffle(nodes)
    targets = (
        dict(zip(nodes, nodes[1:]))
        | {1000 + n: nodes[n % 2] for n in range(200)}
        | {5000: 5001}
    )
    expected = Counter()
    for node in targets:
        root, hops = node, 0
        while root in targets:
            root, hops = targets[root], hops + 1
        expected[node, root, hops] += 1
    assert (
        bag(
            graph.resolve_chains(
                create_df(spark, "node bigint, target bigint", targets.items())
            )
        )
        == expected
    )


def test_connected_components_on_path_star_and_random_graphs(spark, graph_layout):
    rng = random.Random(4)
    path = rng.sample([LOWEST_ID, HIGHEST_ID, *range(150)], 152)
    edges = [
        *zip(path, path[1:]),
        *((2000, 1900 + n) for n in range(200)),
        *((rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    result_df = graph.connected_components(
        create_df(spark, "node bigint, target bigint", edges)
    )
    assert bag(result_df) == Counter(
        (node, min(component)) for node, component in components.items()
    )


def test_bloom_filter_has_no_false_negatives_and_does_not_shuffle_rows(
    spark, as_if_large
):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 50)
    excluded_df, candidates_df = split_by_bloom_filter(df, keys_df, "id")
    assert (
        excluded_df.filter("id % 50 = 0").isEmpty()
        and 2000 <= candidates_df.count() == 100_000 - excluded_df.count() < 2020
    )
    for plan in map(plan_text, (excluded_df, candidates_df)):
        # The only shuffle aggregates the words of the Bloom filter's bit array.
        assert plan.count("hashpartitioning") == plan.count("partial_bit_or") == 1


def test_adjacent_pairs_match_brute_force_when_tiled(spark, as_if_large):
    rng = random.Random(5)
    rows = [
        (n, rng.choice([None, "a", "a", "b"]), rng.choice([None, 1, 1, 2, 4, 5]))
        for n in range(150)
    ]
    non_null_rows = [row for row in rows if None not in row]
    expected = Counter(
        (key, first_id, second_id, abs(day - other_day))
        for (first_id, key, day), (second_id, other_key, other_day) in combinations(
            non_null_rows, 2
        )
        if key == other_key and abs(day - other_day) <= 1
    )
    df = materialize(create_df(spark, "id bigint, key string, day int", rows))
    assert (
        bag(pairs.find_adjacent_pairs(df, ["key"], "day", "id", tile_rows=7))
        == expected
    )


def test_join_within_one_edit_matches_brute_force(spark):
    words = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("aé😀", repeat=size)
    ]

    def is_one_edit_apart(left, right):
        if len(left) == len(right):
            return sum(a != b for a, b in zip(left, right)) == 1
        shorter, longer = sorted((left, right), key=len)
        return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))

    texts = [*words, "aaaa", "a" * 30_000]
    expected = Counter(
        (t, w, int(t != w))
        for t in texts[:-1]
        for w in words
        if t == w or is_one_edit_apart(t, w)
    )
    result_df = pairs.join_within_one_edit(
        create_df(spark, "text string", zip(texts)),
        create_df(spark, "word string", zip(words)),
    )
    assert bag(result_df) == expected


def test_count_equal_to_percentile_is_not_a_spike(spark):
    counts_df = spark.range(1, 62).toDF("count")
    assert [
        row["count"]
        for row in summaries.find_spikes(counts_df, "count", 0.95).collect()
    ] == [59, 60, 61]
    assert summaries.find_spikes(
        counts_df.select(lit(7).alias("count")), "count", 0.95
    ).isEmpty()


def test_diff_distinguishes_null_values_from_missing_rows(spark):
    old_df = create_df(
        spark, "id int, value string", [(1, "a"), (2, "b"), (3, None), (4, None)]
    )
    new_df = create_df(
        spark, "id int, value string", [(1, "a"), (2, None), (3, None), (5, None)]
    )
    diff_df = changes.diff_by_key(old_df, new_df, ["id"])
    assert sorted(diff_df.collect()) == [
        (2, None, False),
        (4, None, True),
        (5, None, False),
    ]


@pytest.mark.parametrize("size", [1_000_000, 3_000_000])
def test_repartition_by_key_bounds_partition_size_as_input_grows(
    spark, as_if_large, size
):
    repartitioned_df = skew.repartition_by_key(
        spark.range(size).selectExpr("id DIV 3 AS key"), "key"
    )
    sizes = [
        count
        for _, count in repartitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == size and max(sizes) < 160_000

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, isnull, lit, spark_partition_id

from tests.comparison import create_df
from wardlens.operators.constraints import ConstraintViolation, validate
from wardlens.sources.scratch import materialize, new_scratch_path, scratch_scope
from wardlens.sources.tables import Table
from wardlens.sources.warehouse import TableNotFound

BEDS = Table(
    "beds",
    "id int, state string",
    key=("id",),
    defaults={"state": "free"},
    allowed={"state": ("free", "used")},
)


def beds(spark, *rows):
    return create_df(spark, BEDS.schema, rows)


def stored(warehouse):
    rows = warehouse.read(BEDS).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_missing_table_raises_unless_using_read_or_empty(warehouse):
    with pytest.raises(TableNotFound):
        warehouse.read(BEDS)
    assert warehouse.read_or_empty(BEDS).collect() == []


def test_replace_supersedes_rows_without_affecting_existing_readers(spark, warehouse):
    original_df = warehouse.replace(BEDS, beds(spark, (1, "used")))
    original_path = warehouse.location("beds")
    warehouse.replace(BEDS, original_df.select((col("id") + 1).alias("id")))
    assert stored(warehouse) == {2: "free"}
    assert original_df.collect() == [(1, "used")]
    assert warehouse.superseded(BEDS) == [original_path]


@pytest.mark.parametrize(
    "rows", [[(2, "free"), (2, "used")], [(None, "free")], [(2, "Free")]]
)
def test_rows_failing_validation_are_not_published(spark, warehouse, rows):
    warehouse.replace(BEDS, beds(spark, (1, None)), check=lambda df: validate(BEDS, df))
    with pytest.raises(ConstraintViolation):
        warehouse.replace(BEDS, beds(spark, *rows), check=lambda df: validate(BEDS, df))
    assert stored(warehouse) == {1: None}


@pytest.mark.parametrize("write", ["replace", "append", "merge"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    warehouse.replace(BEDS, beds(spark, (1, "used")))
    failing_df = spark.range(8).selectExpr(
        "id", "if(id < 7, 'free', raise_error('lost')) AS state"
    )
    with pytest.raises(Exception, match="lost"):
        getattr(warehouse, write)(BEDS, failing_df)
    assert stored(warehouse) == {1: "used"}
    getattr(warehouse, write)(BEDS, beds(spark, (2, "free")))
    assert stored(warehouse)[2] == "free"


def test_merge_upserts_deletes_and_reinserts_rows(spark, warehouse):
    def merge(*rows):
        warehouse.merge(
            BEDS,
            create_df(spark, f"{BEDS.schema}, gone boolean", rows),
            remove_if="gone",
        )

    warehouse.replace(
        BEDS, beds(spark, (1, "free"), (2, "free"), (3, "free"), (None, "free"))
    )
    merge((1, None, False), (2, None, True), (4, "free", False), (None, "used", False))
    assert stored(warehouse) == {1: None, 3: "free", 4: "free", None: "used"}
    merge((2, "used", False), (4, None, True))
    expected = {1: None, 2: "used", 3: "free", None: "used"}
    assert stored(warehouse) == expected
    assert warehouse.read_subset(
        BEDS, lambda df: df.filter("state = 'free'")
    ).collect() == [(3, "free")]

    warehouse.compact(warehouse.describe("beds"))
    assert dict(spark.read.parquet(warehouse.location("beds")).collect()) == expected
    assert {state for _, state in warehouse.read_as_replaced(BEDS).collect()} == {
        "free"
    }


def test_labeled_append_is_idempotent_even_after_compaction(spark, warehouse):
    for batch_id in (0, 1, 1):
        warehouse.append(
            BEDS, beds(spark, (batch_id, "free")), label=f"batch{batch_id}"
        )
    warehouse.compact(BEDS)
    assert warehouse.append(
        BEDS, beds(spark, (1, "free")), label="batch1"
    ).collect() == [(1, "free")]
    assert stored(warehouse) == {0: "free", 1: "free"}


def test_incremental_compaction_bounds_folder_count_without_rewriting_large_base(
    spark, warehouse
):
    warehouse.replace(
        BEDS, spark.range(100_000).selectExpr("id", "md5(string(id)) AS state")
    )
    base_path = warehouse.location("beds")
    expected = stored(warehouse)
    for batch_id in range(100):
        bed_id, is_deleted = batch_id % 30, batch_id % 7 == 0
        warehouse.merge(
            BEDS,
            spark.sql(
                f"SELECT {bed_id} AS id, '{batch_id}' AS state, {is_deleted} AS gone"
            ),
            remove_if="gone",
        )
        warehouse.tidy(BEDS)
        expected[bed_id] = None if is_deleted else str(batch_id)
    assert stored(warehouse) == {
        bed_id: state for bed_id, state in expected.items() if state
    }
    superseded = warehouse.superseded(BEDS)
    assert (
        base_path not in superseded
        and len(list(Path(warehouse.root, "beds").iterdir())) - len(superseded) <= 10
    )


def test_key_lookup_prunes_buckets(spark, warehouse, monkeypatch):
    monkeypatch.setattr("wardlens.sources.warehouse.TIDY_AFTER", 2)
    table = replace(BEDS, bucket_by=("id",))
    warehouse.replace(
        table, spark.range(100_000).selectExpr("id", "md5(string(id)) AS state")
    )
    for bed_id, state in [(1, "used"), (2, "used"), (3, None), (2, "free")]:
        warehouse.merge(
            table,
            beds(spark, (bed_id, state)).withColumn("gone", isnull("state")),
            remove_if="gone",
        )
        warehouse.tidy(table)

    lookup_keys = beds(spark, (1, None), (2, None), (3, None)).select("id")
    matched_df = warehouse.read_subset(
        table, lambda df: df.join(lookup_keys, "id", "left_semi"), near=lookup_keys
    )
    assert (
        dict(matched_df.collect()) == {1: "used", 2: "free"}
        and len(stored(warehouse)) == 99_999
    )
    assert warehouse.read_subset(table, near=lookup_keys).count() < 20_000
    assert warehouse.read_subset(table, near=lookup_keys.limit(0)).count() <= 1

    warehouse.compact(warehouse.describe("beds"))
    assert spark.read.parquet(warehouse.location("beds")).count() == 99_999


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def file_exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_df = materialize(outer_df)
        assert file_exists(inner_df)
    assert file_exists(outer_df) and not file_exists(inner_df)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "step")


def test_merge_on_read_does_not_shuffle_unchanged_rows(spark, as_if_large, warehouse):
    expected = dict.fromkeys([None, *range(1000)], "free")
    warehouse.replace(BEDS, beds(spark, *expected.items()).coalesce(1))
    warehouse.merge(
        BEDS, beds(spark, (None, "used"), (1, "used"), (2, "used"), (1000, "used"))
    )
    warehouse.merge(
        BEDS,
        beds(spark, (2, None), (3, None)).withColumn("gone", lit(True)),
        remove_if="gone",
    )
    del expected[2], expected[3]
    assert stored(warehouse) == expected | dict.fromkeys([None, 1, 1000], "used")

    rows = warehouse.read(BEDS).withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows if row.state == "free"}) == 1

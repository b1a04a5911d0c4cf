"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.files import FileSystemClient

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under `spark.checkpoint.dir`, which every executor can reach."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, by: str | None = None) -> DataFrame:
    """Write `df` to Parquet on shared storage and read it back, so that it is computed only once.

    The result survives executor loss, has truncated lineage, supports column pruning, and has size statistics.
    If `by` is given, the output is partitioned by that column, so that filters on it use partition pruning.
    """
    spark = df.sparkSession
    path = f"{_scoped_scratch_dir.get() or _get_scratch_root(spark)}/step-{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=by)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Create a scratch directory that `materialize` writes to inside the `with` block, and delete it on exit.

    Files materialized outside a scope are not cleaned up, because the caller may still hold a DataFrame backed by them.
    """
    with FileSystemClient(
        spark, _get_scratch_root(spark)
    ).temporary_folder() as scratch_dir:
        token = _scoped_scratch_dir.set(scratch_dir)
        try:
            yield scratch_dir
        finally:
            _scoped_scratch_dir.reset(token)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlens-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/wardlens"

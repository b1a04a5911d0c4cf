"""Helpers for running NumPy code inside Spark tasks on size-limited Arrow slices."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from wardlens.llm.storage import create_file
from wardlens.sources.scratch import new_scratch_path

# Intermediate arrays use tens of bytes per byte of text, and are fastest when they fit in the CPU cache.
SLICE_BYTES = 2**21

_shipped_to = weakref.WeakSet()
_ship_lock = threading.Lock()


def apply_vectorized(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to `column` as an Arrow UDF. `func` must return one `return_type` value per input element.

    The UDF is marked non-deterministic only to stop the optimizer from copying it into a filter and running it twice.
    """
    ship_library(SparkSession.active())

    def apply_to_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, slice_by_bytes(arrays, slice_bytes))

    return arrow_udf(apply_to_slices, return_type).asNondeterministic()(column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this library to the executors, then apply `func` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_by_bytes(
    arrays: Iterable[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split arrays into slices of at most `limit` bytes. An oversized value is yielded intact in its own slice."""
    for array in arrays:
        if len(array) > 1 and array.nbytes > limit:
            midpoint = len(array) // 2
            yield from slice_by_bytes((array[:midpoint], array[midpoint:]), limit)
        elif len(array):
            yield array


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors. Skipped if loaded from an archive, which `--py-files` has shipped."""
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if spark.sparkContext in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_path = f"{new_scratch_path(spark, 'library')}.zip"
        with create_file(zip_path) as file:
            file.write(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_to.add(spark.sparkContext)

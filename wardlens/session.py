"""Helpers for configuring Spark sessions and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


def session_builder(name: str = "wardlens") -> SparkSession.Builder:
    """Return a session builder with the project defaults. The master and resource sizing are left to `spark-submit`.

    These settings don't affect results, so the library also works with any other session.
    """
    return (
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a session config value for the duration of a `with` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a new session with the caller's config plus `overrides`, leaving the caller's other jobs unaffected."""
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | dict(overrides)
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs in a thread pool, so that small stages don't leave the cluster idle.

    The Spark jobs inherit the caller's job group and scheduler pool. A failure is raised only after all jobs finish.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item concurrently and return the results in input order."""
    return run_concurrently(spark, *(partial(func, item) for item in items))

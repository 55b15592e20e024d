"""Spark session configuration and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance. Results are the same in any session and time zone.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets AQE use a shuffled hash join when one side is small, to avoid sorting the order lines.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Lets streaming queries, which run in cloned sessions, reuse the parent's generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName("orderloom")
    if master:
        builder = builder.master(master)
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    spark = builder.config(
        map={**STARTUP_SETTINGS, **local_settings, **(settings or {})}
    ).getOrCreate()
    return with_default_settings(spark)


def with_default_settings(spark: SparkSession) -> SparkSession:
    """Apply `DEFAULT_SETTINGS` to the session without overriding values that are already set."""
    for name, value in DEFAULT_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def side_by_side(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on `items` concurrently, so small jobs can use cores a large job leaves idle.

    Results are returned in input order. Jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]

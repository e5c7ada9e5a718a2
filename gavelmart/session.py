"""SparkSession configuration and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Without this limit, Spark launches one listing task per file in a micro-batch.
FILE_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"
}

# Several copies of each Arrow batch are held off-heap, so the 64 MB default causes memory pressure.
ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# These settings affect only performance and memory use, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **FILE_LISTING_SETTINGS,
    **ARROW_BATCH_SETTINGS,
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 12


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. If omitted, spark-submit sets `master`."""
    builder = SparkSession.builder.appName("gavelmart")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def set_default_arrow_batch_limit(spark: SparkSession) -> None:
    """Set the recommended Arrow batch size limit, unless the session already configures one."""
    for name, value in ARROW_BATCH_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class BackgroundActions:
    """Runs independent Spark actions in a thread pool to improve cluster utilization.

    Exiting the `with` block waits for all actions and raises the first failure.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._pool = ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS)
        self._started: list[Future] = []

    def __enter__(self) -> "BackgroundActions":
        return self

    def __exit__(self, exc_type, *_exc_info) -> None:
        self._pool.shutdown(cancel_futures=exc_type is not None)
        if exc_type is None:
            self.wait()

    def start(self, action: Callable[[], T]) -> Future[T]:
        """Submit an action that inherits the caller's job group and other local properties."""
        future = self._pool.submit(
            copy_context().run, inheritable_thread_target(self._spark)(action)
        )
        self._started.append(future)
        return future

    def wait(self) -> None:
        """Block until all submitted actions have succeeded, or raise the first failure."""
        for future in self._started:
            future.result()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently and return their results in input order."""
    with BackgroundActions(spark) as background:
        futures = [background.start(action) for action in actions]
    return [future.result() for future in futures]

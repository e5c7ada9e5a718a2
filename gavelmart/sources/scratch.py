"""Working space under `spark.checkpoint.dir`, which outlives any executor."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gavelmart.session import temporary_settings
from gavelmart.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Once a step is materialized, its shuffle files are never read again.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("short_lived")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Only a local session may leave it unset, in which case the system temp directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted on application exit."""
    return _new_folder(spark, label).uri


@contextmanager
def short_lived_folders() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so long-running streams don't leak them."""
    token = _scoped_temp_folders.set([])
    try:
        yield
    finally:
        for folder in _scoped_temp_folders.get():
            folder.remove()
        _scoped_temp_folders.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage in a way that survives executor loss. Unlike `checkpoint()`, it allows
    downstream column pruning and gives the planner accurate sizes for choosing join strategies.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, "step"))


def materialize_measured(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `df` and also return an aggregate `metric` observed during the write."""
    return IterationCheckpoint().advance(df, metric)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete its intermediate tables and shuffle files."""
    path = create_scratch_folder(spark, "step")
    with short_lived_folders(), temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        return _write_and_reload(build_df(), path)


class IterationCheckpoint:
    """A checkpoint for iterative algorithms that keeps only the latest iteration's output."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def advance(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Materialize `df` and observe `metric`. The previous checkpoint is no longer readable."""
        previous_folder, self._folder = self._folder, _new_folder(
            df.sparkSession, "step"
        )
        observation = Observation()
        materialized_df = _write_and_reload(
            df.observe(observation, metric.alias("measure")), self._folder.uri
        )
        if previous_folder is not None:
            previous_folder.remove()
        return materialized_df, observation.get["measure"]


def _new_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_scratch_root(spark), f"gavelmart-{label}")
    _scoped_temp_folders.get([]).append(folder)
    return folder


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

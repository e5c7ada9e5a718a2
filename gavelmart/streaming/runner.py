"""An idempotent `foreachBatch` sink that writes a stream to a warehouse.

Each micro-batch commits all of its tables atomically, together with its batch ID. A batch that
Spark replays after a restart is recognised by that ID, so no row is lost or counted twice. Batch
IDs are specific to a checkpoint, so a stream refuses to start on tables written from another one.

The jobs keep their state in those tables rather than in a grouped state function, which would send
all rows of a hot auction or user through one task. State is range-partitioned by key, and a batch
reads and rewrites only the partitions that contain its keys.
"""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gavelmart.sources.scratch import short_lived_folders
from gavelmart.sources.warehouse import Change, Warehouse

BatchStep = Callable[[DataFrame, Warehouse, Change], None]

_CHECKPOINT_DIR = "_checkpoint"
_STREAM_SOURCE_PREFIX = "stream"


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that land under `path` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_stream(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: BatchStep,
    every: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch, the current warehouse and the change to write to.

    If `every` is a trigger interval such as "1 minute", the stream keeps running; otherwise it
    stops once it has caught up. The checkpoint is stored in `output_dir`, so a restart resumes from
    it. Raises `RuntimeError` if the warehouse contains batches missing from this checkpoint.
    """
    warehouse = Warehouse(stream_df.sparkSession, output_dir)
    _validate_checkpoint(warehouse)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        source = _get_source_name(warehouse)
        if not warehouse.has_applied(source, batch_id):
            with short_lived_folders(), warehouse.change(source, batch_id) as change:
                process_batch(batch_df, warehouse, change)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{output_dir}/{_CHECKPOINT_DIR}")
        .trigger(**trigger)
        .start()
    )


def list_batch_files(warehouse: Warehouse) -> DataFrame:
    """Return the `path` of each file in the current micro-batch.

    Only valid while processing a batch of a stream with a single file source. An empty file
    triggers a batch but yields no rows, so its path is only available from the checkpoint.
    """
    offsets_dir = f"{_CHECKPOINT_DIR}/offsets"
    batch_id = max(
        int(name) for name in warehouse.folder.names(offsets_dir) if name.isdigit()
    )
    *_, source_offset_json = warehouse.folder.read_text(
        f"{offsets_dir}/{batch_id}"
    ).splitlines()
    log_offset = json.loads(source_offset_json)["logOffset"]
    source_log_df = warehouse.spark.read.schema("path string, batchId long").json(
        f"{warehouse.folder.uri}/{_CHECKPOINT_DIR}/sources/0/{log_offset}{{,.compact}}"
    )
    return source_log_df.where(col("batchId") == log_offset).select("path")


def plus(stored: Column, new: Column) -> Column:
    """Add two partial sums, returning null only if both are null."""
    return coalesce(stored + new, stored, new)


def merge_with_stored_totals(
    batch_totals_df: DataFrame,
    stored: DataFrame,
    key_columns: Sequence[str],
    merge_fns: Mapping[str, Callable[[Column, Column], Column]],
) -> DataFrame:
    """Merge a batch's aggregates with the stored totals for the same keys, column by column."""
    previous_df = stored.select(
        *key_columns, *(col(name).alias(f"_{name}") for name in merge_fns)
    )
    merged_columns = (
        merge_fn(col(f"_{name}"), col(name))
        .cast(batch_totals_df.schema[name].dataType)
        .alias(name)
        for name, merge_fn in merge_fns.items()
    )
    return batch_totals_df.join(previous_df, list(key_columns), "left").select(
        *key_columns, *merged_columns
    )


def _get_source_name(warehouse: Warehouse) -> str | None:
    """Return the stream's source name, based on the query ID in its checkpoint metadata."""
    metadata_path = f"{_CHECKPOINT_DIR}/metadata"
    if not warehouse.folder.has(metadata_path):
        return None
    return f"{_STREAM_SOURCE_PREFIX} {json.loads(warehouse.folder.read_text(metadata_path))['id']}"


def _validate_checkpoint(warehouse: Warehouse) -> None:
    for source, batch_id in warehouse.applied.items():
        if source.startswith(_STREAM_SOURCE_PREFIX) and not (
            source == _get_source_name(warehouse)
            and warehouse.folder.has(f"{_CHECKPOINT_DIR}/offsets/{batch_id}")
        ):
            raise RuntimeError(
                f"{warehouse.folder.uri} holds batch {batch_id} of {source}, which its checkpoint lacks;"
                " restore the checkpoint, or replay the input into a new folder"
            )

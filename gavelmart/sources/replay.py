"""Replay archived tables in their original input format, to backfill or test a job.

Rows are passed through unchanged: documents as files, staged records as load files, and event
tables as consecutive deliveries to a streaming source folder.
"""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, url_decode

from gavelmart.functions.records import DIALECTS
from gavelmart.session import ARROW_BATCH_SETTINGS, temporary_settings
from gavelmart.sources.files import (
    Folder,
    resolve_arrow_filesystem,
    get_input_size_bytes,
)
from gavelmart.sources.scratch import create_scratch_folder

# With one open writer per delivery, a task does not have to buffer and sort its rows first.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def unpack_documents(
    documents_df: DataFrame, folder: str, subfolder: Column | None = None
) -> str:
    """Write each `body` to its own file from the executors, and return `folder`.

    File names are percent-encoded to be file system safe; `decode_archived_name` reverses this.
    Task retries are idempotent because they rewrite the same files.
    """
    target_uri = Folder(documents_df.sparkSession, folder).uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_arrow_filesystem(target_uri)
        for batch in batches:
            for subpath in batch["place"].unique().to_pylist():
                filesystem.create_dir(f"{root}{subpath}")
            for row in batch.to_pylist():
                path = f"{root}{row['place']}/{_encode_file_name(row['file_name'])}"
                with filesystem.open_output_stream(path, compression=None) as stream:
                    stream.write(row["body"])
            yield batch.select(["file_name"])

    subpath = lit("") if subfolder is None else concat(lit("/"), subfolder)
    files_df = documents_df.select(
        "file_name", col("body").cast("binary"), subpath.alias("place")
    )
    parallelism = documents_df.sparkSession.sparkContext.defaultParallelism
    # Repartition small archives: creating files is slow, and Spark would use very few tasks.
    if get_input_size_bytes(documents_df) < parallelism * 2**24:
        files_df = files_df.repartition(parallelism, "file_name")
    # Limit the Arrow batch size: documents are large, and a batch is copied several times before
    # its first file is written.
    with temporary_settings(documents_df.sparkSession, ARROW_BATCH_SETTINGS):
        files_df.mapInArrow(write_files, "file_name string").write.format("noop").mode(
            "append"
        ).save()
    return folder


def decode_archived_name(file_name: Column) -> Column:
    """Decode an unpacked document's file name back to its name in the archive."""
    return url_decode(file_name)


def unpack_records(records_df: DataFrame, folder: str) -> str:
    """Write staged records as part files in `<dialect>/<entity>` and return the record terminator."""
    terminator = f"\x1e{uuid.uuid4().hex[:12]}\n"
    lines_df = records_df.select(
        "dialect", "entity", concat_ws("|", "record_id", "payload")
    )
    lines_df.write.mode("append").partitionBy("dialect", "entity").text(
        folder, lineSep=terminator
    )
    root = Folder(records_df.sparkSession, folder)
    for dialect in DIALECTS:
        root.create(dialect)
        for entity in _list_partition_values(root, f"dialect={dialect}", "entity"):
            root.move(f"dialect={dialect}/entity={entity}", f"{dialect}/{entity}")
    return terminator


class FeedReplay:
    """Stages feeds as numbered deliveries and releases them one delivery at a time."""

    def __init__(self, spark: SparkSession):
        self._root = Folder(spark, create_scratch_folder(spark, "replay"))
        self._feeds: list[str] = []

    def add_table(self, feed: str, df: DataFrame) -> str:
        """Stage rows partitioned by `delivery`, and return the streaming source path."""
        with temporary_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            df.write.partitionBy("delivery").parquet(f"{self._root.uri}/held/{feed}")
        return self._open(feed)

    def add_documents(self, feed: str, documents_df: DataFrame) -> str:
        """Stage documents like `add_table`, but write each row to its own file."""
        subfolder = concat(lit("delivery="), col("delivery"))
        unpack_documents(documents_df, f"{self._root.uri}/held/{feed}", subfolder)
        return self._open(feed)

    def release(self) -> Iterator[int]:
        """Move each delivery of all feeds into the source folders, then yield its number."""
        deliveries_by_feed = {
            feed: _list_partition_values(self._root, f"held/{feed}", "delivery")
            for feed in self._feeds
        }
        for delivery in sorted(
            {int(value) for values in deliveries_by_feed.values() for value in values}
        ):
            for feed, values in deliveries_by_feed.items():
                if str(delivery) in values:
                    self._root.move(
                        f"held/{feed}/delivery={delivery}", f"{feed}/{delivery:06d}"
                    )
            yield delivery

    def _open(self, feed: str) -> str:
        self._feeds.append(feed)
        self._root.create(feed)
        return f"{self._root.uri}/{feed}/*"


def _list_partition_values(
    root: Folder, subfolder: str, partition_col: str
) -> list[str]:
    prefix = f"{partition_col}="
    return [
        name.removeprefix(prefix)
        for name in root.names(subfolder)
        if name.startswith(prefix)
    ]


def _encode_file_name(name: str) -> str:
    return {"": "%00", ".": "%2E", "..": "%2E."}.get(name) or quote(name, safe="")

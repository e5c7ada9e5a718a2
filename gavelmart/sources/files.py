"""File utilities for any file system available through the session's Hadoop configuration.

PySpark has no API for these operations, so this is the only module that calls into the JVM.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on shared storage. Names passed to its methods are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(root).toString()

    def create(self, subfolder: str = "") -> None:
        """Create the folder or a subfolder if it does not exist."""
        self._fs.mkdirs(self._at(subfolder))

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._fs.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        entries = self._fs.listStatus(self._at(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob, or None if nothing matches."""
        matches = self._fs.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def paths_named(self, pattern: str) -> list[str]:
        """Return the full paths of files that match a glob. The folder path may also be a glob."""
        glob_filter = self._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        paths = []
        for folder_status in self._fs.globStatus(self._at("")) or []:
            entries = self._fs.listStatus(folder_status.getPath(), glob_filter)
            paths += [entry.getPath().toString() for entry in entries if entry.isFile()]
        return paths

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small new file via a temporary name, so readers never see a partial write."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, failing if the destination already exists."""
        if self.has(new_name):
            raise FileExistsError(f"{self.uri}/{new_name}")
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.uri}")

    @contextmanager
    def replacing(self, subfolder: str) -> Iterator[str]:
        """Yield the path of a staging folder that replaces `subfolder` if the block succeeds.

        Use this for outputs that consumers read from a fixed path. Nothing is deleted: the previous
        version moves to `_superseded`, and a failed run's files stay in `_drafts`.
        """
        version = f"{subfolder}-{uuid.uuid4().hex[:12]}"
        self.create(f"_drafts/{version}")
        yield f"{self.uri}/_drafts/{version}"
        if self.has(subfolder):
            self.create("_superseded")
            self.move(subfolder, f"_superseded/{version}")
        self.move(f"_drafts/{version}", subfolder)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")


class TemporaryFolder(Folder):
    """A uniquely named folder that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._at(""))

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._at(""), True)
        self._fs.cancelDeleteOnExit(self._at(""))


def resolve_arrow_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path.

    Python workers cannot use Hadoop's file system API.
    """
    if urlsplit(path).scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe="/:@")
    )


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return the `path` of each input file of a scan, including empty files that Spark skips."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession.sparkContext._jvm
    # PySpark's `inputFiles()` would make one JVM round trip per path.
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("path")


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, based on Spark's file listing."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )

"""Directory operations on Hadoop-compatible file systems, and shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from channelbook.errors import InputError


class Folder:
    """Hadoop FileSystem wrapper for operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.path}/{name}"

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._to_path(self.path))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        dir_path = self._to_path(self.path)
        if not self._files.exists(dir_path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(dir_path)
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._files.open(self._to_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._to_path(self.child(f".{name}.{uuid.uuid4().hex}"))
        target_path = self._to_path(self.child(name))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.child(name))

    def remove_child(self, name: str) -> None:
        """Recursively delete a subdirectory. Use only on one that the caller created in this run."""
        self._files.delete(self._to_path(self.child(name)), True)

    def make_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        path = self.child(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._to_path(path))
        self._files.deleteOnExit(self._to_path(path))
        return path


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory that all executors can access, deleted on application exit.

    It is created under ``spark.checkpoint.dir``, which is optional only in local mode.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise InputError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.gettempdir()
    return Folder(spark, shared_dir).make_temporary_child(prefix)


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the given output directory, or a new scratch directory if none is given."""
    return str(output).rstrip("/") if output else scratch_folder(spark, "output")

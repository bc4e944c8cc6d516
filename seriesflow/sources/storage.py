"""Metadata files and working directories on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from seriesflow.errors import InvalidSettingError


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._jvm, self._gateway = sc._jvm, sc._gateway
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)

    @cached_property
    def path(self) -> str:
        """The fully qualified path, in the format Spark uses to report file paths."""
        return self._root.toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        return self._root.toUri().toASCIIString()

    def _child(self, name: str) -> Any:
        return self._new_path(self._root, name)

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def create(self, subfolder: str = ".") -> None:
        self._files.mkdirs(self._child(subfolder))

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a Hadoop glob."""
        statuses = self._files.globStatus(
            self._new_path(f"{_escape_glob(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        paths = self._hadoop.FileUtil.stat2Paths(statuses)
        # Fetch all paths as one string, `{first,second}`, to avoid four Py4J calls per path.
        joined_paths = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(f",{joined_paths[1:-1]}".split(f",{self.path.rstrip('/')}/")[1:])

    def touch(self, name: str) -> None:
        self._files.create(self._child(name), True).close()

    def write_note(self, name: str, content: Any) -> None:
        """Write a small JSON file. The old version stays readable until the write completes."""
        temp_name = f"{name}.{uuid.uuid4().hex}.tmp"
        self.write_bytes(temp_name, json.dumps(content).encode())
        self.publish(temp_name, name)

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._files.create(self._child(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, source_name: str, target_name: str) -> None:
        """Rename a fully written file, overwriting the target. The target directory must exist."""
        source = self._child(source_name)
        target = self._child(target_name)
        fs = self._local_files or self._files
        if self._local_files or not fs.exists(target):
            if not fs.rename(source, target):
                raise OSError(
                    f"cannot rename {source_name} to {target_name} in {self.path}"
                )
            return
        rename_options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        rename_options[0] = self._hadoop.Options.Rename.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            self._root.toUri(), fs.getConf()
        )
        file_context.rename(source, target, rename_options)

    @cached_property
    def _local_files(self) -> Any:
        """A LocalFileSystem for fast, atomic overwrite by rename, or None for non-local paths."""
        if not self.path.startswith("file:"):
            return None
        fs = self._hadoop.LocalFileSystem()
        fs.initialize(self._root.toUri(), self._files.getConf())
        return fs

    def read_note(self, name: str) -> Any:
        """Read a JSON file written by `write_note`, or return None if it does not exist."""
        return json.loads(self.read_bytes(name)) if self.has(name) else None

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()


class TemporaryFolder(Folder):
    """A randomly named temporary directory. The library never deletes any other kind."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.name = uuid.uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._root, True)


def _escape_glob(path: str) -> str:
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def new_work_path(spark: SparkSession, label: str) -> str:
    """A new path for intermediate tables, in the shared folder `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise InvalidSettingError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="seriesflow-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/seriesflow/{label}-{uuid.uuid4().hex}"

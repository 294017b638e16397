"""Hadoop FileSystem wrappers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import re
import time
import uuid
from datetime import timedelta
from functools import partial
from itertools import compress

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on the cluster's file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._java_class = partial(getattr, spark._jvm)
        self._hadoop_path = self._java_class("org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(root).toString()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def glob_of(self, pattern: str) -> str:
        """Return the full glob for ``pattern``, escaping wildcards in the folder's own path."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path) + f"/{pattern}"

    def find(self, pattern: str, older_than: timedelta | None = None) -> list[str]:
        """Return the sorted names that match a glob pattern."""
        statuses = self._fs.globStatus(self._hadoop_path(self.glob_of(pattern)))
        if not statuses:
            return []
        # Fetch all paths in one Py4J call; a call per path would take seconds for thousands.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        paths_str = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        names = f",{paths_str[1:-1]}".split(f",{self.path}/")[1:]
        if older_than is not None:
            cutoff_millis = 1000 * (time.time() - older_than.total_seconds())
            names = compress(
                names, (s.getModificationTime() <= cutoff_millis for s in statuses)
            )
        return sorted(names)

    def bytes_in(self, name: str) -> int:
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def make_folder(self, name: str) -> None:
        self._fs.mkdirs(self._resolve(name))

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return self._java_class("org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._fs.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _resolve(self, name: str) -> JavaObject:
        return self._hadoop_path(self.path_of(name))


class ManagedFolder(Folder):
    """A folder with a unique generated name. The library never deletes any other kind."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._resolve(""), True)

    def remove_at_exit(self) -> None:
        self.make_folder("")
        self._fs.deleteOnExit(self._resolve(""))

"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so a path may be local, on HDFS or in an object store.
"""

import re
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessible to the whole cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, child: str = ".") -> bool:
        return self._fs.exists(self._child(child))

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under the directory matches a glob. The listing stays in the JVM."""
        escaped_dir = re.sub(r"[][{}*?\\]", r"\\\g<0>", self._path.toString())
        return bool(self._fs.globStatus(self._path_class(f"{escaped_dir}/{pattern}")))

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self, child: str = ".") -> list[str]:
        """Return the sorted, non-hidden names in a directory, or an empty list if it is missing."""
        if not self.exists(child):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._child(child))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file by writing a temporary one and renaming it, so partial writes stay hidden."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(self._child(name).toString())

    def remove(self) -> None:
        """Delete the directory recursively. Use only for scratch directories created by this run."""
        self._fs.delete(self._path, True)

    def _child(self, name: str):
        return self._path if name == "." else self._path_class(self._path, name)

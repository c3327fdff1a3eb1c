"""Directory listing and small-file I/O on any file system Spark is configured for."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for tools that treat a path with no scheme as local."""
        return self._system.makeQualified(self._locate("")).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._system.listStatus(self._locate(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. The target must not exist."""
        temp_path = self._locate(f".draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def move(self, name: str, new_name: str) -> None:
        """Move a file or directory. The target must not exist."""
        source = self._locate(name)
        target = self._locate(new_name)
        self._system.mkdirs(target.getParent())
        if self.exists(new_name) or not self._system.rename(source, target):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def fresh_name(self, prefix: str) -> str:
        """Generate a unique subdirectory name that this instance owns and may later delete."""
        name = f"{prefix}{uuid4().hex}"
        self._own.add(name)
        return name

    def owns(self, name: str) -> bool:
        """Return whether `name` or its immediate parent was generated by `fresh_name`."""
        return name in self._own or name.rpartition("/")[0] in self._own

    def remove_own(self, name: str) -> None:
        """Delete a directory owned by this instance. Raise `PermissionError` for any other path."""
        if not self.owns(name):
            raise PermissionError(f"{self.path}/{name} was not made by this run")
        self._system.delete(self._locate(name), True)
        self._own.discard(name)

    def remove_all_own(self) -> None:
        for name in list(self._own):
            self.remove_own(name)

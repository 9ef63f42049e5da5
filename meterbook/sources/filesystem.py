"""Basic metadata operations on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder, addressed by a path or URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_of(uri)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def full_uri(self) -> str:
        """Return the fully qualified URI (scheme and absolute path), usable from any cluster node."""
        return self._system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Atomically create this file with `text`. Return False if it already exists.

        This is not a lock: on file systems where rename overwrites, concurrent calls can both succeed.
        """
        temp_path = self._path_of(self._path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        created = not self.exists() and self._system.rename(temp_path, self._path)
        if not created:
            self._system.delete(temp_path, False)
        return created

    def move_to(self, uri: str) -> None:
        """Rename this file or folder to a path that does not exist yet."""
        target = self._path_of(uri)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(self._path, target):
            raise OSError(f"{self._path.toString()} cannot be moved to {uri}.")


class TemporaryFolder(Location):
    """A new, uniquely named folder under `parent` that is deleted by `discard` or when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.uri = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.uri)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)

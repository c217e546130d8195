"""File operations that Spark's readers and writers lack, for any file system Spark supports."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._path(directory))
        ]

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write."""
        staging_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_path, path)

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged file or directory to its final path, which must not already exist."""
        if self.exists(path):
            raise FileExistsError(path)
        if not self._files.rename(self._path(staging_path), self._path(path)):
            raise OSError(f"Could not rename {staging_path} to {path}")

    def create_folder(self, path: str) -> None:
        """Create a directory, failing if it already exists so the caller can assume ownership of it."""
        if self.exists(path):
            raise FileExistsError(path)
        self._files.mkdirs(self._path(path))

    def remove(self, path: str) -> None:
        """Recursively delete a path. Use only for paths the caller created in this run."""
        self._files.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        """Like :meth:`remove`, but deferred until the application exits."""
        self._files.deleteOnExit(self._path(path))

    def uri_of(self, path: str) -> str:
        """Return the fully qualified URI of a path, for processes that lack Spark's configuration."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists."""
    if FileSystem(spark, path).exists(path):
        raise FileExistsError(f"The output path already exists: {path}")

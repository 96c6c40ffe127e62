"""A thin wrapper around the Hadoop FileSystem API, for any storage that Spark supports."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, using Spark's default scheme if the path has none."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        statuses = self._files.globStatus(self._path) or []
        return sorted(status.getPath().toString() for status in statuses)

    def extent(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        self._files.create(self._path).close()

    def move_to(self, target: "Location") -> None:
        """Rename a directory within the same file system."""
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri()} to {target.uri()}")

    def remove(self) -> None:
        """Recursively delete a directory. Use only on directories the caller created this run."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like :meth:`remove`, but deferred until the application exits."""
        self._files.deleteOnExit(self._path)

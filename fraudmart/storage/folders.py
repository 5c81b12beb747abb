"""File system operations that Spark's readers and writers do not provide. They work on any Hadoop URL."""

from functools import partial
from uuid import uuid4

from pyspark import SparkContext


class Folder:
    """A folder on HDFS, an object store or, in local mode, the local disk."""

    def __init__(self, context: SparkContext, path: str):
        self._java_class = partial(getattr, context._jvm)
        self._hadoop_path = self._java_class("org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(path)
        self._files = self._location.getFileSystem(context._jsc.hadoopConfiguration())
        self.url: str = self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a folder."""
        return self._files.isDirectory(self._location)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted matching paths, relative to this folder. Paths must not contain commas."""
        statuses = self._files.globStatus(self._child(pattern))
        if not statuses:
            return []
        # Fetch all paths as a single "{a,b}" string to avoid several JVM calls per path.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(listing[1:-1].replace(f"{self.url}/", "").split(","))

    def make_folder(self, name: str) -> None:
        self._files.mkdirs(self._child(name))

    def touch(self, name: str) -> None:
        self._files.create(self._child(name), False).close()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.url}/{name}")


class ManagedFolder(Folder):
    """A folder created by the current run. Only managed folders support deletion."""

    def __init__(self, context: SparkContext, path: str):
        super().__init__(context, path)
        if self._files.exists(self._location):
            raise FileExistsError(self.url)
        self._files.mkdirs(self._location)

    def remove_child(self, name: str) -> None:
        self._files.delete(self._child(name), True)


class TemporaryFolder(ManagedFolder):
    """A new folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, context: SparkContext, parent: str):
        super().__init__(context, f"{parent}/fraudmart-{uuid4().hex}")
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)

"""Hadoop file system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class StorageFolder:
    """A folder on cluster storage. Path and glob arguments are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(location))
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._files.makeQualified(root).toString().rstrip("/")

    def path(self, name: str) -> str:
        """Return the fully qualified path of ``name``."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._files.exists(self._hadoop_path(self.path(name)))

    def create(self, name: str) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self.path(name)))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        source = self._hadoop_path(self.path(name))
        target = self._hadoop_path(self.path(new_name))
        if self.exists(new_name) or not self._files.rename(source, target):
            raise OSError(f"Cannot move {self.path(name)} to {self.path(new_name)}")

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths matching a glob, in ascending order."""
        return [self._name(file_status) for file_status in self._glob(pattern)]

    def find_last(self, pattern: str) -> str | None:
        """Return the last relative path matching a glob in sort order, without fetching the others."""
        matches = self._glob(pattern)
        return self._name(matches[len(matches) - 1]) if matches else None

    def _glob(self, pattern: str):
        return self._files.globStatus(self._hadoop_path(self.path(pattern))) or []

    def _name(self, file_status) -> str:
        return file_status.getPath().toString().removeprefix(f"{self.location}/")

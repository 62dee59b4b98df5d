"""Small-file I/O through the Hadoop file system that Spark uses for a given path."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system Spark can write to. The folder does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not share Spark's default file system."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self) -> None:
        self._fs.mkdirs(self._hadoop_path(self.path))

    def names(self, pattern: str) -> list[str]:
        """Return the file and folder names that match a glob pattern, in sorted order."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._child(pattern)) or ()
        ]

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fails if the file already exists."""
        temp_name = f"_{uuid4().hex}"
        stream = self._fs.create(self._child(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Fails if the target already exists."""
        target = self._child(new_name)
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(f"{self.path}/{new_name}")


class UniqueFolder(Folder):
    """A folder with a unique random name. This is the only folder type that supports deletion."""

    def __init__(self, spark: SparkSession, parent_path: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent_path}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path(self.path), True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path(self.path))

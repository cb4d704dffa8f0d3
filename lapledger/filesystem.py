"""File and directory operations for any file system that Spark is configured to use."""

from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop FileSystem for `root`: a local, HDFS or object store path."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(str(root)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the sorted entry names in `directory`, non-recursively; empty if it is missing."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        # Concatenate the paths in the JVM to avoid one Py4J call per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        lines = (
            self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").splitlines()
        )
        return sorted(line.rpartition("/")[2] for line in lines)

    def file_size(self, path: str) -> int | None:
        """Return the file size in bytes, or None for a directory."""
        status = self._system.getFileStatus(self._path(path))
        return status.getLen() if status.isFile() else None

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def write_new(self, path: str, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

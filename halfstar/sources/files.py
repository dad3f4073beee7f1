"""Hadoop FileSystem operations that the DataFrame API does not provide."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or `[]` if the directory is missing."""
        if not self.exists():
            return []
        # Concatenate in the JVM: one Py4J call per entry would be slow for large directories.
        jvm = self._spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def fingerprint(self) -> list[list]:
        """Recursively list the path, size and modification time of files at this path or glob."""
        matches = self._system.globStatus(self._path)
        if not matches:
            raise FileNotFoundError(self._path.toString())
        pending, files = list(matches), []
        while pending:
            entry = pending.pop()
            if entry.isDirectory():
                pending += self._system.listStatus(entry.getPath())
            else:
                files.append(
                    [str(entry.getPath()), entry.getLen(), entry.getModificationTime()]
                )
        return sorted(files)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._spark._jvm.org.apache.hadoop.fs.Path(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"could not create {self._path.toString()}")

    def create_temporary_folder(self) -> None:
        """Create this directory and mark it for deletion when Spark exits. Fail if it exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete this directory. Only used on directories this process created."""
        self._system.delete(self._path, True)

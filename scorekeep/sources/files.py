"""File system operations that the DataFrame API does not provide. None of them deletes data.

They use the session's Hadoop client, so they support any file system that Spark can read.
"""

from pyspark.sql import SparkSession


class FileSystemClient:
    """Lists, moves, reads and writes files by their full paths."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _store(self, path: str):
        return self._path(path).getFileSystem(self._settings)

    def data_files(self, directory: str) -> list[str]:
        """Return the Spark part file names in `directory`, or an empty list if it is missing."""
        fs = self._store(directory)
        path = self._path(directory)
        statuses = fs.listStatus(path) if fs.exists(path) else []
        names = (status.getPath().getName() for status in statuses)
        return [name for name in names if name.startswith("part-")]

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, unless `target` already exists."""
        fs = self._store(source)
        src = self._path(source)
        dst = self._path(target)
        if not fs.exists(dst) and not (
            fs.mkdirs(dst.getParent()) and fs.rename(src, dst)
        ):
            raise OSError(f"could not move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._store(path).create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read the contents of a small text file."""
        stream = self._store(path).open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

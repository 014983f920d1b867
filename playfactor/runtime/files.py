"""Directory and small JSON file operations on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Paths generated by ``HadoopFileSystem.new_path`` in this process. Nothing outside them is ever deleted.
_own_paths: set[str] = set()


def join(folder: str, *names: str) -> str:
    """Join the path segments ``names`` onto ``folder``, which may be a URI."""
    return "/".join([folder.rstrip("/"), *names])


def escape_pattern(path: str) -> str:
    """Escape Hadoop glob characters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?]", r"\\\g<0>", path)


class HadoopFileSystem:
    """File operations missing from the DataFrame API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, so that it resolves the same way on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a regular file."""
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def parquet_rows(self, uri: str) -> int:
        """Read the row count from a Parquet file's footer."""
        reader_class = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        reader = reader_class.open(self._configuration, self._path_class(unquote(uri)))
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def children(self, folder: str, pattern: str = "*") -> Iterator[str]:
        """List the paths in ``folder`` matching a glob, in descending name order. A missing folder yields none."""
        fs, glob_path = self._locate(join(escape_pattern(folder), pattern))
        statuses = fs.globStatus(glob_path) or []
        return (
            join(folder, statuses[index].getPath().getName())
            for index in reversed(range(len(statuses)))
        )

    def require_absent(self, *paths: str) -> None:
        """Fail fast with ``FileExistsError`` if any of the output paths already exists."""
        for path in paths:
            if self.exists(path):
                raise FileExistsError(f"{path} already exists")

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, path: str, target: str) -> None:
        """Rename ``path`` to ``target``, which must not already exist."""
        self.require_absent(target)
        fs, target_path = self._locate(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path_class(path), target_path):
            raise OSError(f"could not move {path} to {target}")

    def read_json(self, path: str) -> dict:
        """Read and parse a small JSON file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: dict) -> None:
        """Create a small JSON file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def new_path(self, folder: str, prefix: str) -> str:
        """Generate a unique path in ``folder`` and register it so that ``discard`` can delete it later."""
        path = join(folder, f"{prefix}-{uuid.uuid4().hex}")
        _own_paths.add(path)
        return path

    def discard(self, path: str) -> None:
        """Recursively delete ``path``, but only if it or its parent came from ``new_path`` in this process."""
        if path in _own_paths or path.rpartition("/")[0] in _own_paths:
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)
            _own_paths.discard(path)

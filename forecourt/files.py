"""Small-file I/O and directory listing on any file system Spark is configured to access."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    fs_paths = (_get_fs_and_path(spark, location) for location in (first, second))
    shorter, longer = sorted(
        (f"{fs.makeQualified(path).toString()}/" for fs, path in fs_paths), key=len
    )
    return longer.startswith(shorter)


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", str(location))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of the files and directories that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def get_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the base name of the lexicographically last glob match, or None if nothing matches."""
    fs, path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a DataFrame, including empty files. The list stays in the JVM."""
    spark = df.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


class TemporaryFolder:
    """A uniquely named directory under ``parent``, deleted by application exit at the latest. ``parent`` is kept."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.location = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._path = _get_fs_and_path(spark, self.location)
        if not self._system.mkdirs(self._path):
            raise OSError(f"Could not create {self.location}")
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def read_json(spark: SparkSession, location: str) -> Any:
    """Read and parse a small JSON file."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_json(spark: SparkSession, location: str, content: Any) -> None:
    """Write a small JSON file atomically. An existing file is never overwritten."""
    fs, path = _get_fs_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by another run")

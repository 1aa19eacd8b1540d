"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path parts with forward slashes, which works for both URIs and local paths."""
    return "/".join((folder.rstrip("/"), *parts))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark resolves it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a folder with an entry that is not hidden from Spark's readers."""
    return _is_file(spark, path) or glob_exists(spark, join(path, "[!_.]*"))


def partition_columns(spark: SparkSession, folder: str) -> list[str]:
    """Infer a table's partition columns from its ``column=value`` folders."""
    file_system, pattern = _resolve_hadoop_path(spark, join(folder, "*=*"))
    partitions = file_system.globStatus(pattern)
    if not partitions:
        return []
    name = partitions[0].getPath().getName()
    return [name.partition("=")[0], *partition_columns(spark, join(folder, name))]


def as_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since a file stream source only accepts folders and patterns."""
    folder, slash, name = path.rpartition("/")
    return f"{folder}{slash}{{{name}}}" if _is_file(spark, path) else path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly under ``folder``, or return an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``, recursively."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Fails if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move output staged by this run to its final path, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, destination)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(hadoop.Path(source), hadoop_path, options)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new staging folder under ``parent`` that is hidden from Spark's readers and deleted on exit."""
    folder = ManagedFolder(spark, join(parent, f"_staging-{uuid.uuid4().hex}"))
    try:
        yield folder.path
    finally:
        folder.remove()


class ManagedFolder:
    """A folder created and owned by this process. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, path: str):
        self._file_system, self._target = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._target):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._target)
        self.path = path

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._target, True)

    def remove_at_exit(self) -> None:
        """Delete the folder and its contents when the Spark application ends."""
        self._file_system.deleteOnExit(self._target)


def _is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

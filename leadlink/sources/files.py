"""File system operations missing from the PySpark API, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names directly inside ``folder``; none if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fit_within_size(spark: SparkSession, uris: Iterable[str], max_bytes: int) -> bool:
    """Return whether the files at ``uris`` (as returned by ``DataFrame.inputFiles``) total at most ``max_bytes``."""
    resolved_paths = (_resolve_hadoop_path(spark, unquote(uri)) for uri in uris)
    sizes = (
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )
    return all(total <= max_bytes for total in accumulate(sizes))


def size_of(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_version(spark: SparkSession, path: str) -> str:
    """Return a version identifier built from the file's modification time and size."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getModificationTime()}-{status.getLen()}"


def next_export_path(spark: SparkSession, folder: str) -> str:
    """A subfolder that does not exist yet and sorts after those of all earlier exports."""
    suffixes = (name.removeprefix("export-") for name in list_names(spark, folder))
    return f"{folder}/export-{max(map(int, filter(str.isdecimal, suffixes)), default=0) + 1:06d}"


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a file with ``content``, which must be small."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """The content of a small file; nothing if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return b""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {path} to {new_path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, so that equivalent paths compare equal."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory that is deleted when Spark shuts down. It must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Delete a directory before shutdown. No-op unless ``make_temporary_folder`` created it in this process."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


@contextmanager
def staging_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging directory path for the ``with`` block to create. It is deleted on success and kept on failure."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    yield folder
    fs.delete(hadoop_path, True)

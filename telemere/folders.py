"""Path utilities for any Hadoop-compatible file system, and working directories shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob `pattern`."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_glob_matches(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match the glob `pattern`. Intended for patterns with few matches."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def glob_to_regex(spark: SparkSession, pattern: str) -> str:
    """Convert the Hadoop glob `pattern` to an anchored regex that matches whole names."""
    regex = (
        getattr(spark._jvm, "org.apache.hadoop.fs.GlobPattern")
        .compile(pattern)
        .pattern()
    )
    return rf"(?s)\A(?:{regex})\z"


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="telemere-")
        _remove_at_exit(spark, shared_dir)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_work_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the shared directory. It is deleted when the application exits."""
    path = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    make_dir(spark, path)
    _remove_at_exit(spark, path)
    return path


def _remove_at_exit(spark: SparkSession, temp_dir: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create an empty directory under the shared directory and delete it when the context exits."""
    path = create_work_dir(spark, prefix)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)

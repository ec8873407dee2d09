"""Hadoop file system utilities, and scratch tables that survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tillworks.errors import JobError
from tillworks.session import java_class, without_shuffle_leftovers

_RUN_FOLDER = f"tillworks-{uuid.uuid4().hex}"
_created_in_this_run: set[str] = set()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is on a local or mounted file system, rather than HDFS or an object store."""
    return _resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def get_disk_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and total size in bytes under `path`, including marker files."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def list_child_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Return the sorted numbers N of entries named `<prefix>N`, or an empty list if `path` does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch the listing from the JVM as one string, since a stream's directory can have thousands of entries.
    child_paths = java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        child_paths
    )
    return sorted(
        int(number)
        for number in re.findall(rf"/{re.escape(prefix)}(-?\d+)[,}}]", listing)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, origin: str, destination: str) -> None:
    """Rename a directory. If this run created it or its parent, `discard` can delete the destination."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, destination)
    file_system.mkdirs(hadoop_path.getParent())
    if file_system.exists(hadoop_path) or not file_system.rename(
        _resolve_hadoop_path(spark, origin)[1], hadoop_path
    ):
        raise JobError(
            f"Cannot move {origin} to {destination}: is another job writing to the same folder?"
        )
    if not _created_in_this_run.isdisjoint((origin, origin.rsplit("/", 1)[0])):
        _created_in_this_run.discard(origin)
        _created_in_this_run.add(destination)


def _replacement_temp_path(path: str) -> str:
    parent, name = path.rsplit("/", 1)
    return f"{parent}/_replacing/{name}"


def find_committed_path(spark: SparkSession, path: str) -> str | None:
    """Locate the last committed version of `path`, even after an interrupted replace. Return None if absent."""
    return next(
        (
            candidate
            for candidate in (path, _replacement_temp_path(path))
            if exists(spark, candidate)
        ),
        None,
    )


@contextmanager
def published(spark: SparkSession, path: str, replace: bool = False) -> Iterator[str]:
    """Create the directory `path` atomically: yield a hidden staging path, then rename it on success.

    Readers never see partial output. With `replace`, the existing `path` stays in place until staging
    is complete. It is restored if the commit fails, and otherwise archived in the hidden sibling directory
    `_superseded`. If the process crashes between the two renames, `find_committed_path` still locates it.
    """
    parent, name = path.rsplit("/", 1)
    commit_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    staging_path = f"{parent}/_draft-{commit_id}"
    backup_path = _replacement_temp_path(path)
    yield staging_path
    if replace and exists(spark, path):
        if exists(spark, backup_path):
            move(spark, backup_path, f"{parent}/_superseded/before-{commit_id}/{name}")
        move(spark, path, backup_path)
    try:
        move(spark, staging_path, path)
    finally:
        if replace and exists(spark, backup_path):
            move(
                spark,
                backup_path,
                (
                    f"{parent}/_superseded/{commit_id}/{name}"
                    if exists(spark, path)
                    else path
                ),
            )
    _created_in_this_run.add(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a directory if this process created it; otherwise do nothing."""
    if path in _created_in_this_run:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)
        _created_in_this_run.remove(path)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise JobError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's subdirectory of the shared checkpoint directory."""
    root = f"{_get_shared_folder(spark)}/{_RUN_FOLDER}"
    _created_in_this_run.add(root)
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def release_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directories, invalidating any DataFrames that read from them."""
    for path in list(_created_in_this_run):
        if path.endswith(_RUN_FOLDER):
            discard(spark, path)


@contextmanager
def stored(df: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Like `materialize`, but as a context manager that deletes the scratch table on exit."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "table")
    _created_in_this_run.add(path)
    try:
        with without_shuffle_leftovers(spark):
            df.write.options(**options).parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        discard(spark, path)


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write `df` to a scratch table and read it back, truncating its lineage and releasing its shuffle files."""
    path = new_scratch_path(df.sparkSession, "table")
    with without_shuffle_leftovers(df.sparkSession):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

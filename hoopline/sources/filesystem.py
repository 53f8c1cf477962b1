"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible filesystem."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_OUTPUT_MARKER = "_HOOPLINE_OUTPUT"
_OUTPUT_FILE_PREFIXES = ("part-", "_SUCCESS", "_temporary")


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, location: str) -> list[str]:
    """List the entry names in a directory. A file returns its own name, and a missing path returns an empty list."""
    fs, path = _resolve(spark, location)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def get_size_bytes(spark: SparkSession, location: str) -> int:
    fs, path = _resolve(spark, location)
    return fs.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _resolve(spark, location)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def publish(spark: SparkSession, location: str, text: str = "") -> None:
    """Create a small file atomically, so that it is safe to use as a commit marker."""
    parent_dir, _, name = location.rpartition("/")
    temp_location = f"{parent_dir}/_{name}.draft-{uuid.uuid4().hex}"
    fs, path = _resolve(spark, temp_location)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())
    _rename(spark, temp_location, location)


@contextmanager
def replacing(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``location`` when the block exits successfully.

    A failed write leaves the previous output intact. That output is never deleted: it is kept next to
    the new one as ``_NAME.superseded-ID``. Raises ``ValueError`` if the existing directory was not written
    this way and contains anything other than Spark output files.
    """
    if not exists(spark, f"{location}/{_OUTPUT_MARKER}"):
        unexpected_names = [
            name
            for name in list_names(spark, location)
            if not name.lstrip(".").startswith(_OUTPUT_FILE_PREFIXES)
        ]
        if unexpected_names:
            raise ValueError(
                f"refusing to replace {location}: {min(unexpected_names)} is not the output of an earlier run"
            )
    fs, path = _resolve(spark, location)
    prefix = f"{fs.makeQualified(path).getParent()}/_{path.getName()}"
    run_id = uuid.uuid4().hex
    staging_dir = f"{prefix}.incoming-{run_id}"
    yield staging_dir
    publish(spark, f"{staging_dir}/{_OUTPUT_MARKER}")
    if fs.exists(path):
        _rename(spark, location, f"{prefix}.superseded-{run_id}")
    _rename(spark, staging_dir, location)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, path = _resolve(spark, source)
    if not fs.rename(path, _resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")

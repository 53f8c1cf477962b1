"""Store intermediate results in a shared directory so that they survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hoopline.sources.tables import write_table

logger = logging.getLogger(__name__)


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="hoopline-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def resolve_output_dir(
    spark: SparkSession, requested_dir: str | None, label: str
) -> str:
    """Log and return a job's output directory: ``requested_dir`` if given, otherwise a scratch directory."""
    output_dir = requested_dir or new_scratch_dir(spark, label)
    logger.info("%s is kept in %s", label, output_dir)
    return output_dir


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory. Use this for results that are read several times."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and read it back. Use this instead of ``materialize`` in loops.

    A checkpoint inherits its plan's size estimate, which grows without bound when results are repeatedly
    joined to each other. A written table's estimate comes from its actual file size.
    """
    return write_table(frame, new_scratch_dir(frame.sparkSession, "staged"))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for reuse across the actions in a block, and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()

"""Cache training blocks on the executors' local disks.

Spark streams a cached partition to Python over a socket on every use, which takes about as long as a training pass.
Reading a local file is several times faster. Spark caches the file paths, so data locality schedules later tasks on
the executors that hold the files. Locality is best effort, so readers must handle ``OSError``.
"""

from __future__ import annotations

import os
import pickle
import random
import shutil
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from hoopline.models.binned_rows import Block


class LocalPartitionCache(NamedTuple):
    """Paths to one partition's cached block fields and their directory, which also stores derived files."""

    bins: str
    keys: str | None
    labels: str
    folder: str


@contextmanager
def local_copies(blocks: RDD[Block], keyed: bool) -> Iterator[RDD[LocalPartitionCache]]:
    """Cache each partition locally, including keys if ``keyed``. Spark removes files left by a failure on shutdown."""
    caches = blocks.mapPartitions(partial(_cache_partition, keyed)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        yield caches
        caches.foreach(lambda cache: shutil.rmtree(cache.folder, ignore_errors=True))
    finally:
        caches.unpersist()


def read_arrays(path: str) -> Iterator[np.ndarray]:
    with open(path, "rb") as file:
        while file.peek():
            yield pickle.load(file)


def write_arrays(path: str, arrays: Iterable[np.ndarray]) -> None:
    """Write ``arrays`` to ``path`` atomically, so an interrupted task can be retried safely."""
    with tempfile.NamedTemporaryFile(
        dir=os.path.dirname(path), delete=False
    ) as temp_file:
        for array in arrays:
            pickle.dump(array, temp_file, pickle.HIGHEST_PROTOCOL)
    os.replace(temp_file.name, path)


def _cache_partition(
    keyed: bool, blocks: Iterable[Block]
) -> Iterator[LocalPartitionCache]:
    scratch_dir = random.choice(os.environ.get("SPARK_LOCAL_DIRS", "").split(","))
    cache_dir = tempfile.mkdtemp(prefix="training-blocks-", dir=scratch_dir or None)
    cache = LocalPartitionCache(
        f"{cache_dir}/bins",
        f"{cache_dir}/keys" if keyed else None,
        f"{cache_dir}/labels",
        cache_dir,
    )
    with ExitStack() as stack:
        files = {
            field_index: stack.enter_context(open(path, "wb"))
            for field_index, path in enumerate(cache[:3])
            if path
        }
        for block in blocks:
            for field_index, file in files.items():
                pickle.dump(block[field_index], file, pickle.HIGHEST_PROTOCOL)
    yield cache

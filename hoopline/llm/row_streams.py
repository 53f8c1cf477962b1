"""Running a Python generator over the rows of each partition, holding only a few of them at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_SIZE = 128


def map_rows(
    frame: DataFrame, generate: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Rows travel as Arrow batches, and become dictionaries by column name a small slice at a time."""
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(at, _BATCH_SIZE)
            for batch in batches
            for at in range(0, len(batch), _BATCH_SIZE)
        )
        results = generate(row for rows in slices for row in rows.to_pylist())
        while rows := list(islice(results, _BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return frame.mapInArrow(run, fields)

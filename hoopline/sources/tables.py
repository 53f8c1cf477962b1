"""Read and write Parquet tables. A data directory holds one ``NAME.parquet`` file or directory per table."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from contextlib import nullcontext
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopline.functions.columns import select_columns
from hoopline.sources.filesystem import replacing, get_size_bytes

logger = logging.getLogger(__name__)

_BYTES_PER_SCAN_TASK = 128 * 2**20

FEED_SCHEMAS = {
    "game_logs": """
        log_id bigint, game_date string, player_id bigint, player_name string, team string, opponent string,
        minutes bigint, points bigint, rebounds bigint, assists bigint, threes bigint, game_id bigint,
        note string, loaded_at timestamp_ntz""",
    "quote_history": """
        quote_id bigint, player_id bigint, market string, line double, over_odds bigint, under_odds bigint,
        sportsbook string, game_id bigint, game_start timestamp_ntz, quoted_at timestamp_ntz,
        received_at timestamp_ntz""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_feed(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream with an explicit schema. Each new file is processed once, regardless of its age."""
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
    # The file source requires a directory unless the path is a glob; this glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the input files are too few and too small to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    files = df.inputFiles()
    if len(files) >= parallelism:
        return df
    cumulative_sizes = accumulate(
        get_size_bytes(df.sparkSession, unquote(file)) for file in files
    )
    return (
        df
        if any(size >= parallelism * _BYTES_PER_SCAN_TASK for size in cumulative_sizes)
        else df.repartition(parallelism)
    )


def write_table(
    df: DataFrame, path: str, *, partition_by: Sequence[str] = (), replace: bool = False
) -> DataFrame:
    """Write ``df`` as Parquet and return the written table. Unless ``replace`` is set, the path must not exist."""
    spark = df.sparkSession
    with replacing(spark, path) if replace else nullcontext(path) as output_dir:
        df.write.parquet(output_dir, partitionBy=list(partition_by) or None)
    return select_columns(spark.read.schema(df.schema).parquet(path), df.columns)


def write_report(report_df: DataFrame, path: str, description: str) -> DataFrame:
    """Write a job's rejected rows, replacing the previous report. If there are any, log their count and path."""
    stored_df = write_table(report_df, path, replace=True)
    count = stored_df.count()
    if count:
        logger.warning("%d %s; see %s", count, description, path)
    return stored_df


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as fitted coefficients."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )

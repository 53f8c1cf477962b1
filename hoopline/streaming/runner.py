"""Helpers for starting streaming queries that write micro-batches to keyed tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hoopline.stores.keyed_table import KeyedTable

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNT_STATE_ROWS_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)


def start_stream(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``apply_batch``, checkpointing under ``folder``.

    On restart, Spark replays the unfinished batch with the same ID, which the tables use to skip writes
    they have already committed. With an ``interval`` such as ``"30 seconds"``, the query runs until
    stopped; without one, it processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(apply_batch)
        .start()
    )


def upsert_updates(
    aggregated_df: DataFrame,
    table: KeyedTable,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregation by upserting the groups updated in each batch.

    State is never evicted and would outgrow the heap, so RocksDB is used unless the session configures another store.
    Counting state rows for progress reports costs an extra lookup per write, so it is off unless the session enables it.
    """
    if table.spark.conf.get(STATE_STORE_SETTING, None) is None:
        table.spark.conf.set(STATE_STORE_SETTING, ROCKSDB)

    def apply_batch(updates: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            # Spark commits the aggregation state only if the batch is fully consumed.
            updates.write.format("noop").mode("append").save()
        else:
            table.upsert(updates, batch_id)

    with _temporary_default_setting(table.spark, COUNT_STATE_ROWS_SETTING, "false"):
        return start_stream(
            aggregated_df, apply_batch, folder, interval, output_mode="update"
        )


@contextmanager
def _temporary_default_setting(
    spark: SparkSession, name: str, value: str
) -> Iterator[None]:
    """Temporarily set a session config if it is unset. A streaming query retains the config it started with."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)

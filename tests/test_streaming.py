"""Streaming output is independent of input order, batching, duplicates and restarts."""

import os
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hoopline.plans import live
from hoopline.sources.tables import FEED_SCHEMAS, read_feed, read_table
from hoopline.streaming.quotes import CurrentBoard, FeedActivity
from tests.statements import SQL_BY_JOB
from tests.support import assert_same_rows, run_sql, session_settings, stop_at_commit

NUM_PARTS = 3
TRACK_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


@pytest.mark.parametrize(
    ("job", "feeds", "tables_written"),
    [
        (live.stream_score_quotes, ["quote_history"], 2),
        (live.stream_current_board, ["quote_history"], 1),
        (live.stream_quote_activity, ["quote_history"], 1),
        (live.stream_line_moves, ["quote_history"], 2),
        (live.stream_player_form, ["game_logs"], 1),
        (live.stream_player_rates, ["game_logs"], 1),
        (live.stream_settlement, ["quote_history", "game_logs"], 2),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_handles_out_of_order_batches_and_commit_failures(
    spark, awkward_dir, tmp_path, job, feeds, tables_written
):
    """The edge-case tables are randomly ordered, so every part has late rows and duplicates of rows in other parts."""
    input_dir = tmp_path / "arrived"
    output_dir = str(tmp_path / "kept")

    def write_parts(table, *parts):
        rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
        table_dir = input_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in parts:
            pq.write_table(
                rows.take(list(range(part, rows.num_rows, NUM_PARTS))),
                table_dir / f"{part}.parquet",
            )
            # Simulate a backfill by giving each part an older modification time than the previous one.
            os.utime(table_dir / f"{part}.parquet", (0, 1e9 - part * 1e7))

    if "game_logs" not in feeds:
        write_parts("game_logs", *range(NUM_PARTS))
    for part in range(NUM_PARTS):
        for feed in feeds:
            write_parts(feed, part)
        if part > 0:
            commit_failure = stop_at_commit(tables_written, recorded=part == 2)
            with commit_failure, pytest.raises(
                StreamingQueryException, match="stopped for the test"
            ):
                job(spark, str(input_dir), output_dir)
        assert_same_rows(
            job(spark, str(input_dir), output_dir), run_sql(input_dir, SQL_BY_JOB[job])
        )


def test_resumed_scoring_stream_reuses_model_after_logs_change(
    spark, small_dir, tmp_path
):
    logs, quotes = (
        read_table(spark, small_dir, table) for table in ("game_logs", "quote_history")
    )
    for run_index, logs_batch in enumerate([logs, logs.filter("log_id % 2 = 0")]):
        logs_batch.write.parquet(f"{tmp_path}/game_logs.parquet", mode="append")
        quotes.filter(f"quote_id % 2 = {run_index}").write.parquet(
            f"{tmp_path}/quote_history.parquet", mode="append"
        )
        scored_df = live.stream_score_quotes(spark, str(tmp_path), f"{tmp_path}/kept")
    assert_same_rows(
        scored_df, run_sql(small_dir, SQL_BY_JOB[live.stream_score_quotes])
    )


def test_stream_compacts_table_while_running(spark, awkward_dir, tmp_path):
    read_table(spark, awkward_dir, "quote_history").repartition(5).write.parquet(
        f"{tmp_path}/quote_history.parquet"
    )
    job = CurrentBoard(spark, str(tmp_path / "kept"))
    job.board = replace(job.board, compact_after=3, buckets=1)

    query = job.start(
        read_feed(spark, str(tmp_path), "quote_history", files_per_batch=1),
        interval="100 milliseconds",
    )
    query.processAllAvailable()
    assert (
        query.isActive
        and "rocksdbGetCount" in query.recentProgress[0].stateOperators[0].customMetrics
    )
    query.stop()

    assert (job.board.version(), len(job.board.unused_folders())) == (4, 4)
    assert_same_rows(
        job.board.read(), run_sql(awkward_dir, SQL_BY_JOB[live.stream_current_board])
    )


def test_deduplication_reads_state_once_per_quote_unless_row_tracking_is_enabled(
    spark, small_dir, tmp_path
):
    def collect_dedup_metrics(run_name):
        query = FeedActivity(spark, str(tmp_path / run_name)).start(
            read_feed(spark, small_dir, "quote_history")
        )
        query.awaitTermination()
        return next(
            op
            for op in query.recentProgress[0].stateOperators
            if op.operatorName == "dedupe"
        )

    default_metrics = collect_dedup_metrics("plain")
    quote_count = (
        default_metrics.numRowsUpdated
        + default_metrics.customMetrics["numDroppedDuplicateRows"]
    )
    assert default_metrics.customMetrics["rocksdbGetCount"] == quote_count > 0
    assert spark.conf.get(TRACK_STATE_ROWS_KEY, None) is None
    with session_settings(spark, {TRACK_STATE_ROWS_KEY: "true"}):
        assert (
            collect_dedup_metrics("counted").numRowsTotal
            == default_metrics.numRowsUpdated
        )


def test_activity_resumes_from_row_tracked_state_with_duplicates_nulls_and_empty_batch(
    spark, tmp_path
):
    def process_batch(*quotes):
        rows = [
            (quote_id, None, None, None, None, None, book, None, None, ts, noon)
            for quote_id, book, ts in quotes
        ]
        batch_df = spark.createDataFrame(rows, FEED_SCHEMAS["quote_history"])
        batch_df.coalesce(1).write.parquet(
            f"{tmp_path}/quote_history.parquet", mode="append"
        )
        return set(
            map(
                tuple,
                live.stream_quote_activity(
                    spark, str(tmp_path), f"{tmp_path}/kept"
                ).collect(),
            )
        )

    morning = datetime(2025, 6, 1, 11)
    noon = datetime(2025, 6, 1, 12)
    with session_settings(spark, {TRACK_STATE_ROWS_KEY: "true"}):
        initial = process_batch(
            (1, None, morning), (1, None, morning), (None, "a", noon), (2, "a", None)
        )
    assert initial == {(None, morning, 1, 1, 1, 3600), ("a", noon, 1, 1, 0, 0)}
    assert process_batch() == initial
    assert process_batch(
        (1, "a", noon), (None, "a", morning), (3, "b", noon)
    ) == initial | {("b", noon, 1, 1, 0, 0)}

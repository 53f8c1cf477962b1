"""Tests for game date recovery against hand-computed expected results."""

from datetime import date, datetime

from hoopline.plans.quality import recover_game_dates
from hoopline.plans.quality_sql import RECOVERED_DATES
from hoopline.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, run_sql

START = datetime(2025, 5, 2, 23, 30)
MAY_2 = START.date()

# Input (log_id, player_id, game_id, raw game_date) -> expected (game_date, game_time, date_source, game_no).
CASES = {
    (1, 7, 1, "2025-05-02"): (MAY_2, START, "date", 4),
    (2, 7, 1, "2025-05-02T09:00:00.25"): (
        MAY_2,
        datetime(2025, 5, 2, 9, 0, 0, 250_000),
        "datetime",
        3,
    ),
    (3, 7, 2, "2025-5-2"): (MAY_2, None, "date", 2),
    (4, 7, 1, "2025-05-03"): (date(2025, 5, 3), None, "date", 6),
    (5, 7, 1, "05/06/2025"): (MAY_2, START, "schedule", 5),
    (6, 7, 99, "2025"): (None, None, "none", 1),
    (7, None, None, "2025-03-09 02:30:00"): (
        date(2025, 3, 9),
        datetime(2025, 3, 9, 2, 30),
        "datetime",
        1,
    ),
    (8, None, 1, None): (MAY_2, START, "schedule", 2),
}

# Synthetic, deliberately malformed date strings.
UNPARSEABLE_DATES = [
    "",
    " 2025-05-02",
    "2025-05-02\n",
    "2025-02-30",
    "2025-02-30 10:00:00",
    "2025-5-2 10:00:00",
    "2025-05-02 10:00",
    "2025-05-02 24:00:00",
    "2025-05-02 23:59:60",
    "2025-05-02 10:00:00Z",
    "2025-05-02 10:00:00.1234567",
]


def run_date_recovery(spark, data_dir, records):
    logs_df = create_small_dataframe(
        spark,
        records,
        "log_id bigint, player_id bigint, game_id bigint, game_date string",
    )
    logs_df.write.parquet(f"{data_dir}/game_logs.parquet")
    games_df = create_small_dataframe(
        spark, [(1, START), (2, None)], "game_id bigint, game_start timestamp_ntz"
    )
    games_df.write.parquet(f"{data_dir}/games.parquet")
    recovered_df = recover_game_dates(spark, str(data_dir), f"{data_dir}/out")
    assert_same_rows(recovered_df, run_sql(data_dir, RECOVERED_DATES))
    rows = [tuple(row)[3:] for row in recovered_df.orderBy("log_id").collect()]
    return rows, tuple(spark.read.parquet(f"{data_dir}/out/summary").first())


def test_applies_first_matching_rule_and_removes_duplicates(spark, tmp_path, caplog):
    assert run_date_recovery(spark, tmp_path, [*CASES, *CASES]) == (
        list(CASES.values()),
        (3, 1),
    )
    assert "3 game dates were unreadable, and 1 of them stay null" in caplog.messages


def test_unparseable_dates_stay_null(spark, tmp_path):
    records = [
        (log_id, 7, 2, raw_date)
        for log_id, raw_date in enumerate(UNPARSEABLE_DATES, start=1)
    ]
    expected = [(None, None, "none", log_id) for log_id, *_ in records]
    assert run_date_recovery(spark, tmp_path, records) == (
        expected,
        (len(records), len(records)),
    )


def test_empty_logs_return_no_rows(spark, tmp_path):
    assert run_date_recovery(spark, tmp_path, []) == ([], (0, 0))

"""Tests for the CSV scoring job and its CLI, verified with Python's csv module."""

import csv
from functools import partial

import pytest

from hoopline import ScoringConfig, TreeSettings, cli
from hoopline.cli import main
from hoopline.sources.csv_files import read_csv, cast_numeric_columns, write_csv
from tests.samples import TWO_PLAYER_ROWS
from tests.support import column, session_settings

LOG_HEADER = (
    "game_date",
    "player_id",
    "player_name",
    "team",
    "opponent",
    "minutes",
    "points",
)

# Synthetic strings that exercise edge cases in CSV readers and writers.
EDGE_CASE_STRINGS = [
    'say "hi", twice',
    " padded ",
    "two\nlines",
    "crlf\r\ninside",
    "cr\ronly",
    "back\\",
    "#1",
    "007",
    "確認中",
]


def save(path, rows, line_ending="\n", encoding="utf-8"):
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_ending).writerows(rows)
    return str(path)


def load(directory):
    rows = []
    for part_file in sorted(directory.glob("part-*")):
        with open(part_file, newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


@pytest.fixture
def score(spark, tmp_path):
    def run(board, *options, logs=(LOG_HEADER, *TWO_PLAYER_ROWS)):
        inputs = [
            "--game-logs",
            save(tmp_path / "logs.csv", logs),
            "--prop-board",
            save(tmp_path / "board.csv", board),
        ]
        main(["score", *inputs, "--output", str(tmp_path / "scored"), *options])
        return load(tmp_path / "scored")

    return run


def test_preserves_board_strings_and_ranks_rows(score):
    quotes = [
        (text, 5.5 + index, "points", 1, "+105")
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ]
    scored = score(
        [
            ("note", "line", "market", "player_id", "over_odds"),
            *quotes[::-1],
            ("", "n/a", "points", 1, ""),
        ]
    )
    assert [row["note"] for row in scored] == EDGE_CASE_STRINGS
    assert float(scored[0]["projected_mean"]) == pytest.approx(117 / 7)
    assert [
        scored[0][name] for name in ("over_odds", "points_prev", "last_game_date")
    ] == ["105", "21", "2025-05-07"]
    assert "ev_under" not in scored[0]


def test_unparseable_dates_keep_input_order_and_log_warning(score, caplog):
    games = [
        (f"05/{day}/2025", "x7", "A", "AAA", "BBB", 30.5, day)
        for day in (11, 19, 13, 12)
    ]
    board = [("player_id", "market", "line"), ("x7", "points", 9.5)]
    assert score(board, logs=[LOG_HEADER, *games])[0]["points_prev"] == "12"
    assert "set the date format" in caplog.text
    (quote,) = score(board, "--date-format", "MM/dd/yyyy", logs=[LOG_HEADER, *games])
    assert (quote["points_prev"], quote["minutes_prev"]) == ("19", "30.5")


@pytest.mark.parametrize("stranger", ["99", "x99", "9.5"])
def test_integer_ids_match_regardless_of_formatting(score, stranger):
    scored = score(
        [
            ("player_id", "market", "line"),
            *((player, "points", 9.5) for player in ("1.0", "02", stranger)),
        ]
    )
    assert [row["points_prev"] for row in scored] == ["21", "", "11"]


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
def test_reads_mixed_line_endings(spark, tmp_path, header_end, multi_line):
    (tmp_path / "in.csv").write_bytes(
        f'id,text{header_end}1,a\r\n2,b\n\r\n3,"c,"\r\n\n4,\r\n5,"e"\n'.encode()
    )
    rows = read_csv(spark, str(tmp_path), multi_line=multi_line).collect()
    assert list(map(tuple, rows)) == [
        (str(n), text, None) for n, text in enumerate(["a", "b", "c,", None, "e"], 1)
    ]


def test_reports_rejected_records_and_unparseable_values(score, tmp_path):
    header = ("player_id", "market", "line", "over_odds")
    valid_row = (1, "points", 9.5, "EVEN")
    board = [
        header,
        valid_row,
        (1, "points", 20, 5, -110),
        (2, "points"),
        (2, "points", "OFF", -110),
        valid_row,
    ]
    logs = [
        LOG_HEADER,
        *TWO_PLAYER_ROWS,
        ("TBD", 2, "B", "LVA", "DAL", 26, "DNP"),
        ("2025-05-09", 1),
    ]
    assert [row["line"] for row in score(board, logs=logs)] == ["9.5", "9.5"]

    def read_report(name):
        return sorted(
            " ".join(row.values())
            for row in load(tmp_path / "scored" / "_reports" / name)
        )

    malformed_records = [
        "game_logs 2025-05-09,1",
        "prop_board 1,points,20,5,-110",
        "prop_board 2,points",
    ]
    assert read_report("ragged_records") == malformed_records
    assert read_report("refused_quotes") == ["2 points  -110 null_line"]
    assert read_report("unreadable_values") == [
        "game_logs game_date TBD 1",
        "game_logs points DNP 1",
        "prop_board line OFF 1",
        "prop_board over_odds EVEN 2",
    ]


def test_large_file_is_split_into_partitions_without_multi_line(spark, tmp_path):
    path = save(
        tmp_path / "large.csv",
        [("id", "text"), *((row_id, "a, b") for row_id in range(5000))],
        "\r\n",
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        df = read_csv(spark, path, multi_line=False)
        assert (
            df.rdd.getNumPartitions() > 5 and df.filter("text = 'a, b'").count() == 5000
        )


def test_many_files_are_grouped_by_header_in_one_scan(spark, tmp_path):
    for index in range(20):
        save(
            tmp_path / f"{index}.csv",
            [row[:: (-1) ** index] for row in (("id", "text"), (index, "x"))],
        )
    assert sorted(map(int, column(read_csv(spark, str(tmp_path)), "id"))) == list(
        range(20)
    )


def test_iso_date_format_orders_games_by_timestamp(score):
    timestamps = ["2025-05-01 19:00:00", "2025-05-01T12:30", "2025-05-01", "2025-04-30"]
    logs = [
        LOG_HEADER,
        *(
            (ts, 1, "A", "AAA", "BBB", 30, 20 - index)
            for index, ts in enumerate(timestamps)
        ),
    ]
    (quote,) = score(
        [("player_id", "market", "line"), (1, "points", 9.5)],
        "--date-format",
        "iso",
        logs=logs,
    )
    assert (quote["points_prev"], quote["points_roll3"]) == ("20", "19.0")


def test_detect_date_format_parses_timestamps_and_unpadded_dates(score):
    timestamps = [
        "2025-05-10 19:00:00",
        "2025-05-10T12:30:00.5",
        "2025-5-9",
        "12/31/2025",
    ]
    logs = [
        LOG_HEADER,
        *(
            (ts, 1, "A", "AAA", "BBB", 30, 20 - index)
            for index, ts in enumerate(timestamps)
        ),
    ]
    (quote,) = score(
        [("player_id", "market", "line"), (1, "points", 9.5)],
        "--date-format",
        "detect",
        logs=logs,
    )
    assert (quote["points_prev"], quote["points_roll3"]) == ("20", "19.0")


def test_infer_types_casts_extra_board_columns(score):
    header = ("player_id", "market", "line", "limit", "stake.max", "seen", "code")
    quotes = [
        ("1.0", "points", 0.5, "+007", "1e2", "2025-03-09 02:30:00", "007"),
        (2, "points", 99, 5, 3, "", "x"),
    ]
    first, _ = score([header, *quotes], "--infer-types")
    assert [first[name] for name in header] == [
        "1",
        "points",
        "0.5",
        "7",
        "100.0",
        "2025-03-09T02:30:00.000000",
        "007",
    ]
    assert first["points_prev"]


def test_cli_scores_board_without_features_using_boosted_model(score, monkeypatch):
    tree_settings = TreeSettings(trees=2, row_sample=1, min_leaf_rows=1)
    monkeypatch.setattr(
        cli, "ScoringConfig", partial(ScoringConfig, tree_settings=tree_settings)
    )
    board = [("player_id", "market", "line"), (1, "points", 9.5), (2, "points", 9.5)]
    scored = score(board, "--model-type", "boosted", "--one-line-records")
    assert [float(row["projected_mean"]) for row in scored] == [21, 11]


def test_rerun_overwrites_output_only_on_success(score, tmp_path):
    header = ("player_id", "market", "line")
    score([header, (1, "points", 1.5), (2, "points", 1.5)])
    assert len(score([header, (1, "pts", 2.5)], "--market", "pts")) == 1
    with pytest.raises(SystemExit):
        score([header, (1, "rebounds", 2.5)])
    assert len(load(tmp_path / "scored")) == 1


def test_failed_write_preserves_previous_output(spark, tmp_path):
    output = tmp_path / "scored"
    write_csv(spark.range(3), str(output), replace=True)
    failing_df = spark.range(9).filter(
        "assert_true(id < 8, 'stopped for the test') IS NULL"
    )
    with pytest.raises(Exception, match="stopped for the test"):
        write_csv(failing_df, str(output), replace=True)
    assert len(load(output)) == 3
    write_csv(spark.range(2), str(output), replace=True)
    assert [
        len(load(directory))
        for directory in (output, *tmp_path.glob("_scored.superseded-*"))
    ] == [2, 3]


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(ValueError, match="keep.txt"):
        write_csv(spark.range(1), str(tmp_path), replace=True)
    assert (tmp_path / "keep.txt").exists()


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (["--model-type", "forest"], "model_type must be one of"),
        (["--market", ""], "market must not be empty"),
        (["--target", "steals"], "lacks required columns: steals"),
        ([], "lacks required columns: line, market"),
    ],
)
def test_invalid_input_exits_with_error_message(score, capsys, options, message):
    with pytest.raises(SystemExit):
        score([("player_id",), (1,)], *options)
    assert message in capsys.readouterr().err


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    input_dir = tmp_path / "in put"
    save(input_dir / "a.csv", [("id", "text"), (1, "one")])
    save(
        input_dir / "b [2] 50%.csv",
        [("text", "id", "extra"), ("two\r\nlines", 2, "x")],
        "\r\n",
        "utf-8-sig",
    )
    save(input_dir / "empty.csv", [])
    rows = (
        read_csv(spark, str(input_dir), ["id"])
        .orderBy("id")
        .select("id", "text", "extra")
        .collect()
    )
    assert list(map(tuple, rows)) == [("1", "one", None), ("2", "two\r\nlines", "x")]


def test_numeric_columns_are_cast_to_narrowest_type(spark):
    raw_df = spark.createDataFrame(
        [("1", "1.5", "7", "a7"), ("DNP", "2", "8", "8")],
        ["whole", "part", "id", "code"],
    )
    typed_df = cast_numeric_columns(
        raw_df, ["whole", "part", "absent"], or_text=["id", "code"]
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "bigint",
        "string",
    ]
    assert column(typed_df, "whole") == [1, None]


def test_cli_runs_job_by_name(spark, small_dir, tmp_path):
    main(
        [
            "run",
            "markets.consensus_lines",
            "--data-dir",
            small_dir,
            "--result",
            str(tmp_path / "lines"),
        ]
    )
    assert "consensus_line" in spark.read.parquet(str(tmp_path / "lines")).columns
    with pytest.raises(SystemExit):
        main(["run", "markets.nothing", "--data-dir", small_dir])

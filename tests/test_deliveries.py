"""Tests for ingesting delivered CSV files, checked against a pure Python reference parser."""

import csv
import io
import re
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from hoopline.plans import files
from hoopline.sources.deliveries import (
    BOARD_FILE_SCHEMA,
    LOG_FILE_SCHEMA,
    check_headers,
    load_delivery,
)
from tests.support import mean, outcome_probabilities

# Synthetic file contents, several of them deliberately malformed.
EDGE_CASE_BOARDS = [
    None,
    "",
    "\ufeff",
    "player_id,market,line",
    "Player_ID,market, line\n1,points,2.5\n",
    '\ufeff\r\n\n"line","market","player_id"\r\n"2.5","points","+7"\r\n\r\n"","",""\r\n\r\n',
    'player_id,market,line,injury_note,limit\n1,points,3,"a,""b""\r\n\nc ",500\n2,points\n""\n3,, 4,"""",\n4,a,5,b,c,d',
    "player_id,market,line,over_odds\n9223372036854775808,points,NaN,1.91\n-0,points,12.,EVEN\n١,points,-.5,0\n",
    'player_id,market,line\n"5\n",points,1e3\n \n6,"' + "long, " * 40_000 + '",+0.25',
]


def cast_value(text, dtype):
    patterns = {
        "bigint": r"[+-]?\d+",
        "double": r"[+-]?\d+(\.\d+)?",
        "date": r"\d{4}-\d\d-\d\d",
        "string": ".+",
    }
    if not re.fullmatch(patterns[dtype], text, re.ASCII | re.DOTALL):
        return None
    try:
        value = {
            "bigint": int,
            "double": float,
            "date": date.fromisoformat,
            "string": str,
        }[dtype](text)
    except ValueError:
        return None
    return None if dtype == "bigint" and not -(2**63) <= value < 2**63 else value


def records(content):
    csv.field_size_limit(10**7)
    buffer = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
    return [record for record in csv.reader(buffer) if record] or [[]]


def expected_rows(contents, schema):
    rows = []
    for file_id, content in sorted(contents.items()):
        header, *body = records(content)
        for row_no, record in enumerate(body, start=1):
            if set(schema.required) <= set(header) and len(record) == len(header):
                fields = dict(zip(header, record))
                values = {
                    name: cast_value(fields.get(name, ""), dtype)
                    for name, dtype in schema.types.items()
                }
                rows.append({"file_id": file_id, "row_no": row_no, **values})
    return rows


def expected_checks(contents, schema):
    missing = {
        key: sorted(set(schema.required) - set(records(content)[0]))
        for key, content in contents.items()
    }
    return {
        (schema.kind, key): (", ".join(names), not names)
        for key, names in missing.items()
    }


def collect_checks(df):
    return {
        (row.kind, row.file_id): (row.missing_columns, row.accepted)
        for row in df.collect()
    }


def read_delivery_contents(data_dir, table):
    return {
        row["file_id"]: row["content"]
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


def collect_sorted_rows(df):
    return df.orderBy("file_id", "row_no").toArrow().to_pylist()


@pytest.mark.parametrize(
    ("job", "table", "layout"),
    [
        (files.read_game_logs, "log_files", LOG_FILE_SCHEMA),
        (files.read_prop_board, "board_files", BOARD_FILE_SCHEMA),
    ],
)
def test_parses_delivered_files_into_typed_rows(spark, data_dir, job, table, layout):
    assert collect_sorted_rows(job(spark, data_dir)) == expected_rows(
        read_delivery_contents(data_dir, table), layout
    )


def test_every_file_is_checked_for_required_columns(spark, data_dir):
    expected = expected_checks(
        read_delivery_contents(data_dir, "log_files"), LOG_FILE_SCHEMA
    )
    expected |= expected_checks(
        read_delivery_contents(data_dir, "board_files"), BOARD_FILE_SCHEMA
    )
    assert collect_checks(files.check_required_columns(spark, data_dir)) == expected


def test_edge_case_files_are_loaded_or_quarantined(spark, tmp_path):
    contents = dict(enumerate(EDGE_CASE_BOARDS))
    files_df = spark.createDataFrame(
        [(file_id, f"{file_id}.csv", content) for file_id, content in contents.items()],
        "file_id bigint, file_name string, content string",
    )
    loaded_df = load_delivery(files_df, BOARD_FILE_SCHEMA, str(tmp_path))

    assert collect_sorted_rows(loaded_df.drop("extra_columns")) == expected_rows(
        contents, BOARD_FILE_SCHEMA
    )
    assert loaded_df.filter("file_id = 6 AND row_no = 1").first().extra_columns == {
        "limit": "500"
    }
    assert collect_checks(
        check_headers(files_df, BOARD_FILE_SCHEMA)
    ) == expected_checks(contents, BOARD_FILE_SCHEMA)
    assert {
        row.file_id
        for row in spark.read.parquet(f"{tmp_path}/rejected_files").collect()
    } == {0, 1, 2, 4}
    rejected_records = spark.read.parquet(f"{tmp_path}/rejected_records").collect()
    assert {(row.file_id, row.row_no) for row in rejected_records} == {
        (6, 2),
        (6, 3),
        (6, 5),
        (8, 2),
    }


def test_load_tolerates_unbalanced_quotes_and_duplicate_columns(spark, tmp_path):
    # Both files are deliberately malformed.
    unbalanced_quotes = (
        1,
        "a.csv",
        'player_id,market,line\n1,5\'11",2.5\n2,"open,3.5\n',
    )
    duplicate_columns = (2, "b.csv", "player_id,market,line,line,x,x\n3,points,1,2,a,b")
    files_df = spark.createDataFrame(
        [unbalanced_quotes, duplicate_columns], ["file_id", "file_name", "content"]
    )
    assert {1, 3} <= {
        row.player_id
        for row in load_delivery(files_df, BOARD_FILE_SCHEMA, str(tmp_path)).collect()
    }


def test_delivered_boards_are_scored_using_delivered_logs(spark, data_dir):
    points_by_player = defaultdict(list)
    logs = expected_rows(read_delivery_contents(data_dir, "log_files"), LOG_FILE_SCHEMA)
    for game in sorted(logs, key=lambda game: game["game_date"] or date.min):
        points_by_player[game["player_id"]].append(game["points"])
    league_mean = mean(
        points for history in points_by_player.values() for points in history[3:]
    )
    quotes = [
        quote
        for quote in expected_rows(
            read_delivery_contents(data_dir, "board_files"), BOARD_FILE_SCHEMA
        )
        if quote["market"] == "points" and quote["line"] is not None
        if 0 not in (quote["over_odds"], quote["under_odds"])
    ]

    scored = collect_sorted_rows(files.score_delivered_files(spark, data_dir))

    assert [(row["file_id"], row["row_no"]) for row in scored] == [
        (row["file_id"], row["row_no"]) for row in quotes
    ]
    for row, quote in zip(scored, quotes):
        train_points = (
            []
            if quote["player_id"] is None
            else points_by_player[quote["player_id"]][3:]
        )
        rate = (sum(points or 0 for points in train_points) + 6 * league_mean) / (
            len(train_points) + 6
        )
        actual = [
            row[name]
            for name in ("projected_mean", "prob_under", "prob_push", "prob_over")
        ]
        assert actual == pytest.approx(
            [rate, *outcome_probabilities(rate, quote["line"])], abs=1e-9
        )
        assert (row["ev_under"] is None) == (quote["under_odds"] is None)

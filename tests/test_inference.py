"""Tests for column type inference, using known cases and a pure Python reference implementation."""

import csv
import io
import re
from collections import defaultdict
from contextlib import suppress
from datetime import datetime

import pyarrow.parquet as pq

from hoopline.plans.files import infer_csv_types
from hoopline.sources.inference import profile_columns
from hoopline.sources.tables import create_small_dataframe

COLUMN_TYPES = {
    ("+105", "-0", "007", "9223372036854775807", "-9223372036854775808", ""): "bigint",
    ("9223372036854775808",): "double",
    ("1", "1.0", "-2.5E+3", "1e999", "NaN"): "double",
    ("2024-02-29", None): "date",
    ("2025-05-01", "2025-03-09 02:30:00", "2025-05-01T19:00:00.123456"): "timestamp",
    ("2025-05-01", "2025"): "string",
    ("", None): None,
}

# Synthetic values that almost parse as a number, date or timestamp.
EDGE_CASE_STRINGS = [
    " 1",
    "1\n",
    "12.",
    ".5",
    "1e",
    "-NaN",
    "Infinity",
    "١",
    "2025-02-29",
    "2025-5-1",
    "2025-05-01 24:00:00",
]


def infer_field_type(text):
    if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
        return "bigint"
    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN", text):
        return "double"
    with suppress(ValueError):
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?", text
        ) and datetime.fromisoformat(text):
            return "date" if len(text) == 10 else "timestamp"
    return "string"


def get_widest_type(types):
    distinct_types = sorted(set(types))
    if len(distinct_types) > 1 and distinct_types not in (
        ["bigint", "double"],
        ["date", "timestamp"],
    ):
        return "string"
    return distinct_types[-1] if distinct_types else None


def test_infers_narrowest_compatible_column_type(spark):
    cases = COLUMN_TYPES | {(text,): "string" for text in EDGE_CASE_STRINGS}
    rows = [
        (file_id, "x", value) for file_id, case in enumerate(cases) for value in case
    ]
    fields_df = create_small_dataframe(
        spark, rows, "file bigint, column_name string, value string"
    )
    assert [
        row.column_type
        for row in sorted(profile_columns(fields_df, ["file"]).collect())
    ] == list(cases.values())


def test_skips_ragged_records_and_reports_empty_columns(spark, tmp_path):
    # Synthetic CSV files, several of them deliberately malformed.
    contents_by_table = {
        "log_files": [
            None,
            "",
            "\ufeff\n",
            "id,unused",
            '\ufeffid,note\r\n"1","a,\n""b"""\r\n\r\n1,""\r\nx\r\nx,y,z',
        ],
        "board_files": ["id, id\n1.0,\n1.0,\n", "unused\n1,2\n"],
    }
    for table, contents in contents_by_table.items():
        files_df = create_small_dataframe(
            spark, enumerate(contents), "file_id bigint, content string"
        )
        files_df.write.parquet(f"{tmp_path}/{table}.parquet")
    assert sorted(map(tuple, infer_csv_types(spark, str(tmp_path)).collect())) == [
        ("game_logs", 3, "id", 0, 0, None, "double"),
        ("game_logs", 3, "unused", 0, 0, None, None),
        ("game_logs", 4, "id", 2, 0, "bigint", "double"),
        ("game_logs", 4, "note", 1, 1, "string", "string"),
        ("prop_board", 0, " id", 0, 0, None, None),
        ("prop_board", 0, "id", 2, 0, "double", "double"),
        ("prop_board", 1, "unused", 0, 0, None, None),
    ]


def test_inferred_csv_types_match_python_reference(spark, data_dir):
    types_by_file_column = {}
    types_by_column = defaultdict(list)
    for kind, table in (("game_logs", "log_files"), ("prop_board", "board_files")):
        for file in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist():
            records = filter(
                None,
                csv.reader(
                    io.StringIO(
                        (file["content"] or "").removeprefix("\ufeff"), newline=""
                    )
                ),
            )
            header = next(records, [])
            for name, *values in zip(
                header, *(record for record in records if len(record) == len(header))
            ):
                types_by_file_column[kind, file["file_id"], name] = types = [
                    infer_field_type(value) for value in values if value
                ]
                types_by_column[name] += types
    expected = [
        (
            *key,
            len(types),
            types.count("string"),
            get_widest_type(types),
            get_widest_type(types_by_column[key[-1]]),
        )
        for key, types in types_by_file_column.items()
    ]
    assert expected and sorted(
        map(tuple, infer_csv_types(spark, data_dir).collect())
    ) == sorted(expected)

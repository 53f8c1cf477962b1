"""Builds a deliberately corrupted copy of the test tables, with hot keys, heavy duplication, nulls and extreme values."""

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NON_NULLABLE_COLUMNS = {
    "game_logs": {"log_id", "loaded_at"},
    "prop_board": {"quote_id"},
    "quote_history": {"quote_id", "received_at"},
    "games": {"game_id"},
    "stat_corrections": {
        "correction_id",
        "change_kind",
        "game_id",
        "player_id",
        "issued_at",
        "received_at",
    },
}
UNCHANGED_TABLES = ("market_labels", "run_configs")

# The timestamps fall in New York's daylight saving gap (spring) and overlap (autumn).
EDGE_CASE_VALUES = {
    "line": [math.inf, -math.inf, math.nan, 5e4, -5e4, -3.0, 0.0, 9.25, 999.5],
    "over_odds": [0, 50, 100, -100, 900],
    "under_odds": [0, -20, 100, -100, 900],
    "points": [-4, 0, 150],
    "minutes": [0, -5, 310],
    "game_date": [
        "2025-06-01 ",
        "2025-06-01\n",
        "2025-02-30",
        "2024-02-29",
        "2025-6-1",
        "２０２５-06-01",
    ],
    "player_name": ["", "  ", "Zoë  O'Néill", "Z. O'NEILL", "Mononym"],
    "sportsbook": ["", "Book, Inc."],
    "quoted_at": [datetime(2024, 3, 10, 2, 30, 0, 250), datetime(2023, 11, 5, 1, 30)],
    "change_kind": ["UPSERT", "retract"],
}


def write_edge_case_dataset(source_dir: Path, target_dir: Path) -> None:
    rng = random.Random(11)
    keys = pq.read_table(
        source_dir / "game_logs.parquet", columns=["player_id", "game_id", "team"]
    )
    hot_keys = keys.drop_null().to_pylist()[0]
    for name in UNCHANGED_TABLES:
        pq.write_table(
            pq.read_table(source_dir / f"{name}.parquet"),
            target_dir / f"{name}.parquet",
        )
    for name, non_nullable in NON_NULLABLE_COLUMNS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = list(
            {row[table.column_names[0]]: row for row in table.to_pylist()}.values()
        )
        for row in rows:
            _corrupt_row(row, non_nullable, rng)
        if name != "games":
            for row in rows:
                _inject_key_skew(row, hot_keys, rng)
            rows += rng.sample(rows, len(rows) // 20) + [rows[len(rows) // 2]] * (
                len(rows) // 8
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _corrupt_row(row: dict, non_nullable: set[str], rng: random.Random) -> None:
    for name in row:
        if name in EDGE_CASE_VALUES and rng.random() < 0.04:
            row[name] = rng.choice(EDGE_CASE_VALUES[name])
        elif name not in non_nullable and rng.random() < 0.03:
            row[name] = None


def _inject_key_skew(row: dict, hot_keys: dict, rng: random.Random) -> None:
    if rng.random() < 1 / 3:
        row["player_id"] = hot_keys["player_id"]
    if rng.random() < 1 / 8:
        row.update(
            {name: hot_keys[name] for name in ("game_id", "team") if name in row}
        )

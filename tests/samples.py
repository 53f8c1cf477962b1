"""Small sample tables whose expected results can be computed by hand."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from hoopline.sources.tables import create_small_dataframe

LOG_SCHEMA = """game_date string, player_id bigint, player_name string, team string, opponent string,
    minutes bigint, points bigint"""

# Reference example, copied verbatim because its documented results depend on these exact values.
TWO_PLAYER_ROWS = [
    ("2025-05-01", 1, "A", "NYL", "LVA", 30, 15),
    ("2025-05-03", 1, "A", "NYL", "CON", 31, 18),
    ("2025-05-05", 1, "A", "NYL", "SEA", 28, 12),
    ("2025-05-07", 1, "A", "NYL", "CHI", 32, 21),
    ("2025-05-01", 2, "B", "LVA", "NYL", 20, 8),
    ("2025-05-03", 2, "B", "LVA", "SEA", 24, 10),
    ("2025-05-05", 2, "B", "LVA", "CON", 22, 9),
    ("2025-05-07", 2, "B", "LVA", "DAL", 26, 11),
]


def make_two_player_logs(spark: SparkSession) -> DataFrame:
    return create_small_dataframe(spark, TWO_PLAYER_ROWS, LOG_SCHEMA)


def make_daily_game_logs(
    spark: SparkSession, *points_per_player: Sequence[int | None]
) -> DataFrame:
    """Build game logs on consecutive days from one points sequence per player, with player IDs starting at 1."""
    rows = [
        (
            str(date(2020, 1, 1) + timedelta(day)),
            player_id,
            f"P{player_id}",
            "AAA",
            "BBB",
            30,
            points,
        )
        for player_id, daily_points in enumerate(points_per_player, start=1)
        for day, points in enumerate(daily_points)
    ]
    return create_small_dataframe(spark, rows, LOG_SCHEMA)


def write_synthetic_league(spark: SparkSession, data_dir: str) -> str:
    """Write a synthetic dataset of 300 players, each with 40 games over three seasons and one quote."""
    spark.range(12_000).selectExpr(
        "id AS log_id",
        "string(date_add(date'2023-06-01', int(id div 300 * 20))) AS game_date",
        "id % 300 AS player_id",
        "'P' AS player_name",
        "'AAA' AS team",
        "'BBB' AS opponent",
        "10 + id % 20 + pmod(hash(id), 9) AS minutes",
        "id % 20 + pmod(hash(id, 1), 12) AS points",
    ).write.parquet(f"{data_dir}/game_logs.parquet")
    quotes_df = spark.range(300).selectExpr(
        "id AS quote_id", "id AS player_id", "'points' AS market", "9.5D AS line"
    )
    quotes_df.selectExpr("*", "'P' AS player_name", "'AAA' AS team").write.parquet(
        f"{data_dir}/prop_board.parquet"
    )
    return data_dir


def make_lines_df(spark: SparkSession, *quotes: tuple) -> DataFrame:
    return create_small_dataframe(
        spark, quotes, "player_id bigint, market string, line double"
    )


def make_prices_df(spark: SparkSession, *quotes: tuple) -> DataFrame:
    schema = "player_id bigint, market string, line double, over_odds bigint, under_odds bigint"
    return create_small_dataframe(spark, quotes, schema)

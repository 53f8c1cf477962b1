"""Tests that skewed groups and hot keys are distributed across tasks without changing results."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from hoopline.operators import teammates
from hoopline.operators.cumulative import describe_counts
from hoopline.operators.sequences import (
    HistorySpec,
    previous_value,
    trailing_values,
    trailing_mean,
    with_history,
)
from hoopline.operators.skew import MAX_GROUP_ROWS_SETTING, find_hot_keys, join_lookup
from hoopline.operators.teammates import (
    compute_absence_splits,
    compute_points_correlations,
    find_shared_games,
)
from hoopline.plans import research_sql
from hoopline.sources.tables import read_table
from tests.support import assert_same_rows, executed_plan, run_sql, session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: a third of the rows have a null key, and another third are duplicates of one row."""
    return spark.range(0, 6000, 1, 24).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id % 200 END AS key",
        "if(id % 3 = 1, 0, id) AS moment",
        "if(id % 3 = 1, 5, nullif(id % 7, 0)) AS value",
    )


def test_find_hot_keys_flags_only_oversized_groups(lopsided, small_groups):
    hot_keys = find_hot_keys(lopsided, ["key"])
    assert {row.key for row in hot_keys.split(lopsided)[1].collect()} == {None, -1}
    assert find_hot_keys(lopsided.where("key >= 0"), ["key"]) is None


def test_splitting_skewed_groups_preserves_history_and_reduces_task_size(
    spark, lopsided
):
    history_spec = HistorySpec(
        earlier={"sum_before": "value"},
        overall={"size": "1"},
        recent={
            "last": previous_value("value"),
            "long_mean": trailing_mean("value", 70),
        },
        then=HistorySpec(
            earlier={"late_sum": "if(rows_before >= 3, value, 0)"},
            recent={"sums": trailing_values("sum_before", 2)},
        ),
    )
    expected = with_history(lopsided, ["key"], ["moment"], history_spec).toArrow()
    with session_settings(spark, {MAX_GROUP_ROWS_SETTING: 50, **NO_COALESCE_CONF}):
        split_df = with_history(lopsided, ["key"], ["moment"], history_spec)
        assert_same_rows(split_df, expected)
        tasks_pdf = split_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert tasks_pdf.groupby(["key", "task"], dropna=False).size().max() < 800


def test_more_than_a_thousand_hot_keys_are_all_split(spark):
    df = spark.range(6000).selectExpr(
        "if(id < 5500, id % 1100, id) AS key", "id AS moment"
    )
    history_spec = HistorySpec(
        earlier={"sum_before": "moment"}, recent={"last": previous_value("moment")}
    )
    expected = with_history(df, ["key"], ["moment"], history_spec).toArrow()
    with session_settings(spark, {MAX_GROUP_ROWS_SETTING: 3}):
        assert [
            subset_df.count() for subset_df in find_hot_keys(df, ["key"]).split(df)
        ] == [500, 5500]
        assert_same_rows(with_history(df, ["key"], ["moment"], history_spec), expected)


def test_join_lookup_uses_skew_join_for_hot_key(spark):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 > 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(5000).groupBy(F.expr("id div 2 AS key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        summary_df = (
            join_lookup(skewed_df, lookup_df, ["key"])
            .groupBy("key")
            .agg(F.max("payload"), F.sum("count"))
        )
        assert "skew=true" in executed_plan(summary_df)


def test_medians_from_counts(spark):
    counts = [
        ("odd", 1.0, 2),
        ("odd", 5.0, 1),
        ("even", 1.0, 2),
        ("even", 4.0, 1),
        ("even", 9.0, 1),
        (None, 3.0, 4),
    ]
    stats_df = describe_counts(
        spark.createDataFrame(counts, "key string, value double, count long"),
        ["key"],
        "value",
    )
    assert {row.key: row.median for row in stats_df.collect()} == {
        "odd": 1,
        "even": 2.5,
        None: 3,
    }


def test_teammate_results_match_reference_sql_for_oversized_rosters(spark, small_dir):
    logs_df = read_table(spark, small_dir, "game_logs")
    assert_same_rows(
        compute_points_correlations(logs_df, max_roster=8),
        run_sql(small_dir, research_sql.TEAMMATE_CORRELATIONS),
    )
    assert_same_rows(
        compute_absence_splits(logs_df, max_roster=8),
        run_sql(small_dir, research_sql.ABSENCE_SPLITS),
    )


def test_placeholder_game_does_not_cause_pair_explosion(spark):
    placeholder_game_df = spark.range(20_000).selectExpr(
        "0L AS game_id", "'AAA' AS team", "id AS player_id", "1L AS points"
    )
    real_games_df = spark.createDataFrame(
        [(game_id, "AAA", player_id, 1) for game_id in (1, 2) for player_id in (5, 6)],
        placeholder_game_df.schema,
    )
    shared_games_df = find_shared_games(
        placeholder_game_df.union(real_games_df), min_shared=3
    ).select("game_id", "player_a", "player_b")
    assert sorted(map(tuple, shared_games_df.collect())) == [
        (0, 5, 6),
        (1, 5, 6),
        (2, 5, 6),
    ]


def test_partitioning_by_lineup_colocates_games_and_distributes_large_teams(spark):
    logs_df = spark.range(0, 12_000, 1, 8).selectExpr(
        "id div 3 AS game_id", "'AAA' AS team", "id % 600 AS player_id"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        shared_games_df = find_shared_games(
            logs_df.withColumn("points", F.lit(1)), min_shared=3, by_line_up=True
        )
        tasks_pdf = shared_games_df.select(
            "player_a", "player_b", F.spark_partition_id().alias("task")
        ).toPandas()
    assert len(tasks_pdf) == 12_000 and len(tasks_pdf.drop_duplicates()) == 600
    assert tasks_pdf.groupby("task").size().max() < 3000


def test_skewed_lineup_partition_is_split(spark):
    logs_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id div 3 AS game_id", "'AAA' AS team", "id % 3 AS player_id"
    )
    with session_settings(
        spark,
        {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", **NO_COALESCE_CONF},
    ):
        shared_games_df = find_shared_games(
            logs_df.withColumn("points", F.lit(1)), min_shared=3, by_line_up=True
        )
        assert "skewed" in executed_plan(
            shared_games_df.groupBy("team", "player_a", "player_b").count()
        )


@pytest.mark.parametrize("by_line_up", [False, True])
def test_shared_games_exclude_null_keys_and_preserve_duplicates(spark, by_line_up):
    null_key_rows = [
        (game_id, team, player_id, 1)
        for game_id, team in ((None, "AAA"), (1, None))
        for player_id in (5, 6)
    ]
    rows = [
        *null_key_rows,
        *((1, "AAA", player_id, None) for player_id in (None, 5, 5, 6)),
        (2, "AAA", 5, 1),
    ]
    logs_df = spark.createDataFrame(
        rows, "game_id long, team string, player_id long, points long"
    )
    assert (
        find_shared_games(logs_df, 1, by_line_up=by_line_up).collect()
        == [(1, "AAA", 5, (None,), 6, (None,))] * 2
    )
    assert find_shared_games(logs_df.limit(0), 1, by_line_up=by_line_up).isEmpty()


def test_absence_splits_avoid_self_join_for_normal_sized_rosters(spark, small_dir):
    with patch.object(
        teammates, "materialize", wraps=teammates.materialize
    ) as materialize_spy:
        compute_absence_splits(read_table(spark, small_dir, "game_logs"))
    plans = "".join(
        executed_plan(call.args[0]) for call in materialize_spy.call_args_list
    )
    assert "REBALANCE_PARTITIONS_BY_COL" in plans and "Join [game_id" not in plans

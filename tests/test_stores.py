"""Stores apply out-of-order and replayed changes idempotently and recover from interrupted commits."""

from dataclasses import replace
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hoopline.operators.form import entering_form, get_feature_names
from hoopline.plans import features_sql, upkeep, upkeep_sql
from hoopline.plans.quality import conform_game_logs, quarantine_bad_quotes
from hoopline.plans.scoring import score_all_markets, score_configured_runs
from hoopline.sources.tables import read_table, create_small_dataframe
from hoopline.stores import feature_store
from hoopline.stores.feature_store import FeatureStore
from hoopline.stores.keyed_table import KeyedTable
from hoopline.stores.log_store import LogStore
from tests.support import (
    assert_same_rows,
    column,
    executed_plan,
    run_sql,
    session_settings,
    stop_at_commit,
)


def test_upserts_deletes_replays_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=3, buckets=1)

    def upsert_and_read(version, *rows):
        table.upsert(
            spark.createDataFrame(rows, "key int, value string"),
            version,
            delete_where="value = 'gone'",
        )
        return sorted(row.value for row in table.read().collect())

    assert table.version() is None
    assert upsert_and_read(
        0, (1, "a"), (1, "a"), (None, "b"), (2, "c"), (3, "gone")
    ) == ["a", "a", "b", "c"]
    assert upsert_and_read(9, (None, "d"), (2, "gone")) == ["a", "a", "d"]
    assert upsert_and_read(9, (1, "replayed")) == ["a", "a", "d"]
    assert upsert_and_read(10, (1, "e"), (2, "f")) == ["d", "e", "f"]
    assert table.unused_folders() == []
    assert upsert_and_read(11, (1, "gone")) == ["d", "f"]
    assert len(table.unused_folders()) == 4
    assert upsert_and_read(12, (4, "g")) == ["d", "f", "g"]


def test_clustered_table_pushes_down_lookup_filter(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], cluster_by="game", compact_after=1)
    for version in range(2):
        table.upsert(
            spark.range(version, 6000, 2).selectExpr("id", "id % 2000 AS game"), version
        )

    matched_df = table.rows_matching(spark.range(5, 7).toDF("game"), ["game"])
    assert "In(game, [" in executed_plan(matched_df) and matched_df.count() == 6
    assert table.rows_matching(spark.range(1500).toDF("game"), ["game"]).count() == 4500


def test_repeated_upserts_do_not_read_or_rewrite_unaffected_buckets(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), ["id"], cluster_by="game", compact_after=8, buckets=4
        )

    table = open_table()
    table.upsert(
        spark.range(40_000).selectExpr(
            "id", "id % 100 AS game", "xxhash64(id) AS value"
        ),
        0,
    )
    base_files = set(tmp_path.glob("data/*/*/*.parquet"))
    for version in range(1, 41):
        table.upsert(
            spark.sql(f"SELECT {100 * version + 7}L AS id, 7L AS game, 0L AS value"),
            version,
            "id = 107",
        )

    new_files = set(tmp_path.glob("data/*/*/*.parquet")) - base_files
    (updated_bucket,) = {file.parent.name for file in new_files}
    assert (
        max(file.stat().st_size for file in new_files)
        < min(file.stat().st_size for file in base_files) / 10
    )
    game_df = open_table().rows_matching(spark.sql("SELECT 7 AS game"), ["game"])
    assert {file.split("/")[-2] for file in game_df.inputFiles()} == {
        updated_bucket
    } and len(game_df.inputFiles()) <= 8
    assert (
        open_table().version(),
        game_df.count(),
        game_df.filter("value = 0").count(),
    ) == (40, 399, 39)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (upkeep.rescore_after_corrections, upkeep_sql.RESCORED_QUOTES),
        (upkeep.score_repaired_board, upkeep_sql.SCORED_REPAIRED_BOARD),
    ],
    ids=["rescored", "repaired"],
)
def test_incremental_run_with_new_logs_matches_full_run(
    spark, awkward_dir, tmp_path, job, statement
):
    initial_logs = read_table(spark, awkward_dir, "game_logs").sample(0.5, seed=1)
    initial_logs.write.parquet(f"{tmp_path}/game_logs.parquet")
    (tmp_path / "stat_corrections.parquet").symlink_to(
        f"{awkward_dir}/stat_corrections.parquet"
    )
    upkeep.merge_stat_corrections(spark, str(tmp_path), f"{tmp_path}/kept")
    assert_same_rows(
        job(spark, awkward_dir, f"{tmp_path}/kept"), run_sql(awkward_dir, statement)
    )


def test_repaired_board_reports_all_quotes_with_missing_keys(
    spark, awkward_dir, tmp_path
):
    upkeep.score_repaired_board(spark, awkward_dir, str(tmp_path))
    excluded_df = spark.read.parquet(f"{tmp_path}/left_out")
    null_key = "market = 'points' AND (game_id IS NULL OR sportsbook IS NULL)"
    assert (
        excluded_df.filter(null_key).count()
        == read_table(spark, awkward_dir, "prop_board").filter(null_key).count()
        > 0
    )
    assert not excluded_df.filter("reason = 'no_player_id'").isEmpty()


def test_refresh_ingests_late_rows_with_equal_or_older_load_time(
    spark, awkward_dir, tmp_path
):
    logs = read_table(spark, awkward_dir, "game_logs")
    store = FeatureStore(spark, str(tmp_path))
    store.refresh(logs.sample(0.9, seed=1))
    store.refresh(logs)
    assert_same_rows(store.read(), run_sql(awkward_dir, features_sql.TRAINING_FEATURES))


def test_correction_merges_are_atomic_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    corrections = read_table(spark, awkward_dir, "stat_corrections")
    batches = [
        corrections.filter(F.pmod(F.xxhash64("correction_id"), F.lit(3)) == part)
        for part in range(3)
    ]
    store = LogStore(spark, str(tmp_path))
    store.take_in(read_table(spark, awkward_dir, "game_logs"))
    store.merge(batches[2])

    snapshot = store.read().toArrow()
    with stop_at_commit(1), pytest.raises(InterruptedError):
        store.merge(batches[0])
    assert_same_rows(store.read(), snapshot)

    for batch in (*batches, corrections):
        store.merge(batch)
    assert_same_rows(store.read(), run_sql(awkward_dir, upkeep_sql.CORRECTED_LOGS))
    assert len(list(tmp_path.glob("*/commits/[0-9]*"))) == 4


def test_refreshed_features_match_full_rebuild(spark, awkward_dir, tmp_path):
    logs = read_table(spark, awkward_dir, "game_logs")
    store = FeatureStore(spark, str(tmp_path))
    store.refresh(logs, datetime(2024, 7, 1))
    with stop_at_commit(1), pytest.raises(InterruptedError):
        store.refresh(logs, datetime(2025, 7, 1))
    assert (
        store.loaded_until()
        == logs.filter("loaded_at < '2024-07-01'").agg(F.max("loaded_at")).first()[0]
    )

    store.refresh(logs, datetime(2025, 7, 1))
    store.refresh(logs)
    assert store.refresh(logs).isEmpty()
    assert_same_rows(store.read(), run_sql(awkward_dir, features_sql.TRAINING_FEATURES))


def test_feature_write_adds_no_shuffle_or_sort(spark, small_dir, tmp_path):
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        FeatureStore(spark, str(tmp_path)).refresh(
            read_table(spark, small_dir, "game_logs")
        )
    assert executed_plan(write_spy.call_args.args[0]._df).count("Exchange") == 1
    assert not write_spy.call_args.kwargs.get(
        "partitionBy"
    ), "a partitioned write would sort the rows again"


@pytest.mark.parametrize(
    ("buckets", "until"), [(4, datetime(2024, 7, 1)), (1, datetime(1800, 1, 1))]
)
def test_refresh_handles_multi_bucket_or_empty_initial_table(
    spark, awkward_dir, tmp_path, buckets, until
):
    logs = read_table(spark, awkward_dir, "game_logs")
    store = FeatureStore(spark, str(tmp_path))
    store._table = replace(store._table, buckets=buckets)
    assert store.refresh(logs, until).isEmpty() == (buckets == 1)
    FeatureStore(spark, str(tmp_path)).refresh(logs)
    assert (
        len({bucket_dir.name for bucket_dir in tmp_path.glob("data/*/_bucket=*")})
        == buckets
    )
    assert_same_rows(store.read(), run_sql(awkward_dir, features_sql.TRAINING_FEATURES))


def make_game_logs(spark, games):
    """Build game logs from (log_id, player_id, game_day, points, load_day) tuples, with both days in June 2025."""
    rows = [
        (
            log_id,
            day and f"2025-06-{day:02}",
            player_id,
            "A",
            "AAA",
            "BBB",
            30,
            points,
            datetime(2025, 6, load_day),
        )
        for log_id, player_id, day, points, load_day in games
    ]
    schema = """log_id long, game_date string, player_id long, player_name string, team string, opponent string,
        minutes long, points long, loaded_at timestamp_ntz"""
    return create_small_dataframe(spark, rows, schema)


def test_refresh_shuffles_logs_once_before_window(spark, small_dir, tmp_path):
    logs = read_table(spark, small_dir, "game_logs")
    store = FeatureStore(spark, str(tmp_path))
    store.refresh(logs, datetime(2025, 8, 1))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with patch.object(
            feature_store, "entering_form", wraps=entering_form
        ) as form_spy:
            store.refresh(logs)
        plan = executed_plan(entering_form(*form_spy.call_args.args))
    assert (plan.count("Exchange"), plan.count("Sort ")) == (2, 1)


@pytest.mark.parametrize("long_career", [1, None])
def test_refresh_updates_only_players_with_new_logs_under_skew(
    spark, tmp_path, small_groups, long_career
):
    games = [(n, long_career, 1, n % 9, 1) for n in range(150)] + [
        (150, 1, 2, 5, 2),
        (151, None, 2, 5, 2),
    ]
    store = FeatureStore(spark, str(tmp_path))
    store.refresh(make_game_logs(spark, games))
    games.append((152, 1, 3, 7, 3))
    assert column(
        store.refresh(make_game_logs(spark, games[:151] + games[152:])), "log_id"
    ) == [152]
    games.append((153, None, 4, 7, 4))
    assert column(store.refresh(make_game_logs(spark, games)), "log_id") == [153]
    assert_same_rows(store.read(), entering_form(make_game_logs(spark, games)))


def test_refresh_diff_skips_rows_before_first_new_game(spark, tmp_path):
    games = [(day, 1, day, day % 7, day) for day in range(1, 21)]
    store = FeatureStore(spark, str(tmp_path))
    store.refresh(make_game_logs(spark, games))
    with patch.object(store, "_differences", wraps=store._differences) as diff_spy:
        changes = store.refresh(make_game_logs(spark, [*games, (0, 1, 19, 40, 25)]))
    assert column(changes, "log_id", "games_played_entering") == [0, 19, 20]
    assert [df.count() for df in diff_spy.call_args.args] == [3, 2]


def test_refresh_matches_rebuild_for_late_duplicate_undated_and_updated_logs(
    spark, tmp_path
):
    initial = [
        (10 * (player or 0) + day, player, day, day, day)
        for player in (None, *range(1, 7))
        for day in (2, 4, 6)
    ]
    latest = [
        (10 * (player or 0) + 9, player, 9, None, 9) for player in (None, *range(1, 7))
    ]
    undated = (11, 1, None, 8, 9)
    tied = (21, 2, 1, 8, 6)
    duplicate = (32, 3, 2, 2, 2)
    late = (1, None, 1, 8, 9)
    updates = {42: (42, 4, 2, 50, 2), 52: (55, 5, 5, 2, 2)}
    before = make_game_logs(spark, initial)
    after = make_game_logs(
        spark,
        [
            *(updates.get(game[0], game) for game in initial),
            *latest,
            undated,
            tied,
            duplicate,
            late,
        ],
    )

    store = FeatureStore(spark, str(tmp_path))
    store.refresh(before)
    compare_cols = ["player_id", "log_id", *get_feature_names()]
    old_features, new_features = (
        entering_form(logs).select(compare_cols) for logs in (before, after)
    )
    assert_same_rows(
        store.refresh(after).select(compare_cols), new_features.exceptAll(old_features)
    )
    assert_same_rows(store.read().select(compare_cols), new_features)
    assert store.refresh(after).isEmpty()


def test_quarantine_preserves_all_quotes_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        quarantine_bad_quotes(spark, awkward_dir, str(tmp_path))
    for table in ("prop_board", "quote_history"):
        valid_df, invalid_df = (
            spark.read.parquet(f"{tmp_path}/{subdir}/{table}")
            for subdir in ("passed", "quarantined")
        )
        assert_same_rows(
            valid_df.union(invalid_df.drop("reason")),
            read_table(spark, awkward_dir, table),
        )


def test_conformed_logs_are_sorted_and_reconcile_with_source_count(
    spark, awkward_dir, tmp_path
):
    conform_game_logs(spark, awkward_dir, str(tmp_path))
    stored_rows = run_sql(
        awkward_dir, f"FROM '{tmp_path}/game_logs/part-*.parquet'"
    ).to_pylist()
    sort_keys = [(row["player_id"], row["game_no"]) for row in stored_rows]
    assert sort_keys == sorted(sort_keys)
    total_rows = (
        sum(row["source_rows"] for row in stored_rows)
        + spark.read.parquet(f"{tmp_path}/set_aside").count()
    )
    assert total_rows == read_table(spark, awkward_dir, "game_logs").count()


def test_score_all_markets_partitions_by_stat_and_reports_unscored_markets(
    spark, data_dir, tmp_path
):
    score_all_markets(spark, data_dir, str(tmp_path))
    assert len(list((tmp_path / "scored").glob("target_stat=*"))) == 5
    unscored = {
        row.market
        for row in spark.read.parquet(f"{tmp_path}/unscored_markets").collect()
    }
    assert "steals" in unscored and "player_points" not in unscored


def test_every_run_is_scored_or_reported_as_skipped(spark, small_dir, tmp_path):
    scored_ids = {
        row.config_id
        for row in score_configured_runs(spark, small_dir, str(tmp_path)).collect()
    }
    skip_reasons = dict(spark.read.parquet(f"{tmp_path}/skipped_runs").collect())
    assert sorted([*scored_ids, *skip_reasons]) == list(range(1, 14))
    assert [skip_reasons[config_id] for config_id in range(7, 14)] == [
        "no_quotes",
        "unknown_stat",
        "empty_market",
        "unsupported_model_type",
        "window_below_1",
        "history_below_1",
        "bad_shrinkage",
    ]

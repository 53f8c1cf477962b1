"""Tests for form features: values, game ordering and absence of look-ahead leakage."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from hoopline.operators.careers import parse_game_dates
from hoopline.operators.form import entering_form, get_feature_names, next_game_form
from hoopline.operators.point_in_time import compute_form_as_of_quotes
from hoopline.operators.recency import compute_ewma_form
from hoopline.sources.tables import read_table
from tests.samples import LOG_SCHEMA, make_daily_game_logs, make_two_player_logs
from tests.support import assert_same_rows, column, executed_plan, mean


def test_features_use_only_earlier_games(spark):
    form_df = (
        entering_form(make_two_player_logs(spark), windows=[3])
        .filter("player_id = 1")
        .orderBy("game_date")
    )
    assert [
        tuple(row) for row in form_df.select(get_feature_names(windows=[3])).collect()
    ] == [
        (0, None, None, None, None, None, None),
        (1, 30, 15, 30, 15, 15, 30),
        (2, 31, 18, 30.5, 16.5, 16.5, 30.5),
        (3, 28, 12, 89 / 3, 15, 15, 89 / 3),
    ]


def test_next_game_form_includes_latest_game(spark):
    player = (
        next_game_form(make_two_player_logs(spark), windows=[3])
        .filter("player_id = 1")
        .first()
    )
    assert tuple(player) == (
        1,
        "A",
        "NYL",
        "CHI",
        date(2025, 5, 7),
        4,
        32,
        21,
        30.25,
        16.5,
        17,
        91 / 3,
    )


def test_nulls_count_toward_window_size_but_are_excluded_from_means(spark):
    logs_df = make_daily_game_logs(spark, [10, None, 20, 30, None])
    form_df = entering_form(logs_df, windows=[2])
    assert column(form_df, "points_player_avg", "game_date") == [None, 10, None, 15, 20]
    assert column(form_df, "points_roll2", "game_date") == [None, 10, 10, 20, 25]
    player = next_game_form(logs_df, windows=[2]).first()
    assert (player.points_prev, player.points_player_avg, player.points_roll2) == (
        None,
        20,
        30,
    )


def test_changing_a_game_changes_only_later_features(spark):
    before_df, after_df = (
        entering_form(make_daily_game_logs(spark, [4, 9, points, 7, 5]))
        for points in (2, 40)
    )
    diff_df = before_df.select(get_feature_names()).exceptAll(
        after_df.select(get_feature_names())
    )
    assert column(diff_df, "games_played_entering", "games_played_entering") == [3, 4]


def test_null_dates_sort_first_and_ties_do_not_depend_on_partitioning(spark):
    dates_and_points = [
        ("2025-05-02", 5),
        ("bad", 7),
        ("2025-05-02", 3),
        ("2025-05-01", 9),
    ]
    rows = [
        (game_date, 1, "A", "AAA", "BBB", 30, points)
        for game_date, points in dates_and_points
    ]
    form_df = entering_form(spark.createDataFrame(rows, LOG_SCHEMA))
    assert column(form_df, "points", "games_played_entering") == [7, 9, 3, 5]
    assert_same_rows(
        entering_form(spark.createDataFrame(rows[::-1], LOG_SCHEMA).repartition(3)),
        form_df,
    )


def test_parse_game_dates_accepts_date_type_and_custom_format(spark):
    logs_df = spark.createDataFrame(
        [("06/13/2023",), ("2023-06-13",)], "game_date string"
    )
    assert column(parse_game_dates(logs_df), "game_date") == [None, date(2023, 6, 13)]
    parsed_df = parse_game_dates(logs_df, "MM/dd/yyyy")
    assert column(parse_game_dates(parsed_df), "game_date") == [date(2023, 6, 13), None]


def test_windows_are_optional_but_sizes_must_be_positive(spark):
    assert (
        next_game_form(make_two_player_logs(spark), windows=[]).columns[-1]
        == "points_player_avg"
    )
    with pytest.raises(ValueError, match="at least 1"):
        entering_form(make_two_player_logs(spark), windows=[0])


@pytest.mark.parametrize("features", [entering_form, next_game_form])
def test_form_plan_has_one_shuffle_and_one_window(spark, small_dir, features):
    plan = executed_plan(features(read_table(spark, small_dir, "game_logs")))
    assert (plan.count("Exchange"), plan.count("Window "), plan.count("Python")) == (
        1,
        1,
        0,
    )


def test_ewma_is_numerically_stable_for_long_careers_and_null_runs(spark, small_groups):
    rng = random.Random(5)
    career = (
        [rng.choice([None, *range(30)]) for _ in range(201)]
        + [None] * 1500
        + [8, None, 3]
        + [5] * 120
    )
    form_df = compute_ewma_form(
        make_daily_game_logs(spark, career, [None, 4, 9]), ["points"], half_life=1
    )

    def expected_ewma(game_index):
        history = [
            (index, value)
            for index, value in enumerate(career[:game_index])
            if value is not None
        ]
        weights = [0.5 ** (history[-1][0] - index) for index, _ in history]
        return (
            sum(weight * value for weight, (_, value) in zip(weights, history))
            / sum(weights)
            if history
            else None
        )

    actual = column(form_df, "points_weighted", "player_id", "games_played_entering")
    assert actual == pytest.approx(
        [*map(expected_ewma, range(len(career))), None, None, 4], abs=1e-12
    )


def test_point_in_time_form_respects_load_order_across_block_levels(spark):
    rng = random.Random(3)
    start = datetime(2025, 1, 1)
    points = [rng.choice([None, *range(30)]) for _ in range(40)]
    load_hours = [rng.randrange(30) for _ in points]
    day_index = F.datediff("game_date", F.lit("2020-01-01"))
    loaded_at = F.expr(f"TIMESTAMP_NTZ '{start}'") + F.make_dt_interval(
        F.lit(0), F.lit(load_hours)[day_index]
    )
    logs_df = make_daily_game_logs(spark, points).withColumns(
        {"log_id": day_index, "loaded_at": loaded_at}
    )
    quote_rows = [(hour, 1, start + timedelta(hours=hour)) for hour in range(-1, 31)]
    quotes_df = spark.createDataFrame(
        quote_rows * 2, "quote_id bigint, player_id bigint, quoted_at timestamp_ntz"
    )

    form_rows = (
        compute_form_as_of_quotes(quotes_df, logs_df, windows=[5], block_size=3)
        .orderBy("quote_id")
        .collect()
    )

    assert len(form_rows) == len(quote_rows)
    for row in form_rows:
        history = [
            value for value, hour in zip(points, load_hours) if hour <= row.quote_id
        ]
        assert (row.games_played_entering, row.points_prev) == (
            len(history),
            history[-1] if history else None,
        )
        assert (row.points_player_avg, row.points_roll5) == pytest.approx(
            (mean(history), mean(history[-5:]))
        )

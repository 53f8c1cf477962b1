"""Check backtests, bet sizing and audits on small inputs against hand-calculated values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hoopline.analysis.backtest import (
    score_blended_forecasts,
    build_calibration_table,
    compute_daily_bankroll,
    score_forecasts,
    build_opening_bet_ledger,
)
from hoopline.functions.columns import with_sql_columns
from hoopline.models.adjustments import (
    with_dispersed_probabilities,
    with_probabilities_by_market,
)
from hoopline.models.walk_forward import project_as_of
from hoopline.operators.quality import find_log_issues, match_players_by_name
from hoopline.operators.settlement import settle, with_hit_counts
from hoopline.operators.staking import (
    select_top_bets_per_game,
    select_kelly_bet_per_player,
)
from hoopline.plans.quality import audit_game_logs
from hoopline.sources.tables import FEED_SCHEMAS, create_small_dataframe
from tests.samples import make_daily_game_logs, make_lines_df
from tests.support import column, executed_plan, outcome_probabilities

BET_SCHEMA = """quote_id long, game_id long, player_id long, side string, line double, odds long, prob_win double,
    prob_lose double, ev double"""
SETTLED_QUOTE_SCHEMA = "sportsbook string, game_day date, forecast double, went_over boolean, over_odds long, under_odds long"


def collect_sorted_tuples(df, *sort_cols):
    return list(map(tuple, df.orderBy(*sort_cols).collect()))


def make_game_logs_with_ids(spark, *points_by_player):
    """Build daily game logs starting on 1 January 2020, using the day of the month as the game ID."""
    game_id_expr = "bigint(day(game_date))"
    return with_sql_columns(
        make_daily_game_logs(spark, *points_by_player),
        game_id=game_id_expr,
        log_id=f"100 * player_id + {game_id_expr}",
    )


@pytest.mark.parametrize("from_that_day_on", [[], [90, 90]])
def test_projection_ignores_games_on_or_after_as_of_date(spark, from_that_day_on):
    logs = make_daily_game_logs(
        spark,
        [1, 1, 1, 20, 30, *from_that_day_on],
        [1, 1, 1, 10, None, *from_that_day_on],
    )
    as_of_dates = [
        (1, date(2020, 1, 4)),
        (1, date(2020, 1, 6)),
        (2, date(2020, 1, 6)),
        (3, date(2020, 1, 6)),
    ]
    projected_df = project_as_of(
        create_small_dataframe(spark, as_of_dates, "player_id long, day date"),
        logs,
        "day",
    )
    assert column(projected_df, "projected_mean", "player_id") == [
        (50 + 6 * 20) / 8,
        (10 + 6 * 20) / 8,
        20,
    ]


def test_settlement_refunds_pushes_and_voids_and_uses_latest_box_score(spark):
    box_scores = [
        (1, 1, 1, 30, 99),
        (2, 1, 1, 30, 20),
        (3, 2, 1, 0, 0),
        (4, 3, 1, 25, None),
    ]
    logs = create_small_dataframe(
        spark,
        box_scores,
        "log_id long, player_id long, game_id long, minutes long, points long",
    )
    player_lines = [(1, 19.5), (1, 20.0), (1, 20.5), (2, 0.5), (3, 0.5), (4, 0.5)]
    quotes = make_lines_df(
        spark, *((player_id, "points", line) for player_id, line in player_lines)
    )
    settled_df = settle(
        with_sql_columns(quotes, game_id="1L", over_odds="150", under_odds="-200"),
        logs,
        ["points"],
    )
    assert [
        row[-3:] for row in collect_sorted_tuples(settled_df, "player_id", "line")
    ] == [
        ("over", 1.5, -1),
        ("push", 0, 0),
        ("under", -1, 0.5),
        *[("void", 0, 0)] * 3,
    ]


def test_ledger_bets_best_side_of_each_positive_ev_opening_line(spark):
    def make_quote(quote_id, book, line, hour):
        start_time = datetime(2020, 1, 5, 19)
        return (
            quote_id,
            1,
            "points",
            line,
            -110,
            -110,
            book,
            5,
            start_time,
            start_time.replace(hour=hour),
            None,
        )

    quotes = [
        make_quote(1, "a", 6.5, 9),
        make_quote(2, "a", 8.5, 18),
        make_quote(3, "b", 14.0, 9),
        make_quote(4, "c", 10.0, 9),
    ]
    history = create_small_dataframe(
        spark, [*quotes, make_quote(5, "d", 0.5, 20)], FEED_SCHEMAS["quote_history"]
    )
    history = history.withColumn(
        "under_odds", F.expr("if(sportsbook = 'c', -130, under_odds)")
    )
    ledger = build_opening_bet_ledger(
        history, make_game_logs_with_ids(spark, [0, 0, 0, 10, 14])
    )
    assert collect_sorted_tuples(
        ledger.select("quote_id", "side", "bet_result", "profit", "line_gain"),
        "quote_id",
    ) == [
        (1, "over", "win", 100 / 110, 2),
        (3, "under", "push", 0, 0),
    ]


def test_drawdown_is_measured_from_running_peak_or_starting_bankroll(spark):
    bets = [
        ("a", date(2025, 5, day), profit)
        for day, profit in [(1, -1.0), (2, 2.0), (2, 1.5), (3, -1.0)]
    ]
    daily_df = compute_daily_bankroll(
        create_small_dataframe(
            spark, bets, "sportsbook string, game_day date, profit double"
        )
    )
    metrics = [row[2:] for row in collect_sorted_tuples(daily_df, "game_day")]
    assert metrics == [(1, -1, -1, 0, 1), (2, 3.5, 2.5, 2.5, 0), (1, -1, 1.5, 2.5, 1)]


def test_calibration_forecast_scores_and_optimal_blend(spark):
    train_rows = [
        (date(2024, 6, 1), 1.0, went_over) for went_over in (True, True, True, False)
    ]
    settled_df = create_small_dataframe(
        spark,
        [
            ("a", *row, -110, -110)
            for row in [*train_rows, (date(2025, 6, 1), 0.1, False)]
        ],
        SETTLED_QUOTE_SCHEMA,
    )

    assert collect_sorted_tuples(build_calibration_table(settled_df), "bin") == [
        pytest.approx((1, 1, 0.1, 0, 0.01)),
        (9, 4, 1, 0.75, 0.25),
    ]
    scores = score_forecasts(settled_df.filter("forecast < 1")).first()
    assert scores[1:] == pytest.approx((1, 0.01, 0.25, -math.log(0.9), math.log(2)))
    assert score_blended_forecasts(settled_df).first()[1:] == pytest.approx(
        (4, 1, 0.5, 0.25, 0.01, 0.09)
    )


def test_kelly_selection_ranks_by_fraction_and_top_bets_rank_by_ev(spark):
    long_shot = (1, 1, 1, "over", 20.5, 400, 0.3, 0.7, 0.5)
    with_push = (2, 1, 1, "over", 9.0, 100, 0.6, 0.2, 0.4)
    bets = create_small_dataframe(
        spark,
        [long_shot, with_push, (3, 1, 2, "under", 5.5, -200, 0.8, 0.2, 0.2)],
        BET_SCHEMA,
    )
    kelly_bets = select_kelly_bet_per_player(bets).select("quote_id", "kelly_fraction")
    assert dict(kelly_bets.collect()) == pytest.approx({2: 0.5, 3: 0.4})
    assert column(select_top_bets_per_game(bets, places=2), "quote_id", "place") == [
        1,
        2,
    ]


def test_hit_counts_skip_null_stats_but_keep_their_games_in_recent_window(spark):
    quotes = make_lines_df(spark, (1, "points", 10.0), (9, "points", 10.0))
    counts_df = with_hit_counts(
        quotes,
        make_daily_game_logs(spark, [5, 15, 10, None, 12]),
        ["points"],
        recent_games=3,
    )
    assert [row[3:] for row in collect_sorted_tuples(counts_df, "player_id")] == [
        (1, 1, 0, 2, 1, 1),
        (0,) * 6,
    ]


def test_mean_one_with_dispersion_two_matches_geometric_distribution(spark):
    quotes = make_lines_df(spark, (1, "points", 1.0), (2, "threes", 1.0)).withColumn(
        "projected_mean", F.lit(1.0)
    )
    assert with_dispersed_probabilities(quotes, 2).first()[-3:] == pytest.approx(
        (0.5, 0.25, 0.25)
    )
    overdispersed, poisson = collect_sorted_tuples(
        with_probabilities_by_market(quotes, {"points": 2, "threes": 1}), "player_id"
    )
    assert (*overdispersed[-3:], *poisson[-3:]) == pytest.approx(
        (0.5, 0.25, 0.25, *outcome_probabilities(1, 1))
    )


def test_find_log_issues_reports_each_issue_type(spark):
    records = [
        (1, "2025-05-01", 1, 1, 30, 10),
        *[(2, "2025-05-02", 1, 2, 30, 10)] * 2,
        (3, "2025-05-01", 2, 1, 30, None),
        (4, "2025-05-01", 2, 1, 61, 10),
        (5, "2025-05-01", 3, 1, 30, -1),
        (6, "2025-05-01", 3, 9, 0, None),
        (7, "2025-5-1", None, 1, 30, 10),
    ]
    schema = "log_id long, game_date string, player_id long, game_id long, minutes long, points long"
    logs = create_small_dataframe(
        spark, records, f"{schema}, rebounds long, assists long, threes long"
    )
    issues = collect_sorted_tuples(
        find_log_issues(logs, spark.range(1, 3).toDF("game_id")), "log_id", "problem"
    )
    assert ", ".join(f"{log_id} {problem}" for log_id, problem, *_ in issues) == (
        "2 copied, 3 no_points, 3 repeated_game, 4 long_minutes, 4 repeated_game, 5 negative_stat, 5 same_date, "
        "6 same_date, 6 unknown_game, 7 bad_date, 7 no_player"
    )


def test_audit_scans_schedule_without_rescanning_logs(spark, small_dir):
    plan = executed_plan(audit_game_logs(spark, small_dir))
    assert plan.count("FileScan") == 1 and "game_logs" not in plan


def test_player_name_resolves_only_on_unique_match(spark):
    players = [
        (1, "Ána López", "AAA"),
        (1, "ana  lopez", "BBB"),
        (2, "Alba Lopez", "CCC"),
    ]
    logs = create_small_dataframe(
        spark, players, "player_id long, player_name string, team string"
    )
    names = [
        ("ANA LOPEZ", None),
        ("A. Lopez", None),
        ("A. Lopez", "CCC"),
        ("Ana Lopez", "CCC"),
        (None, None),
    ]
    quote_rows = [(quote_id, *name) for quote_id, name in enumerate(names)]
    quotes = create_small_dataframe(
        spark, quote_rows, "id long, player_name string, team string"
    )
    matches = [
        row[3:]
        for row in collect_sorted_tuples(match_players_by_name(quotes, logs), "id")
    ]
    assert matches == [(1, 1), (2, None), (1, 2), (0, None), (0, None)]

"""Backtesting: simulate the model's bets on historical quotes and evaluate the results."""

from __future__ import annotations

import math
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame

from hoopline.config import DEFAULT_TARGET, HOLDOUT_START
from hoopline.functions import odds
from hoopline.functions.columns import with_sql_columns, aliased_exprs, sql_double
from hoopline.models.walk_forward import project_as_of
from hoopline.operators.cumulative import describe_counts
from hoopline.operators.markets import get_opening_and_closing_quotes
from hoopline.operators.pricing import price_quotes
from hoopline.operators.quotes import PROP_BOOK_KEYS, TWO_SIDED, filter_by_market
from hoopline.operators.settlement import settle
from hoopline.operators.skew import repartition_for_compute
from hoopline.operators.staking import HAS_POSITIVE_EV
from hoopline.sources.workspace import materialize

# Probability of the over conditional on no push, which is what a two-way price implies.
MODEL_FORECAST_SQL = "try_divide(prob_over, prob_over + prob_under)"


def price_quotes_before_game(quotes: DataFrame, logs: DataFrame) -> DataFrame:
    """Price quotes with the point-in-time shrinkage model, using only games before each quote's ``game_day``."""
    dated_quotes = with_sql_columns(
        quotes.filter("game_start IS NOT NULL"), game_day="date(game_start)"
    )
    return price_quotes(project_as_of(dated_quotes, logs, "game_day"))


def build_opening_bet_ledger(history: DataFrame, logs: DataFrame) -> DataFrame:
    """Build a ledger of one-unit bets on the higher-EV side of each opening points quote with positive EV.

    ``line_gain`` is the line movement in the bet's favour from open to close.
    """
    opening_quotes = get_opening_and_closing_quotes(
        filter_by_market(history, DEFAULT_TARGET)
    ).selectExpr(*PROP_BOOK_KEYS, "opening.*", "closing.line AS close_line")
    prefers_under = "ev_over IS NULL OR round(ev_under, 9) > round(ev_over, 9)"
    over_struct, under_struct = (
        f"struct('{side}' AS side, {side}_odds AS odds, ev_{side} AS ev, profit_{side} AS profit)"
        for side in ("over", "under")
    )
    # Selecting the side with a generator also stops Spark from inlining the pricing expression into the filter below.
    best_side_sql = f"inline(array(if({prefers_under}, {under_struct}, {over_struct})))"
    candidate_bets = _price_and_settle(opening_quotes, logs).selectExpr(
        "*", best_side_sql
    )
    ledger = candidate_bets.selectExpr(
        "quote_id",
        "game_id",
        "player_id",
        "sportsbook",
        "game_day",
        "side",
        "line",
        "odds",
        "edge_to_line",
        "ev",
        "if(outcome IN ('push', 'void'), outcome, if(outcome = side, 'win', 'loss')) AS bet_result",
        "profit",
        "if(side = 'over', close_line - line, line - close_line) AS line_gain",
    )
    return ledger.filter(HAS_POSITIVE_EV)


def get_settled_closing_quotes(history: DataFrame, logs: DataFrame) -> DataFrame:
    """Return closing points quotes that settled over or under, with the model's ``forecast`` and ``went_over``."""
    closing_quotes = get_opening_and_closing_quotes(
        filter_by_market(history, DEFAULT_TARGET)
    ).selectExpr(*PROP_BOOK_KEYS, "closing.*")
    settled_quotes = _price_and_settle(closing_quotes, logs).filter(
        "projected_mean > 0 AND outcome IN ('over', 'under')"
    )
    return with_sql_columns(
        settled_quotes, forecast=MODEL_FORECAST_SQL, went_over="outcome = 'over'"
    )


def _price_and_settle(quotes: DataFrame, logs: DataFrame) -> DataFrame:
    return settle(
        price_quotes_before_game(materialize(quotes), logs), logs, [DEFAULT_TARGET]
    )


def summarize_returns_by_edge(ledger: DataFrame, max_band: int = 5) -> DataFrame:
    """Aggregate results by side and one-point edge band. Void bets are counted but excluded from averages."""
    banded_bets = with_sql_columns(
        ledger, edge_band=f"floor(round(least(abs(edge_to_line), {max_band}), 9))"
    )
    return banded_bets.groupBy("side", "edge_band").agg(
        *aliased_exprs(
            bets="count(*)",
            wins="count_if(bet_result = 'win')",
            losses="count_if(bet_result = 'loss')",
            pushes="count_if(bet_result = 'push')",
            voids="count_if(bet_result = 'void')",
            profit="sum(profit)",
            roi="avg(profit) FILTER (WHERE bet_result != 'void')",
            mean_ev="avg(ev) FILTER (WHERE bet_result != 'void')",
        )
    )


def compute_daily_bankroll(ledger: DataFrame) -> DataFrame:
    """Compute daily profit, cumulative profit, running peak and drawdown per sportsbook."""
    running_window = "OVER (PARTITION BY sportsbook ORDER BY game_day)"
    daily_totals = ledger.groupBy("sportsbook", "game_day").agg(
        *aliased_exprs(bets="count(*)", profit="sum(profit)")
    )
    running_totals = with_sql_columns(
        daily_totals, running_profit=f"sum(profit) {running_window}"
    )
    peaks = with_sql_columns(
        running_totals, peak=f"greatest(0D, max(running_profit) {running_window})"
    )
    return with_sql_columns(peaks, drawdown="peak - running_profit")


def summarize_line_movement(ledger: DataFrame) -> DataFrame:
    """Summarize how often and how far lines moved in the bets' favour by the close, per sportsbook and side."""
    group_keys = ["sportsbook", "side"]
    directions = {"moved_for": ">", "unmoved": "=", "moved_against": "<"}
    movement_aggs = {
        name: f"sum(if(line_gain {op} 0, count, 0))" for name, op in directions.items()
    }
    summary = describe_counts(
        ledger.groupBy(*group_keys, "line_gain").count(),
        group_keys,
        "line_gain",
        **movement_aggs,
    )
    return summary.selectExpr(
        *group_keys,
        "count AS bets",
        *movement_aggs,
        "mean AS mean_gain",
        "median AS median_gain",
    )


def bootstrap_return_intervals(
    ledger: DataFrame, replicates: int = 1000, confidence: float = 0.95
) -> DataFrame:
    """Compute each sportsbook's mean profit with a bootstrap confidence interval, resampling by game.

    A Poisson bootstrap gives each game a Poisson(1) weight per replicate, so games are weighted within
    their own partitions. Draws are hash-based, which keeps reruns and task retries deterministic.
    Replicate 0 gives every game a weight of 1 and provides the point estimates.
    """
    game_totals = (
        ledger.filter("bet_result != 'void'")
        .groupBy("sportsbook", "game_id")
        .agg(*aliased_exprs(bets="count(*)", profit="sum(profit)"))
    )
    seeded = with_sql_columns(
        repartition_for_compute(game_totals, "game_id"),
        seed="xxhash64(sportsbook, game_id)",
    )
    replicated = with_sql_columns(
        seeded, replicate=f"explode(sequence(0, {replicates}))"
    )
    uniform_draws = with_sql_columns(
        replicated,
        uniform="shiftrightunsigned(xxhash64(seed, replicate), 11) / pow(2, 53)",
    )
    cdf_thresholds = accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
    poisson_weight = " + ".join(
        f"int(uniform >= {sql_double(threshold)})" for threshold in cdf_thresholds
    )
    replicate_totals = (
        with_sql_columns(
            uniform_draws, weight=f"if(replicate = 0, 1, {poisson_weight})"
        )
        .groupBy("sportsbook", "replicate")
        .agg(
            *aliased_exprs(
                bets="sum(weight * bets)",
                games="sum(weight)",
                profit="sum(weight * profit)",
            )
        )
    )
    original_filter = "FILTER (WHERE replicate = 0)"
    resample_filter = "FILTER (WHERE replicate > 0)"
    tail_prob = (1 - confidence) / 2
    return replicate_totals.groupBy("sportsbook").agg(
        *aliased_exprs(
            bets=f"max(bets) {original_filter}",
            games=f"max(games) {original_filter}",
            roi=f"max(try_divide(profit, bets)) {original_filter}",
            roi_low=f"percentile(try_divide(profit, bets), {sql_double(tail_prob)}) {resample_filter}",
            roi_high=f"percentile(try_divide(profit, bets), {sql_double(1 - tail_prob)}) {resample_filter}",
        )
    )


def build_calibration_table(settled_quotes: DataFrame, bins: int = 10) -> DataFrame:
    """Compare the mean forecast with the observed over rate in each forecast bin."""
    binned = with_sql_columns(
        settled_quotes, bin=f"least(floor({bins} * forecast), {bins - 1})"
    )
    return binned.groupBy("bin").agg(
        *aliased_exprs(
            quotes="count(*)",
            mean_forecast="avg(forecast)",
            over_rate="avg(int(went_over))",
        ),
        *aliased_exprs(brier=_brier("forecast")),
    )


def score_forecasts(settled_quotes: DataFrame) -> DataFrame:
    """Compute Brier score and log loss per sportsbook, for the model and the no-vig market price."""
    forecasts = {"model": "forecast", "market": odds.fair_over_probability()}
    clipped = with_sql_columns(
        settled_quotes.filter(TWO_SIDED),
        {
            f"{name}_forecast": f"least(greatest({sql}, 1e-6), 0.999999D)"
            for name, sql in forecasts.items()
        },
    )
    return clipped.groupBy("sportsbook").agg(
        *aliased_exprs(quotes="count(*)"),
        *aliased_exprs(
            {f"{name}_brier": _brier(f"{name}_forecast") for name in forecasts}
        ),
        *aliased_exprs(
            {f"{name}_log_loss": _log_loss(f"{name}_forecast") for name in forecasts}
        ),
    )


def score_blended_forecasts(
    settled_quotes: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Fit a blend of the model and market forecasts per sportsbook, and score it on the holdout period.

    ``model_weight`` minimises the Brier score before ``holdout_start`` and is clipped to [0, 1]; scores cover that
    date onward. The score is quadratic in the weight, so a single aggregation handles both fitting and evaluation.
    """
    error_terms = with_sql_columns(
        with_sql_columns(
            settled_quotes.filter(TWO_SIDED),
            market_forecast=odds.fair_over_probability(),
        ),
        disagreement="forecast - market_forecast",
        surprise="int(went_over) - market_forecast",
    )
    train_filter, test_filter = (
        f"FILTER (WHERE game_day {op} DATE '{holdout_start}')" for op in ("<", ">=")
    )
    optimal_weight = f"try_divide(sum(disagreement * surprise) {train_filter}, sum(disagreement * disagreement) {train_filter})"
    moments = error_terms.groupBy("sportsbook").agg(
        *aliased_exprs(
            train_quotes=f"count(*) {train_filter}",
            test_quotes=f"count(*) {test_filter}",
            model_weight=f"least(greatest(coalesce({optimal_weight}, 0), 0), 1)",
            surprises=f"avg(surprise * surprise) {test_filter}",
            products=f"avg(surprise * disagreement) {test_filter}",
            disagreements=f"avg(disagreement * disagreement) {test_filter}",
        )
    )
    weights = {"market_brier": "0", "model_brier": "1", "blend_brier": "model_weight"}
    scores = {
        name: f"surprises + {w} * ({w} * disagreements - 2 * products)"
        for name, w in weights.items()
    }
    return with_sql_columns(moments, scores).drop(
        "surprises", "products", "disagreements"
    )


def _brier(forecast: str) -> str:
    return f"avg(pow({forecast} - int(went_over), 2))"


def _log_loss(forecast: str) -> str:
    return f"avg(-ln(if(went_over, {forecast}, 1 - {forecast})))"

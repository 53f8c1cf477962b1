"""Projection and pricing jobs that extend the baseline per-player shrinkage model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.config import DEFAULT_TARGET
from hoopline.models.adjustments import (
    estimate_pooled_dispersion,
    project_against_opponents,
    project_per_minute,
    with_dispersed_probabilities,
)
from hoopline.models.boosted import build_training_rows
from hoopline.models.prior_strength import fit_prior_strength
from hoopline.models.ratings import rate_players_and_opponents
from hoopline.models.regression import COUNT_MODEL_INPUTS, fit_count_model
from hoopline.models.shrinkage import ShrinkageFamily, ShrinkageModel
from hoopline.operators.careers import get_game_order_columns, number_games
from hoopline.operators.pricing import (
    build_probability_ladder,
    with_expected_values,
    with_fair_line,
)
from hoopline.operators.quotes import (
    FINITE_LINE,
    PRICE_COLUMNS,
    deduplicate_quotes,
    filter_by_market,
    validate_market_quotes,
)
from hoopline.operators.skew import repartition_for_compute, join_lookup
from hoopline.sources.filesystem import replacing
from hoopline.sources.tables import read_table, create_small_dataframe
from hoopline.sources.workspace import cached, resolve_output_dir, stage


def threshold_probabilities(
    spark: SparkSession, data_dir: str, highest: int = 40
) -> DataFrame:
    """Return each player's points CDF at thresholds from -1 to ``highest``, for pricing alternate lines."""
    projections = repartition_for_compute(
        ShrinkageModel.fit(read_table(spark, data_dir, "game_logs")).projections,
        "player_id",
    )
    return build_probability_ladder(projections, -1, highest).select(
        "player_id", "threshold", "projected_mean", "prob_at_most"
    )


def fair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's fair points line and no-vig odds for each player."""
    return with_fair_line(
        ShrinkageModel.fit(read_table(spark, data_dir, "game_logs")).projections
    )


def posterior_predictive_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price points quotes with the posterior predictive distribution, which is wider for players with few games."""
    quotes = filter_by_market(
        read_table(spark, data_dir, "prop_board"), DEFAULT_TARGET
    ).filter(FINITE_LINE)
    model = ShrinkageModel.fit(read_table(spark, data_dir, "game_logs"))
    return model.price_with_uncertainty(deduplicate_quotes(quotes, "player_id", "line"))


def overdispersed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price points quotes using the pooled dispersion estimated from the game logs.

    Points are scored in twos and threes, so they are overdispersed and Poisson prices are overconfident.
    """
    logs = read_table(spark, data_dir, "game_logs")
    board = validate_market_quotes(
        read_table(spark, data_dir, "prop_board"), DEFAULT_TARGET
    )
    projected = ShrinkageModel.fit(logs).project(
        deduplicate_quotes(board, "player_id", *PRICE_COLUMNS)
    )
    dispersion = estimate_pooled_dispersion(logs)
    quotes = projected.withColumn("dispersion", F.lit(dispersion))
    return with_expected_values(with_dispersed_probabilities(quotes, dispersion))


def league_player_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one shrinkage model per league and return each player's rate, shrunk toward that league's mean."""
    game_leagues = (
        read_table(spark, data_dir, "games")
        .select("game_id", "league")
        .filter("league IS NOT NULL")
    )
    logs = read_table(spark, data_dir, "game_logs")
    logs = logs.select(
        "game_id", "player_id", *get_game_order_columns(logs), DEFAULT_TARGET
    )
    # Stage the result so that skew detection does not recompute the join.
    logs = stage(join_lookup(logs, game_leagues, ["game_id"], "inner").drop("game_id"))
    models = ShrinkageFamily.fit(
        number_games(logs, [DEFAULT_TARGET], within=["league"]),
        ["league"],
        DEFAULT_TARGET,
    )
    return models.rates().select(
        "league", "player_id", "games", "league_mean", "poisson_mean"
    )


def per_minute_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project next-game points as a shrunk per-minute rate times average minutes over the last five games."""
    return project_per_minute(read_table(spark, data_dir, "game_logs"))


def opponent_adjusted_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each points quote's projection by the upcoming opponent's defensive factor."""
    quotes = filter_by_market(read_table(spark, data_dir, "prop_board"), DEFAULT_TARGET)
    logs = read_table(spark, data_dir, "game_logs")
    return project_against_opponents(
        deduplicate_quotes(quotes, "player_id", "opponent"), logs
    )


def player_opponent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit player scoring factors and opponent defensive factors."""
    return rate_players_and_opponents(read_table(spark, data_dir, "game_logs"))


def fit_shrinkage_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stat's prior strength, in shrinkage games, from the game logs."""
    return fit_prior_strength(read_table(spark, data_dir, "game_logs"))


def poisson_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a Poisson regression of points on form, save it for ``PipelineModel.load``, and return its coefficients.

    If there are fewer rows than terms, or no row has positive points, fitting is skipped and the coefficients are null.
    """
    terms = ["intercept", *COUNT_MODEL_INPUTS]
    games = build_training_rows(read_table(spark, data_dir, "game_logs")).filter(
        f"{DEFAULT_TARGET} >= 0"
    )
    coefficients = [None] * len(terms)
    with cached(games.select(DEFAULT_TARGET, *COUNT_MODEL_INPUTS)) as training_rows:
        row_count, max_target = training_rows.selectExpr(
            "count(*)", f"max({DEFAULT_TARGET})"
        ).first()
        if row_count >= len(terms) and max_target > 0:
            model = fit_count_model(training_rows, DEFAULT_TARGET)
            with replacing(
                spark, resolve_output_dir(spark, output_dir, "count-model")
            ) as model_path:
                model.save(model_path)
            coefficients = [
                model.stages[-1].intercept,
                *model.stages[-1].coefficients.toArray().tolist(),
            ]
    coefficient_rows = [
        (term, coefficient, row_count) for term, coefficient in zip(terms, coefficients)
    ]
    return create_small_dataframe(
        spark, coefficient_rows, "term string, coefficient double, train_rows bigint"
    )

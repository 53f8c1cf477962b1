"""Jobs that train, evaluate and explain the boosted-tree model."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hoopline.analysis.evaluation import error_aggregates, split_by_date
from hoopline.config import DEFAULT_TARGET, HOLDOUT_START, ScoringConfig, TreeSettings
from hoopline.functions.columns import with_sql_columns, aliased_exprs, sql_double
from hoopline.models.boosted import (
    BoostedModel,
    TrainingSet,
    stage_with_sampling_key,
    drop_incomplete_rows,
    get_games_with_min_history,
    train_concurrently,
    build_training_rows,
)
from hoopline.models.explain import (
    compute_feature_importances,
    build_node_table,
    with_contributions,
)
from hoopline.models.shrinkage import ShrinkageModel, training_aggregates
from hoopline.operators.form import get_feature_names
from hoopline.operators.pricing import PROJECTION_COLUMNS, with_edge
from hoopline.operators.quotes import (
    BOARD_COLUMNS,
    deduplicate_quotes,
    validate_market_quotes,
)
from hoopline.operators.skew import repartition_for_compute, join_lookup
from hoopline.scorer import PropScorer
from hoopline.sources.filesystem import replacing
from hoopline.sources.tables import read_table, create_small_dataframe, write_table
from hoopline.sources.workspace import materialize, resolve_output_dir

# Disable sampling so that every node count and split gain can be recomputed from the training rows.
AUDITABLE_TREE_SETTINGS = TreeSettings(
    row_sample=1.0, feature_sample=1.0, min_leaf_rows=20, min_gain=0.01, max_bins=64
)

_GAME_KEYS = ("player_id", "games_played_entering", "log_id")
_BASELINE_FEATURE = "points_roll10"
_TRIALS_SCHEMA = """max_depth bigint, trees bigint, train_rows bigint, test_rows bigint, baseline_rmse double,
    rmse double, chosen boolean"""


def score_board_boosted(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings = TreeSettings(),
    features: tuple[str, ...] = ("points_player_avg", "points_roll5", "minutes_roll5"),
) -> DataFrame:
    """Fit a boosted model on ``features`` and score the board's points lines, ignoring odds."""
    config = ScoringConfig(
        model_type="boosted", feature_columns=features, tree_settings=settings
    )
    scorer = PropScorer.fit(read_table(spark, data_dir, "game_logs"), config)
    lines = read_table(spark, data_dir, "prop_board").select("quote_id", *BOARD_COLUMNS)
    return scorer.score(lines).select(*lines.columns, *features, *PROJECTION_COLUMNS)


def fit_boosted_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit a points model on all form features, save it for ``BoostedModel.load``, and return the fitted values."""
    train_df = _materialize_features(
        build_training_rows(read_table(spark, data_dir, "game_logs")), settings
    )
    model = BoostedModel.train(_build_training_set(train_df), settings)
    model.save(resolve_output_dir(spark, output_dir, "boosted-model"))
    return model.project(train_df, "fitted_mean").select(
        *_GAME_KEYS, DEFAULT_TARGET, "fitted_mean"
    )


def export_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = AUDITABLE_TREE_SETTINGS,
) -> DataFrame:
    """Fit a points model on all form features and export its tree nodes for auditing or external scoring.

    Writes the returned table to ``nodes``, and the features, training row count and tree settings to ``settings``.
    """
    train_df = build_training_rows(read_table(spark, data_dir, "game_logs"))
    model = BoostedModel.fit(train_df, ScoringConfig(tree_settings=settings))
    metadata = {
        "features": model.features,
        "train_rows": model.train_rows,
        **asdict(settings),
    }
    metadata_rows = [(name, json.dumps(value)) for name, value in metadata.items()]
    output_path = resolve_output_dir(spark, output_dir, "boosted-trees")
    with replacing(spark, output_path) as staging_dir:
        write_table(build_node_table(spark, model), f"{staging_dir}/nodes")
        write_table(
            create_small_dataframe(
                spark, metadata_rows, "setting string, value string"
            ),
            f"{staging_dir}/settings",
        )
    return spark.read.parquet(f"{output_path}/nodes")


def boosted_feature_importance(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Rank the form features by their share of the total split gain (reduction in squared error)."""
    rows = build_training_rows(read_table(spark, data_dir, "game_logs"))
    model = BoostedModel.fit(rows, ScoringConfig(tree_settings=settings))
    ranked = sorted(
        compute_feature_importances(spark, model).items(),
        key=lambda entry: (-entry[1], entry[0]),
    )
    rows = [
        (feature, model.train_rows, importance, rank)
        for rank, (feature, importance) in enumerate(ranked, start=1)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "feature string, train_rows bigint, importance double, place bigint",
    )


def explain_boosted_projections(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return feature contributions, one row per points quote and feature, with the largest effect at ``place`` 1.

    ``base_value`` plus a quote's contributions (Shapley values) is the model's prediction, which equals
    ``projected_mean`` unless it is negative. A null ``feature_value`` is passed to the model as 0. Contributions
    are computed once per player, regardless of the number of quotes.
    """
    config = ScoringConfig(model_type="boosted", tree_settings=settings)
    board = validate_market_quotes(
        read_table(spark, data_dir, "prop_board"), config.scored_market
    )
    scorer = PropScorer.fit(read_table(spark, data_dir, "game_logs"), config)
    player_features = join_lookup(
        board.select("player_id").distinct(), scorer.next_game_features, ["player_id"]
    )
    explanations = with_contributions(
        scorer.model.project(repartition_for_compute(player_features, "player_id")),
        scorer.model,
    )
    quotes = join_lookup(
        deduplicate_quotes(board, "player_id", "line"),
        explanations.select(
            "player_id", "projected_mean", "base_value", "contributions"
        ),
        ["player_id"],
        match_nulls=True,
    )
    return with_edge(quotes).selectExpr(
        "* EXCEPT (base_value, contributions)", "base_value", "inline(contributions)"
    )


def boosted_walk_forward(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Project each season after the first with a model trained only on earlier seasons."""
    games = build_training_rows(read_table(spark, data_dir, "game_logs")).filter(
        "game_date IS NOT NULL"
    )
    features_df = with_sql_columns(
        _materialize_features(games, settings), season="bigint(year(game_date))"
    )
    seasons = sorted(
        row.season for row in features_df.select("season").distinct().collect()
    )[1:]
    models = train_concurrently(
        [
            (_build_training_set(features_df.filter(f"season < {season}")), settings)
            for season in seasons
        ]
    )
    projections = [
        with_sql_columns(
            model.project(features_df.filter(f"season = {season}")),
            train_rows=f"{model.train_rows}L",
        )
        for season, model in zip(seasons, models)
    ]
    empty_df = with_sql_columns(
        features_df.filter("false"), projected_mean="0D", train_rows="0L"
    )
    return reduce(DataFrame.unionByName, projections, empty_df).select(
        *_GAME_KEYS,
        "season",
        "train_rows",
        DEFAULT_TARGET,
        _BASELINE_FEATURE,
        "projected_mean",
    )


def boosted_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = (2, 3, 5),
    sizes: Sequence[int] = (100, 300),
    holdout_start: date = HOLDOUT_START,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Grid-search the depth and number of trees on a holdout season; ties go to the smaller model.

    Only the largest ensemble of each depth is trained; smaller ones are obtained by truncating it.
    Saves the best model to ``model`` and the returned table, which flags it as ``chosen``, to ``trials``.
    """
    features_df = _materialize_features(
        build_training_rows(read_table(spark, data_dir, "game_logs")), settings
    )
    train_df, holdout_df = split_by_date(features_df, holdout_start)
    training_set = _build_training_set(train_df)
    test_count = holdout_df.count()
    if not (training_set.size and test_count):
        return create_small_dataframe(spark, [], _TRIALS_SCHEMA)

    full_models = train_concurrently(
        [
            (training_set, replace(settings, trees=max(sizes), max_depth=depth))
            for depth in sorted(depths)
        ]
    )
    models = [
        model.first_trees(num_trees)
        for num_trees in sorted(sizes)
        for model in full_models
    ]
    forecast_cols = [f"forecast{index}" for index in range(len(models))]
    for model, forecast_col in zip(models, forecast_cols):
        holdout_df = model.project(holdout_df, forecast_col)
    baseline_rmse, *model_rmses = holdout_df.selectExpr(
        *(
            error_aggregates(forecast_col, DEFAULT_TARGET)["rmse"]
            for forecast_col in [_BASELINE_FEATURE, *forecast_cols]
        )
    ).first()

    best_index = model_rmses.index(min(model_rmses))
    trials = [
        (
            model.settings.max_depth,
            model.settings.trees,
            training_set.size,
            test_count,
            baseline_rmse,
            rmse,
            index == best_index,
        )
        for index, (model, rmse) in enumerate(zip(models, model_rmses))
    ]
    output_path = resolve_output_dir(spark, output_dir, "boosted-tuning")
    models[best_index].save(f"{output_path}/model")
    return write_table(
        create_small_dataframe(spark, trials, _TRIALS_SCHEMA),
        f"{output_path}/trials",
        replace=True,
    )


def compare_model_backends(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings = TreeSettings(),
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Compare holdout errors of the league mean, shrinkage model and boosted model for model selection."""
    games = _materialize_features(
        get_games_with_min_history(read_table(spark, data_dir, "game_logs")), settings
    )
    train_df, holdout_df = split_by_date(games, holdout_start)
    training_set = _build_training_set(drop_incomplete_rows(train_df))
    test_df = holdout_df.dropna(subset=["player_id", DEFAULT_TARGET])
    error_exprs = {}
    for forecast_col in ("league", "poisson", "boosted"):
        error_exprs |= error_aggregates(
            forecast_col, DEFAULT_TARGET, prefix=f"{forecast_col}_"
        )
    if not training_set.size or test_df.isEmpty():
        return create_small_dataframe(
            spark,
            [],
            ", ".join(
                ["test_games bigint", *(f"{name} double" for name in error_exprs)]
            ),
        )

    totals = train_df.groupBy("player_id").agg(
        *aliased_exprs(training_aggregates(DEFAULT_TARGET))
    )
    baseline = ShrinkageModel.from_totals(materialize(totals))
    # Apply the boosted model first to avoid shuffling the feature columns in the join with player rates.
    forecasts = baseline.project(
        BoostedModel.train(training_set, settings).project(test_df, "boosted")
    )
    comparison_df = with_sql_columns(
        forecasts, poisson="projected_mean", league=sql_double(baseline.league_mean)
    )
    return comparison_df.agg(*aliased_exprs(test_games="count(*)", **error_exprs))


def _materialize_features(games: DataFrame, settings: TreeSettings) -> DataFrame:
    """Materialize the columns that these jobs reuse, to avoid recomputing them."""
    return stage_with_sampling_key(
        games,
        ["player_id", "log_id", "game_date", DEFAULT_TARGET, *get_feature_names()],
        settings,
    )


def _build_training_set(df: DataFrame) -> TrainingSet:
    return TrainingSet.of(df, get_feature_names(), DEFAULT_TARGET)

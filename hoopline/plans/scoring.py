"""Jobs that fit models on the game logs and score the current board."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hoopline.config import COUNT_STATS, ScoringConfig
from hoopline.functions.columns import aliased_exprs
from hoopline.models.run_settings import fit_per_stat, project_runs, validate_runs
from hoopline.operators.careers import with_pra
from hoopline.operators.pricing import PROJECTION_COLUMNS, VALUE_COLUMNS, price_quotes
from hoopline.operators.quotes import (
    BOARD_COLUMNS,
    PRICE_COLUMNS,
    deduplicate_quotes,
    filter_priceable,
    validate_quotes,
    with_rejection_reason,
)
from hoopline.operators.skew import join_lookup
from hoopline.scorer import PropScorer
from hoopline.sources.tables import (
    read_table,
    repartition_small_input,
    write_report,
    write_table,
)
from hoopline.sources.workspace import materialize, resolve_output_dir


def score_board(
    spark: SparkSession, data_dir: str, config: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Run the main job: add form, projection, probabilities and EV to each points quote, largest edge first."""
    scorer = PropScorer.fit(read_table(spark, data_dir, "game_logs"), config)
    return scorer.score(read_table(spark, data_dir, "prop_board"))


def score_labelled_market(
    spark: SparkSession, data_dir: str, market: str = "player_points"
) -> DataFrame:
    """Score lines without odds from a feed that uses a custom label for the points market."""
    scorer = PropScorer.fit(
        read_table(spark, data_dir, "game_logs"), ScoringConfig(market=market)
    )
    lines = read_table(spark, data_dir, "prop_board").select("quote_id", *BOARD_COLUMNS)
    return scorer.score(lines).select(
        *lines.columns, "player_name", "team", *PROJECTION_COLUMNS
    )


def score_derived_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the points + rebounds + assists market, using a derived ``pra`` column as the target."""
    scorer = PropScorer.fit(
        with_pra(read_table(spark, data_dir, "game_logs")), ScoringConfig(target="pra")
    )
    return scorer.score(read_table(spark, data_dir, "prop_board"))


def fit_shrinkage_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """Fit the baseline model and return each player's totals and rate.

    The scorer is saved for ``PropScorer.load``, so that later boards can be scored without the logs.
    """
    scorer = PropScorer.fit(
        read_table(spark, data_dir, "game_logs"), replace(config, model_type="poisson")
    )
    scorer.save(resolve_output_dir(spark, output_dir, "scorer"))
    return scorer.model.rates


def score_all_markets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the whole board in one run, mapping each market label to the model for its target stat.

    Writes ``scored``, partitioned by stat, plus counts of excluded quotes in ``unscored_markets`` and ``refusals``.
    """
    output_path = resolve_output_dir(spark, output_dir, "all-markets")
    models = fit_per_stat(
        with_pra(read_table(spark, data_dir, "game_logs")), [*COUNT_STATS, "pra"]
    )
    market_labels = read_table(spark, data_dir, "market_labels").join(
        models.league_means, "target_stat", "left_semi"
    )
    board = read_table(spark, data_dir, "prop_board")

    quote_counts = materialize(
        with_rejection_reason(board)
        .groupBy("market", "reason")
        .agg(*aliased_exprs(quotes="count(*)"))
    )
    unscored = (
        quote_counts.join(market_labels, "market", "left_anti")
        .groupBy("market")
        .agg(*aliased_exprs(quotes="sum(quotes)"))
    )
    write_report(unscored, f"{output_path}/unscored_markets", "markets left unscored")
    write_report(
        quote_counts.filter("reason IS NOT NULL"),
        f"{output_path}/refusals",
        "kinds of quote refused",
    )

    quotes = repartition_small_input(
        join_lookup(filter_priceable(board), market_labels, ["market"], "inner")
    )
    scored = price_quotes(models.project(quotes)).select(
        "quote_id",
        "player_id",
        "market",
        "target_stat",
        "line",
        *PROJECTION_COLUMNS,
        *VALUE_COLUMNS,
    )
    return write_table(
        scored, f"{output_path}/scored", partition_by=["target_stat"], replace=True
    )


def score_configured_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the board for every valid configuration in ``run_configs``, using a single pass over the logs.

    Runs that produce no rows are written to ``skipped_runs`` with the reason and do not stop the other runs.
    """
    board = validate_quotes(read_table(spark, data_dir, "prop_board"))
    projected, skipped = project_runs(
        validate_runs(read_table(spark, data_dir, "run_configs")),
        read_table(spark, data_dir, "game_logs"),
        deduplicate_quotes(board, "player_id", "market", *PRICE_COLUMNS),
    )
    write_report(
        skipped,
        f"{resolve_output_dir(spark, output_dir, 'configured-runs')}/skipped_runs",
        "runs skipped",
    )
    return price_quotes(projected).select(
        "config_id", "quote_id", *PROJECTION_COLUMNS, "ev_over", "ev_under"
    )

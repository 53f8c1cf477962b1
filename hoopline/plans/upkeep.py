"""Maintenance jobs that apply corrections and late-arriving logs to stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hoopline.config import DEFAULT_TARGET, ScoringConfig
from hoopline.functions.columns import with_sql_columns
from hoopline.models.shrinkage import ShrinkageModel
from hoopline.operators.careers import get_latest_box_scores
from hoopline.operators.form import get_feature_names
from hoopline.operators.markets import get_active_quotes
from hoopline.operators.pricing import (
    price_quotes,
    rank_by_edge,
    with_outcome_probabilities,
)
from hoopline.operators.quality import match_players_by_name
from hoopline.operators.quotes import (
    REQUIRED_KEY_RULES,
    deduplicate_quotes,
    filter_by_market,
    filter_priceable,
    quarantine_invalid_quotes,
)
from hoopline.operators.skew import join_lookup
from hoopline.sources.tables import read_table
from hoopline.sources.workspace import materialize, resolve_output_dir
from hoopline.stores.feature_store import FeatureStore
from hoopline.stores.log_store import BOX_SCORE_COLUMNS, IS_CHANGE, LogStore


def merge_stat_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the official corrections into the stored logs and return the full table.

    Reruns on the same output directory are incremental: only new log records and corrections are written.
    """
    store = LogStore(spark, resolve_output_dir(spark, output_dir, "corrected-logs"))
    store.take_in(read_table(spark, data_dir, "game_logs"))
    store.merge(read_table(spark, data_dir, "stat_corrections"))
    return store.read()


def rescore_after_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each points quote's projection and over probability before and after the official corrections.

    Corrections change the league mean, so projections shift slightly even where ``corrected`` is false.
    """
    corrected_logs = merge_stat_corrections(spark, data_dir, output_dir)
    models = {
        "before": ShrinkageModel.fit(read_table(spark, data_dir, "game_logs")),
        "after": ShrinkageModel.fit(
            corrected_logs, ScoringConfig(tie_breakers=("log_id", "game_id"))
        ),
    }
    board = filter_priceable(
        filter_by_market(read_table(spark, data_dir, "prop_board"), DEFAULT_TARGET)
    )
    quotes = deduplicate_quotes(board, "player_id", "line")
    for suffix, model in models.items():
        quotes = with_outcome_probabilities(model.project(quotes)).selectExpr(
            *quotes.columns,
            f"projected_mean AS mean_{suffix}",
            f"prob_over AS prob_over_{suffix}",
        )
    correction_counts = (
        read_table(spark, data_dir, "stat_corrections")
        .filter(IS_CHANGE)
        .groupBy("player_id")
        .count()
    )
    return join_lookup(quotes, correction_counts, ["player_id"]).selectExpr(
        "quote_id",
        "player_id",
        "line",
        "count IS NOT NULL AS corrected",
        *(
            f"{metric}_{suffix}"
            for metric in ("mean", "prob_over")
            for suffix in models
        ),
    )


def score_repaired_board(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all supported data repairs and score the points board, largest edge first.

    Logs are corrected and deduplicated by player and game. Missing player IDs are resolved by unambiguous name
    match and flagged ``id_recovered``. Only each sportsbook's active quotes are priced. Quotes that cannot be
    priced, or still lack a player, game or sportsbook, are quarantined in ``left_out`` with the rejection reason.
    """
    output_path = resolve_output_dir(spark, output_dir, "repaired-board")
    corrected_logs = merge_stat_corrections(spark, data_dir, output_path)
    # Rows inserted by a correction have no log_id; filling with -1 sorts them first within their game date.
    logs = materialize(
        get_latest_box_scores(corrected_logs.fillna(-1, ["log_id"]), BOX_SCORE_COLUMNS)
    )

    board = filter_by_market(read_table(spark, data_dir, "prop_board"), DEFAULT_TARGET)
    name_matches = match_players_by_name(board.filter("player_id IS NULL"), logs)
    recovered = with_sql_columns(
        name_matches,
        player_id="resolved_player_id",
        id_recovered="resolved_player_id IS NOT NULL",
    )
    identified = with_sql_columns(
        board.filter("player_id IS NOT NULL"), id_recovered="false"
    )
    valid_quotes = quarantine_invalid_quotes(
        identified.union(materialize(recovered.select(identified.columns))),
        f"{output_path}/left_out",
        **REQUIRED_KEY_RULES,
    )
    return price_quotes(
        rank_by_edge(
            ShrinkageModel.fit(logs).project(
                get_active_quotes(valid_quotes, "id_recovered")
            )
        )
    )


def refresh_training_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backfill_until: datetime = datetime(2025, 8, 1),
) -> DataFrame:
    """Refresh the stored feature table and return the inserted and updated rows.

    A new table is first backfilled from the logs loaded before ``backfill_until``.
    """
    logs = read_table(spark, data_dir, "game_logs")
    store = FeatureStore(
        spark, resolve_output_dir(spark, output_dir, "training-features")
    )
    if store.loaded_until() is None:
        store.refresh(logs, backfill_until)
    return store.refresh(logs).select(
        "player_id", "change_kind", "log_id", "game_date", *get_feature_names()
    )

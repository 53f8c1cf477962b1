"""Maps each job that can be expressed in SQL to its reference query."""

from hoopline.plans import (
    backtest,
    backtest_sql,
    betting,
    betting_sql,
    features,
    features_sql,
    live,
    live_sql,
    markets,
    markets_sql,
    projections,
    projections_sql,
    quality,
    quality_sql,
    research,
    research_sql,
    scoring,
    scoring_sql,
    upkeep,
    upkeep_sql,
)

SQL_BY_JOB = {
    scoring.score_board: scoring_sql.SCORED_BOARD,
    scoring.score_labelled_market: scoring_sql.SCORED_LABELLED_MARKET,
    scoring.score_derived_stat: scoring_sql.SCORED_PRA_BOARD,
    scoring.fit_shrinkage_model: scoring_sql.SHRUNK_RATES,
    scoring.score_all_markets: scoring_sql.SCORED_MARKETS,
    scoring.score_configured_runs: scoring_sql.SCORED_RUNS,
    features.training_features: features_sql.TRAINING_FEATURES,
    features.next_game_features: features_sql.NEXT_GAME_FEATURES,
    features.attach_board_features: features_sql.BOARD_WITH_FEATURES,
    features.training_matrix: features_sql.TRAINING_MATRIX,
    features.scoring_matrix: features_sql.SCORING_MATRIX,
    features.multi_stat_features: features_sql.FEATURES_BY_STAT,
    features.recency_weighted_form: features_sql.WEIGHTED_FORM,
    features.point_in_time_features: features_sql.FORM_WHEN_QUOTED,
    projections.threshold_probabilities: projections_sql.PROBABILITY_LADDER,
    projections.fair_lines: projections_sql.FAIR_LINES,
    projections.posterior_predictive_prices: projections_sql.PREDICTIVE_PRICES,
    projections.overdispersed_prices: projections_sql.OVERDISPERSED_PRICES,
    projections.league_player_rates: projections_sql.RATES_BY_LEAGUE,
    projections.per_minute_projections: projections_sql.PER_MINUTE_PROJECTIONS,
    projections.opponent_adjusted_projections: projections_sql.OPPONENT_ADJUSTED_PROJECTIONS,
    betting.top_value_bets: betting_sql.TOP_VALUE_BETS,
    betting.kelly_stakes: betting_sql.KELLY_STAKES,
    betting.recent_hit_rates: betting_sql.HIT_COUNTS,
    markets.quote_payouts: markets_sql.QUOTE_PAYOUTS,
    markets.best_prices: markets_sql.BEST_PRICES,
    markets.consensus_lines: markets_sql.CONSENSUS_LINES,
    markets.arbitrage_pairs: markets_sql.ARBITRAGE_PAIRS,
    markets.closing_lines: markets_sql.CLOSING_LINES,
    markets.line_move_leaders: markets_sql.MOVE_LEADERS,
    markets.sportsbook_margins: markets_sql.SPORTSBOOK_MARGINS,
    backtest.walk_forward_scores: backtest_sql.WALK_FORWARD_SCORES,
    backtest.settle_quotes: backtest_sql.SETTLED_QUOTES,
    backtest.backtest_bets: backtest_sql.BET_LEDGER,
    backtest.backtest_returns_by_edge: backtest_sql.RETURNS_BY_EDGE,
    backtest.bankroll_curve: backtest_sql.BANKROLL_CURVE,
    backtest.closing_line_value: backtest_sql.CLOSING_LINE_VALUE,
    backtest.probability_calibration: backtest_sql.CALIBRATION_TABLE,
    backtest.model_versus_market: backtest_sql.FORECAST_SCORES,
    backtest.model_market_blend: backtest_sql.BLEND_SCORES,
    research.walk_forward_errors: research_sql.MONTHLY_ERRORS,
    research.window_length_sweep: research_sql.WINDOW_ERRORS,
    research.shrinkage_grid_search: research_sql.SHRINKAGE_ERRORS,
    research.player_dispersion: research_sql.PLAYER_DISPERSION,
    research.poisson_fit_table: research_sql.POISSON_FIT,
    research.feature_correlations: research_sql.FEATURE_CORRELATIONS,
    research.feature_drift: research_sql.FEATURE_DRIFT,
    research.rest_and_venue_splits: research_sql.REST_AND_VENUE_SPLITS,
    research.teammate_correlations: research_sql.TEAMMATE_CORRELATIONS,
    research.teammate_absence_splits: research_sql.ABSENCE_SPLITS,
    quality.conform_game_logs: quality_sql.CONFORMED_LOGS,
    quality.recover_game_dates: quality_sql.RECOVERED_DATES,
    quality.audit_game_logs: quality_sql.LOG_PROBLEMS,
    quality.missing_box_scores: quality_sql.INCOMPLETE_SIDES,
    quality.board_coverage: quality_sql.BOARD_COVERAGE,
    quality.resolve_player_names: quality_sql.RESOLVED_NAMES,
    quality.quarantine_bad_quotes: quality_sql.QUARANTINED_QUOTES,
    upkeep.merge_stat_corrections: upkeep_sql.CORRECTED_LOGS,
    upkeep.rescore_after_corrections: upkeep_sql.RESCORED_QUOTES,
    upkeep.score_repaired_board: upkeep_sql.SCORED_REPAIRED_BOARD,
    upkeep.refresh_training_features: upkeep_sql.FEATURE_CHANGES,
    live.stream_score_quotes: live_sql.LIVE_PRICES,
    live.stream_current_board: live_sql.CURRENT_BOARD,
    live.stream_quote_activity: live_sql.FEED_ACTIVITY,
    live.stream_line_moves: live_sql.LINE_MOVES,
    live.stream_player_form: live_sql.LIVE_FORM,
    live.stream_player_rates: live_sql.LIVE_RATES,
    live.stream_settlement: live_sql.LIVE_OUTCOMES,
}

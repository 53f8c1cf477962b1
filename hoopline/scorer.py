"""Fit a model once on game logs, then score any number of prop boards."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hoopline.config import ScoringConfig
from hoopline.functions.columns import with_sql_columns, aliased_exprs
from hoopline.models.boosted import (
    BoostedModel,
    TrainingSet,
    stage_with_sampling_key,
    drop_incomplete_rows,
    get_model_features,
)
from hoopline.models.shrinkage import ShrinkageModel, training_aggregates
from hoopline.operators.careers import (
    LOG_COLUMNS,
    validate_logs,
    number_games_from_latest,
    parse_game_dates,
)
from hoopline.operators.form import (
    join_player_form,
    entering_form,
    pregame_form_with_games_ago,
    next_game_aggregates,
)
from hoopline.operators.pricing import price_quotes, rank_by_edge
from hoopline.operators.quotes import filter_by_market, refused, validate_market_quotes
from hoopline.sources.filesystem import replacing
from hoopline.sources.tables import create_small_dataframe, write_table
from hoopline.sources.workspace import materialize


@dataclass(frozen=True)
class PropScorer:
    """A fitted model together with every player's current form.

    Instances come from ``fit`` or ``load``, so there is no way to score before fitting::

        scorer = PropScorer.fit(game_logs, ScoringConfig(target="rebounds"))
        scored = scorer.score(prop_board)
    """

    config: ScoringConfig
    model: ShrinkageModel | BoostedModel
    players: DataFrame
    logs: DataFrame | None = None

    @classmethod
    def fit(
        cls, game_logs: DataFrame, config: ScoringConfig = ScoringConfig()
    ) -> PropScorer:
        """Aggregate the game logs by player and fit the configured model.

        Form features and training data are computed in a single pass over the logs. Raises ``ValueError`` if a
        required column is missing or no row is usable for training.
        """
        validate_logs(game_logs, config.target)
        logs = parse_game_dates(game_logs, config.date_format)
        form_aggs = next_game_aggregates(config.target, config.rolling_windows)
        training_aggs = training_aggregates(config.target, config.min_history_games)
        required_columns = [*LOG_COLUMNS, config.target]
        if config.uses_trees:
            games = pregame_form_with_games_ago(
                logs, config.target, config.rolling_windows, config.tie_breakers
            )
            required_columns += [
                "games_played_entering",
                "games_ago",
                *get_model_features(config),
            ]
            games = stage_with_sampling_key(
                games,
                [name for name in games.columns if name in required_columns],
                config.tree_settings,
            )
        else:
            games = number_games_from_latest(
                logs, required_columns, config.tie_breakers
            )
        players = materialize(
            games.groupBy("player_id").agg(*aliased_exprs(form_aggs | training_aggs))
        )
        if config.uses_trees:
            eligible_games = games.filter(
                f"games_played_entering >= {config.min_history_games}"
            )
            training_set = TrainingSet.of(
                drop_incomplete_rows(eligible_games, config),
                get_model_features(config),
                config.target,
            )
            model = BoostedModel.train(training_set, config.tree_settings)
        else:
            model = ShrinkageModel.from_totals(
                players, config.shrinkage_games
            ).checked()
        return cls(config, model, players, logs)

    def save(self, path: str) -> None:
        """Save everything needed for scoring, replacing any scorer at ``path`` only once all writes succeed."""
        spark = self.players.sparkSession
        with replacing(spark, path) as staging_dir:
            write_table(self.players, f"{staging_dir}/players")
            if isinstance(self.model, BoostedModel):
                self.model.save(f"{staging_dir}/trees")
            write_table(
                create_small_dataframe(
                    spark, [(self.config.to_json(),)], "config string"
                ),
                f"{staging_dir}/config",
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PropScorer:
        config = ScoringConfig.from_json(
            spark.read.parquet(f"{path}/config").first().config
        )
        players = spark.read.parquet(f"{path}/players")
        if config.uses_trees:
            return cls(config, BoostedModel.load(spark, f"{path}/trees"), players)
        return cls(
            config, ShrinkageModel.from_totals(players, config.shrinkage_games), players
        )

    @cached_property
    def training_features(self) -> DataFrame:
        """Pregame form features for every game, including games with too little history to train on."""
        if self.logs is None:
            raise ValueError(
                "a loaded scorer has no logs to derive training features from"
            )
        return entering_form(
            self.logs,
            self.config.target,
            self.config.rolling_windows,
            self.config.tie_breakers,
        )

    @property
    def next_game_features(self) -> DataFrame:
        """One row per player, with form features up to and including the latest game."""
        return self.players.drop("games", "target_sum", "target_count")

    def score(self, board: DataFrame, *, strict: bool = False) -> DataFrame:
        """Price the board's quotes in the configured market, sorted by descending edge.

        Board columns pass through, followed by form, projection, probabilities and, for each side with
        an odds column, break-even probability and expected value. Quotes that cannot be priced are
        counted in the log and returned by ``refused``. With ``strict``, they raise ``ValueError``, as does
        a board without that market.
        """
        quotes = validate_market_quotes(board, self.config.scored_market, strict=strict)
        return price_quotes(rank_by_edge(self.project(quotes)))

    def refused(self, board: DataFrame) -> DataFrame:
        """Return the quotes in the configured market that ``score`` rejects, with a ``reason`` column."""
        return refused(filter_by_market(board, self.config.scored_market))

    def project(self, quotes: DataFrame) -> DataFrame:
        """Add form features and ``projected_mean`` to the quotes with a single join."""
        if isinstance(self.model, BoostedModel):
            return self.model.project(join_player_form(quotes, self.next_game_features))
        players = self.players.withColumnsRenamed(
            {"games": "_games", "target_sum": "_total"}
        ).drop("target_count")
        projected = with_sql_columns(
            join_player_form(quotes, players),
            projected_mean=self.model.rate("_games", "_total"),
        )
        return projected.drop("_games", "_total")

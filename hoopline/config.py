"""Scoring configuration and the defaults shared by all jobs."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date

DEFAULT_TARGET = "points"
ROLLING_WINDOWS = (3, 5, 10)
MIN_HISTORY_GAMES = 3
SHRINKAGE_GAMES = 6.0

# Box-score columns on which sportsbooks offer lines.
COUNT_STATS = ("points", "rebounds", "assists", "threes")

# Evaluation jobs train on games before this date and test on the rest.
HOLDOUT_START = date(2025, 1, 1)

# "xgboost" is an alias for "boosted".
MODEL_TYPES = ("poisson", "boosted", "xgboost")

# Maps XGBoost parameter names to TreeSettings fields.
XGBOOST_PARAM_ALIASES = {
    "n_estimators": "trees",
    "max_depth": "max_depth",
    "learning_rate": "learning_rate",
    "subsample": "row_sample",
    "colsample_bytree": "feature_sample",
    "random_state": "seed",
    "min_child_weight": "min_leaf_rows",
    "gamma": "min_gain",
    "max_bin": "max_bins",
}


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for gradient-boosted trees with squared-error loss.

    Attributes:
        learning_rate: Fraction of the residual corrected by each tree after the first.
        min_leaf_rows: Minimum rows per leaf. Small leaves are not regularized, so without this limit the few longest
            careers in the training data would determine the projection for every player who reaches that length.
        min_gain: Minimum reduction in residual variance required to split a node.
        max_bins: Maximum bins per feature, computed once for all trees. Splits fall on bin boundaries.
        partitions: Minimum number of tasks that read the stored training data. Does not affect the model.
    """

    trees: int = 300
    max_depth: int = 3
    learning_rate: float = 0.03
    row_sample: float = 0.9
    feature_sample: float = 0.9
    seed: int = 7
    min_leaf_rows: int = 20
    min_gain: float = 0.0
    max_bins: int = 32
    partitions: int = 8

    def __post_init__(self) -> None:
        if min(self.trees, self.max_depth, self.partitions) < 1:
            raise ValueError("trees, max_depth and partitions must be at least 1")
        for name in ("learning_rate", "row_sample", "feature_sample"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(f"{name} must be above 0 and at most 1")
        if min(self.min_leaf_rows, self.min_gain) < 0 or self.max_bins < 2:
            raise ValueError(
                "min_leaf_rows and min_gain must not be negative, and max_bins must be at least 2"
            )

    @classmethod
    def from_xgboost(cls, params: Mapping[str, object]) -> TreeSettings:
        """Build settings from XGBoost parameters, rejecting any that Spark's trees do not support."""
        tree_params = {
            name: value for name, value in params.items() if value != "reg:squarederror"
        }
        unsupported = sorted(tree_params.keys() - XGBOOST_PARAM_ALIASES.keys())
        if unsupported:
            raise ValueError(f"unsupported tree parameters: {', '.join(unsupported)}")
        return cls(
            **{
                XGBOOST_PARAM_ALIASES[name]: value
                for name, value in tree_params.items()
            }
        )


@dataclass(frozen=True)
class ScoringConfig:
    """Target, model and market configuration for a scoring run.

    Attributes:
        target: Numeric log column to project.
        market: Board label of the quotes to price. Defaults to the target name.
        model_type: ``poisson`` shrinks player averages toward the league mean; ``boosted`` fits trees on form features.
        rolling_windows: Window sizes, in games, for the rolling averages.
        min_history_games: Minimum prior games a player needs before a game is used for training.
        shrinkage_games: Weight of the league mean in a player's rate, measured in games.
        feature_columns: Input features for the trees. Defaults to all form features.
        tree_settings: Hyperparameters for the boosted ensemble.
        tie_breakers: Log columns that order a player's games on the same date. Defaults to ``log_id``.
        date_format: Spark pattern for a string ``game_date``. Defaults to strict ``yyyy-MM-dd``. ``detect`` also
            accepts unpadded dates and ``HH:mm:ss`` times without a time zone. ``iso`` accepts any ISO timestamp
            and ignores its time zone.
    """

    target: str = DEFAULT_TARGET
    market: str | None = None
    model_type: str = "poisson"
    rolling_windows: tuple[int, ...] = ROLLING_WINDOWS
    min_history_games: int = MIN_HISTORY_GAMES
    shrinkage_games: float = SHRINKAGE_GAMES
    feature_columns: tuple[str, ...] | None = None
    tree_settings: TreeSettings = TreeSettings()
    tie_breakers: tuple[str, ...] | None = None
    date_format: str | None = None

    def __post_init__(self) -> None:
        rules = {
            f"model_type must be one of {', '.join(MODEL_TYPES)}": self.model_type
            in MODEL_TYPES,
            "market must not be empty": self.market != "",
            "rolling_windows must each be at least 1": min(
                self.rolling_windows, default=1
            )
            >= 1,
            "min_history_games must be at least 1": self.min_history_games >= 1,
            "shrinkage_games must be finite and not negative": 0
            <= self.shrinkage_games
            < math.inf,
        }
        errors = [message for message, is_valid in rules.items() if not is_valid]
        if errors:
            raise ValueError("; ".join(errors))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> ScoringConfig:
        """Parse a config from a JSON object, using defaults for missing fields."""
        kwargs = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in json.loads(text).items()
        }
        return cls(
            **kwargs
            | {"tree_settings": TreeSettings(**kwargs.get("tree_settings", {}))}
        )

    @property
    def scored_market(self) -> str:
        return self.target if self.market is None else self.market

    @property
    def uses_trees(self) -> bool:
        return self.model_type != "poisson"

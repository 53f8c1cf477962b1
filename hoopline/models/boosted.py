"""Histogram-based gradient-boosted regression trees, trained on form features and saved as Spark MLlib models."""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.config import ScoringConfig, TreeSettings
from hoopline.functions.columns import (
    with_sql_columns,
    aliased_exprs,
    select_columns,
    quoted,
    require_columns,
)
from hoopline.models.binned_rows import compute_bin_edges, build_binned_blocks, to_bins
from hoopline.models.ensembles import to_gbt_model, load_trees
from hoopline.models.tree_growth import Tree, boost, predict
from hoopline.operators.careers import parse_game_dates
from hoopline.operators.form import entering_form, get_feature_names
from hoopline.sources.filesystem import replacing
from hoopline.sources.tables import create_small_dataframe, write_table
from hoopline.sources.workspace import stage

NO_TRAINING_ROWS_MESSAGE = (
    "there are no usable training rows: none has the target and every feature"
)

_CONCURRENT_FITS = 6


def get_model_features(config: ScoringConfig) -> list[str]:
    """Return the configured features, defaulting to the form features. Same-game stats are never added implicitly."""
    return list(
        config.feature_columns
        or get_feature_names(config.target, config.rolling_windows)
    )


def get_games_with_min_history(
    logs: DataFrame, config: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Add pregame form features and keep games where the player has at least ``min_history_games`` prior games."""
    parsed_logs = parse_game_dates(logs, config.date_format)
    games = entering_form(
        parsed_logs, config.target, config.rolling_windows, config.tie_breakers
    )
    return games.filter(f"games_played_entering >= {config.min_history_games}")


def drop_incomplete_rows(
    games: DataFrame, config: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Drop games where the target or any feature is null or NaN."""
    columns = [*get_model_features(config), config.target]
    require_columns(games, columns, "the feature table")
    return games.filter(
        " AND ".join(
            f"nanvl(double({quoted(name)}), NULL) IS NOT NULL" for name in columns
        )
    )


def build_training_rows(
    logs: DataFrame, config: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Build the training rows for form-based models from game logs."""
    return drop_incomplete_rows(get_games_with_min_history(logs, config), config)


def zero_fill_exprs(features: Sequence[str]) -> dict[str, str]:
    """Return SQL expressions that cast each feature to double and replace null or NaN with 0."""
    return {
        name: f"coalesce(nanvl(double({quoted(name)}), 0D), 0D)" for name in features
    }


def feature_array(features: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(zero_fill_exprs(features).values())})")


def stage_with_sampling_key(
    df: DataFrame, columns: Sequence[str], settings: TreeSettings
) -> DataFrame:
    """Stage ``columns`` once, with a ``_key`` that makes seeded sampling reproducible regardless of partitioning."""
    keyed_df = with_sql_columns(
        df, _key="xxhash64(string(player_id), games_played_entering)"
    )
    staged_df = stage(select_columns(keyed_df, [*columns, "_key"]))
    return (
        staged_df
        if staged_df.rdd.getNumPartitions() >= settings.partitions
        else staged_df.repartition(settings.partitions)
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training rows (sampling key, label and features), along with the feature names and row count."""

    rows: DataFrame
    features: Sequence[str]
    size: int

    @classmethod
    def of(
        cls, staged_df: DataFrame, features: Sequence[str], target: str
    ) -> TrainingSet:
        """Create a training set from the output of ``stage_with_sampling_key`` or a filtered subset of it."""
        if not features:
            raise ValueError("there is no feature to learn from")
        feature_exprs = {
            f"input{index}": expr
            for index, expr in enumerate(zero_fill_exprs(features).values())
        }
        df = staged_df.select(
            *aliased_exprs(
                {"key": "_key", "label": f"double({quoted(target)})", **feature_exprs}
            )
        )
        return cls(df, tuple(features), staged_df.count())


@dataclass(frozen=True)
class BoostedModel:
    """A fitted ensemble with its feature names in training order, training row count and settings.

    ``trees`` holds the same ensemble with splits on the bins defined by ``edges``, and is used for batch scoring.
    """

    ensemble: GBTRegressionModel
    features: Sequence[str]
    train_rows: int
    settings: TreeSettings
    trees: Sequence[Tree] = field(compare=False, repr=False)
    edges: Sequence[np.ndarray] = field(compare=False, repr=False)

    @classmethod
    def fit(
        cls, df: DataFrame, config: ScoringConfig = ScoringConfig()
    ) -> BoostedModel:
        """Fit on rows with no missing values, such as the output of ``build_training_rows``."""
        features = get_model_features(config)
        settings = config.tree_settings
        staged_df = stage_with_sampling_key(df, [*features, config.target], settings)
        return cls.train(TrainingSet.of(staged_df, features, config.target), settings)

    @classmethod
    def train(cls, training_set: TrainingSet, settings: TreeSettings) -> BoostedModel:
        return cls.train_each(training_set, [settings])[0]

    @classmethod
    def train_each(
        cls, training_set: TrainingSet, trials: Sequence[TreeSettings]
    ) -> list[BoostedModel]:
        """Train one model per trial, sharing passes over the data. All ``trials`` must have the same ``max_bins``."""
        if training_set.size == 0:
            raise ValueError(NO_TRAINING_ROWS_MESSAGE)
        (max_bins,) = {settings.max_bins for settings in trials}
        edges = compute_bin_edges(training_set.rows, training_set.size, max_bins)
        blocks = build_binned_blocks(training_set.rows, training_set.size, edges)
        models = []
        for trees, settings in zip(
            boost(blocks, len(edges), max(map(len, edges)) + 1, trials), trials
        ):
            ensemble = to_gbt_model(
                training_set.rows.sparkSession, trees, edges, settings
            )
            ensemble.setFeaturesCol("_inputs").setPredictionCol("_prediction")
            models.append(
                cls(
                    ensemble,
                    training_set.features,
                    training_set.size,
                    settings,
                    trees,
                    edges,
                )
            )
        return models

    def first_trees(self, count: int) -> BoostedModel:
        """Return a copy truncated to the first ``count`` trees, equivalent to stopping training at that point."""
        jvm = SparkSession.active()._jvm
        java_model = self.ensemble._java_obj
        trees = java_model.trees()[:count]
        weights = java_model.treeWeights()[:count]
        truncated = jvm.org.apache.spark.ml.regression.GBTRegressionModel(
            java_model.uid(), trees, weights, len(self.features)
        )
        ensemble = self.ensemble._copyValues(
            GBTRegressionModel(truncated.copy(java_model.extractParamMap()))
        )
        return replace(
            self,
            ensemble=ensemble,
            settings=replace(self.settings, trees=count),
            trees=self.trees[:count],
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        spark = SparkSession.active()
        metadata = [
            (list(self.features), self.train_rows, json.dumps(asdict(self.settings)))
        ]
        schema = "features array<string>, train_rows bigint, settings string"
        with replacing(spark, path) as model_dir:
            self.ensemble.save(f"{model_dir}/ensemble")
            write_table(
                create_small_dataframe(spark, metadata, schema), f"{model_dir}/inputs"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        features, train_rows, settings = spark.read.parquet(f"{path}/inputs").first()
        ensemble = GBTRegressionModel.load(f"{path}/ensemble")
        trees, edges = load_trees(spark, f"{path}/ensemble", ensemble.numFeatures)
        return cls(
            ensemble,
            tuple(features),
            train_rows,
            TreeSettings(**json.loads(settings)),
            trees,
            edges,
        )

    def project(self, df: DataFrame, output_col: str = "projected_mean") -> DataFrame:
        """Add the prediction, clipping negatives to 0. Missing features are treated as 0 for scoring only."""
        require_columns(df, self.features, "the table to score")
        trees, edges = self.trees, self.edges

        @F.arrow_udf("double")
        def project_batch(*inputs: pa.Array) -> pa.Array:
            bins = to_bins([values.to_numpy() for values in inputs], edges)
            return pa.array(np.maximum(predict(trees, bins), 0.0))

        prediction = project_batch(
            *map(F.expr, zero_fill_exprs(self.features).values())
        )
        # Predictions are never null; the coalesce only marks the column as non-nullable in the schema.
        return df.withColumn(output_col, F.coalesce(prediction, F.lit(0.0)))


def train_concurrently(
    runs: Sequence[tuple[TrainingSet, TreeSettings]],
) -> list[BoostedModel]:
    """Train independent ensembles concurrently, since a single run leaves the cluster idle between Spark jobs.

    Runs with the same training set and ``max_bins`` share passes over the data.
    """
    groups: dict[tuple[int, int], list[int]] = {}
    for index, (training_set, settings) in enumerate(runs):
        groups.setdefault((id(training_set), settings.max_bins), []).append(index)

    @inheritable_thread_target(SparkSession.active())
    def train_group(run_indices: Sequence[int]) -> list[BoostedModel]:
        training_sets, trials = zip(*(runs[index] for index in run_indices))
        return BoostedModel.train_each(training_sets[0], trials)

    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        models = dict(
            zip(chain(*groups.values()), chain(*pool.map(train_group, groups.values())))
        )
    return [models[index] for index in range(len(runs))]

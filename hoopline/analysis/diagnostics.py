"""Diagnostics for model assumptions: Poisson dispersion, feature drift, collinearity and schedule effects."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame

from hoopline.config import COUNT_STATS, DEFAULT_TARGET
from hoopline.functions.columns import (
    with_sql_columns,
    aliased_exprs,
    select_columns,
    quoted,
)
from hoopline.functions.distributions import poisson_cdf, poisson_pmf
from hoopline.models.boosted import feature_array
from hoopline.models.shrinkage import ShrinkageModel, training_aggregates
from hoopline.operators.careers import number_games
from hoopline.operators.sequences import (
    HistorySpec,
    previous_value,
    trailing_mean,
    with_history,
)
from hoopline.operators.skew import repartition_for_compute, join_lookup
from hoopline.sources.tables import create_small_dataframe
from hoopline.sources.workspace import cached, materialize


def compute_dispersion_by_player(
    logs: DataFrame, stats: Sequence[str] = COUNT_STATS
) -> DataFrame:
    """Compute the variance-to-mean ratio per player and stat over games played. It is near 1 for Poisson counts."""
    agg_exprs = aliased_exprs(
        games="count(value)",
        stat_mean="avg(value)",
        stat_variance="var_samp(value)",
        dispersion="if(avg(value) > 0, var_samp(value) / avg(value), NULL)",
        zero_share="avg(int(value = 0))",
    )
    unpivoted = logs.filter("player_id IS NOT NULL AND minutes > 0").unpivot(
        "player_id", list(stats), "stat", "value"
    )
    return unpivoted.groupBy("player_id", "stat").agg(*agg_exprs).filter("games >= 2")


def compare_observed_and_expected_totals(
    logs: DataFrame, target: str = DEFAULT_TARGET, max_total: int = 40
) -> DataFrame:
    """Compare each ``total``'s observed training frequency with its expected frequency under the fitted rates.

    The ``max_total`` bucket includes all higher totals, so both columns have the same sum.
    """
    training_aggs = training_aggregates(target)
    target_col = quoted(target)
    games = with_sql_columns(
        number_games(logs, [target]),
        total=f"if({target_col} >= 0, least({target_col}, {max_total}L), NULL)",
    )
    counts = materialize(
        games.groupBy("player_id", "total").agg(*aliased_exprs(training_aggs))
    )
    sum_exprs = aliased_exprs(
        {name: f"sum({name})" for name in training_aggs},
        counted="sum(if(total IS NULL, 0, games))",
    )
    model = ShrinkageModel.from_totals(counts.groupBy("player_id").agg(*sum_exprs))
    rates = with_sql_columns(
        repartition_for_compute(model.totals.filter("counted > 0")), rate=model.rate()
    )
    tail_prob = f"1 - {poisson_cdf('total - 1', 'rate')}"
    bucket_prob = (
        f"if(total < {max_total}, {poisson_pmf('total', 'rate')}, {tail_prob})"
    )
    expected = with_sql_columns(
        rates, total=f"explode(sequence(0L, {max_total}L))"
    ).selectExpr("total", "0L AS observed", f"counted * {bucket_prob} AS expected")
    observed = counts.filter("total IS NOT NULL").selectExpr(
        "total", "games AS observed", "0D AS expected"
    )
    zero_counts = logs.sparkSession.range(0, max_total + 1, 1, 1).selectExpr(
        "id", "0L", "0D"
    )
    combined = expected.union(observed).union(zero_counts)
    return combined.groupBy("total").agg(
        *aliased_exprs(observed="sum(observed)", expected="sum(expected)")
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations of ``columns``; null where either column is constant."""
    names = sorted(columns)
    with cached(select_columns(df, names)) as features:
        variation_checks = [f"min({name}) < max({name})" for name in map(quoted, names)]
        row_count, *has_variation = features.selectExpr(
            "count(*)", *variation_checks
        ).first()
        vectors = features.select(array_to_vector(feature_array(names)).alias("values"))
        matrix = (
            Correlation.corr(vectors, "values").first()[0].toArray().clip(-1, 1)
            if any(has_variation)
            else None
        )
    pairs = [
        (
            names[a],
            names[b],
            row_count,
            float(matrix[a, b]) if has_variation[a] and has_variation[b] else None,
        )
        for a, b in combinations(range(len(names)), 2)
    ]
    return create_small_dataframe(
        df.sparkSession,
        pairs,
        "column_a string, column_b string, games bigint, correlation double",
    )


def measure_distribution_shift(
    df: DataFrame, columns: Sequence[str], is_new: str
) -> DataFrame:
    """Compare old and new rows per column by their means and the exact Kolmogorov-Smirnov distance.

    Rows where the SQL predicate ``is_new`` is null are excluded. The distance is computed from cumulative
    counts of the distinct values, which are rounded to nine decimal places.
    """
    counts = (
        with_sql_columns(df, is_new=is_new)
        .unpivot("is_new", list(columns), "feature", "exact")
        .groupBy("feature", "exact")
        .agg(*aliased_exprs(old="count_if(NOT is_new)", new="count_if(is_new)"))
        .groupBy("feature", *aliased_exprs(value="round(exact, 9)"))
        .agg(
            *aliased_exprs(
                old="sum(old)",
                new="sum(new)",
                old_sum="sum(old * exact)",
                new_sum="sum(new * exact)",
            )
        )
    )
    history_spec = HistorySpec(
        earlier={"old_below": "old", "new_below": "new"},
        overall={"old_all": "old", "new_all": "new"},
    )
    cdf_diff_sql = "abs(try_divide(old_below + old, old_all) - try_divide(new_below + new, new_all))"
    cdf_diffs = with_sql_columns(
        with_history(materialize(counts), ["feature"], ["value"], history_spec),
        gap=cdf_diff_sql,
    )
    zero_count_rows = [(name, 0, 0) for name in columns]
    zero_counts = create_small_dataframe(
        df.sparkSession, zero_count_rows, "feature string, old int, new int"
    )
    return (
        cdf_diffs.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            *aliased_exprs(
                old_rows="sum(old)",
                new_rows="sum(new)",
                old_mean="try_divide(sum(old_sum), sum(old))",
                new_mean="try_divide(sum(new_sum), sum(new))",
                ks_distance="max(gap)",
            )
        )
    )


def summarize_residuals_by_rest_and_venue(
    logs: DataFrame, games: DataFrame, window_games: int = 10, max_rest_days: int = 5
) -> DataFrame:
    """Summarize points residuals against each player's trailing mean, by rest days and venue."""
    history_spec = HistorySpec(
        recent={
            "form": trailing_mean("points", window_games),
            "previous_date": previous_value("game_date"),
        }
    )
    player_games = number_games(
        logs.filter("player_id IS NOT NULL"),
        ["game_id", "team", "points"],
        history_spec,
    ).dropna(subset=["points", "form", "game_date", "previous_date"])
    group_exprs = aliased_exprs(
        rest_days=f"bigint(least(datediff(game_date, previous_date), {max_rest_days}))",
        venue="CASE team WHEN home_team THEN 'home' WHEN away_team THEN 'away' ELSE 'unknown' END",
    )
    return (
        join_lookup(
            player_games, games.select("game_id", "home_team", "away_team"), ["game_id"]
        )
        .groupBy(*group_exprs)
        .agg(
            *aliased_exprs(
                games="count(*)",
                mean_points="avg(points)",
                mean_surprise="avg(points - form)",
            )
        )
    )

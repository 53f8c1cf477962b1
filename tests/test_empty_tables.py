"""Tests that fixed-shape reports keep their shape when the input tables are empty."""

import pyarrow.parquet as pq
import pytest

from hoopline.plans import live, markets, projections, research


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for table in ("game_logs.parquet", "quote_history.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{table}").empty_table(), directory / table
        )
    return str(directory)


@pytest.mark.parametrize(
    ("job", "rows", "figures"),
    [
        (markets.sportsbook_margins, 1, {"quotes": 0, "median_margin": None}),
        (markets.approx_distinct_props, 1, {"quote_rows": 0, "players": 0}),
        (research.poisson_fit_table, 41, {"observed": 0, "expected": 0}),
        (research.feature_correlations, 66, {"games": 0, "correlation": None}),
        (research.feature_drift, 11, {"old_rows": 0, "ks_distance": None}),
        (projections.poisson_regression, 5, {"train_rows": 0, "coefficient": None}),
        (live.stream_player_rates, 0, {}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_empty_input_preserves_report_shape(spark, empty_dir, job, rows, figures):
    result = job(spark, empty_dir).collect()
    assert [{name: row[name] for name in figures} for row in result] == [figures] * rows

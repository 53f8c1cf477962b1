"""Tests that jobs that write output are idempotent when rerun into the same directory, and log their output path."""

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from hoopline import TreeSettings
from hoopline.plans import (
    backtest,
    boosting,
    features,
    files,
    projections,
    quality,
    scoring,
)
from tests.support import assert_same_rows

WRITER_JOBS = [
    scoring.fit_shrinkage_model,
    scoring.score_all_markets,
    scoring.score_configured_runs,
    quality.conform_game_logs,
    quality.recover_game_dates,
    backtest.backtest_bets,
    backtest.recalibrate_probabilities,
    features.multi_stat_features,
    files.score_delivered_files,
    projections.poisson_regression,
    partial(boosting.fit_boosted_model, settings=TreeSettings(trees=2)),
    partial(boosting.export_boosted_trees, settings=TreeSettings(trees=2)),
    partial(boosting.boosted_tuning, depths=(1,), sizes=(1, 2)),
]


@pytest.fixture(scope="module")
def runs(spark, small_dir, tmp_path_factory):
    """Map each job to a future holding the results of two consecutive runs.

    Four jobs run concurrently because a single small job leaves most cores idle.
    """

    def run_twice(job, base_dir):
        return [
            job(spark, small_dir, str(base_dir / "kept")).toArrow() for _ in range(2)
        ]

    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(run_twice, job, tmp_path_factory.mktemp("rerun"))
            for job in WRITER_JOBS
        }


@pytest.mark.parametrize(
    "job", WRITER_JOBS, ids=lambda job: getattr(job, "func", job).__name__
)
def test_rerun_is_idempotent(runs, job):
    first_result, second_result = runs[job].result()
    assert first_result.num_rows
    assert_same_rows(second_result, first_result)


def test_default_output_path_is_logged(spark, small_dir, caplog):
    with caplog.at_level(logging.INFO, "hoopline"):
        output_df = features.multi_stat_features(spark, small_dir)
    assert_same_rows(
        spark.read.parquet(caplog.messages[-1].partition(" is kept in ")[2]), output_df
    )

"""Calibrate over probabilities with Platt scaling."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hoopline.functions.columns import with_sql_columns, sql_double
from hoopline.sources.tables import create_small_dataframe, write_table

_LOG_ODDS_SQL = "ln(raw_prob / (1 - raw_prob))"
_STEP_TOLERANCE = 1e-7
_MAX_PASSES = 100


@dataclass(frozen=True)
class Recalibration:
    """A linear model mapping the log odds of ``raw_prob`` to the log odds of ``calibrated_prob``."""

    intercept: float
    slope: float

    @classmethod
    def fit(cls, examples: DataFrame) -> Recalibration | None:
        """Minimise the log loss on ``went_over`` plus half the squared slope. Return ``None`` unless both classes occur.

        With only two coefficients, Newton's method converges in a few passes over the examples.
        MLlib's general-purpose solver needs several times as many and stops before reaching the optimum.
        """
        if not examples.selectExpr("min(went_over) != max(went_over)").first()[0]:
            return None
        best_params = np.zeros(2)
        best_loss = math.inf
        step = np.zeros(2)
        for _ in range(_MAX_PASSES):
            loss, gradient, hessian = cls(*(best_params + step))._objective(examples)
            if loss > best_loss * (1 + 1e-9):
                step /= 2
                continue
            best_params = best_params + step
            best_loss = loss
            step = -np.linalg.solve(hessian, gradient)
            if np.abs(step).max() < _STEP_TOLERANCE:
                return cls(*(best_params + step).tolist())
        raise RuntimeError(
            f"the recalibration did not converge in {_MAX_PASSES} passes"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        coefficients = create_small_dataframe(
            spark, [(self.intercept, self.slope)], "intercept double, slope double"
        )
        write_table(coefficients, path, replace=True)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Recalibration:
        return cls(*spark.read.parquet(path).first())

    def apply(self, quotes: DataFrame) -> DataFrame:
        """Add ``calibrated_prob`` to rows whose ``raw_prob`` lies strictly between 0 and 1."""
        return with_sql_columns(
            quotes, calibrated_prob=f"1 / (1 + exp(-{self._log_odds}))"
        )

    @property
    def _log_odds(self) -> str:
        return f"({sql_double(self.intercept)} + {sql_double(self.slope)} * {_LOG_ODDS_SQL})"

    def _objective(self, examples: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the regularised loss, gradient and Hessian at the current coefficients."""
        terms = with_sql_columns(
            self.apply(examples),
            x=_LOG_ODDS_SQL,
            against=f"if(went_over, -1, 1) * {self._log_odds}",
            miss="calibrated_prob - int(went_over)",
            doubt="calibrated_prob * (1 - calibrated_prob)",
        )
        loss, gradient, hessian = terms.selectExpr(
            "sum(greatest(against, 0) + log1p(exp(-abs(against))))",
            "array(sum(miss), sum(miss * x))",
            "array(array(sum(doubt), sum(doubt * x)), array(sum(doubt * x), sum(doubt * x * x)))",
        ).first()
        return (
            loss + self.slope**2 / 2,
            np.add(gradient, [0, self.slope]),
            np.add(hessian, [[0, 0], [0, 1]]),
        )

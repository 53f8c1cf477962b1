"""Project basketball player stats and price over/under lines with Apache Spark."""

import sys

from pyspark import cloudpickle

from hoopline.config import ScoringConfig, TreeSettings
from hoopline.scorer import PropScorer

__all__ = ["PropScorer", "ScoringConfig", "TreeSettings"]

# Pickle the Python helpers used in tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

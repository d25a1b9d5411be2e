"""Coherent forecasting for large hierarchical time series on Apache Spark."""

import sys

from pyspark import cloudpickle

from tallycast.config import ForecastConfig
from tallycast.functions.periods import Frequency

__all__ = ["ForecastConfig", "Frequency"]

# Pickle task code by value, so executors need NumPy, pandas and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

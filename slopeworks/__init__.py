"""Gradient descent for linear models, plus batch and streaming word counts, on Apache Spark."""

import sys

from pyspark import cloudpickle

from slopeworks.model import LinearModel
from slopeworks.operators.examples import Examples
from slopeworks.operators.weight_table import WeightTable
from slopeworks.training.descent import Fit, fit
from slopeworks.training.settings import Settings

__all__ = ["Examples", "Fit", "LinearModel", "Settings", "WeightTable", "fit"]

# Pickle executor-side helpers by value, so executors need NumPy and PyArrow but do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

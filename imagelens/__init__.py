"""Audit, analysis and baseline modelling of labelled chest X-ray collections on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

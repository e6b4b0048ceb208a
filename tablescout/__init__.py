"""Harvest a data catalog, embed its descriptions and answer questions about it, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize task functions by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

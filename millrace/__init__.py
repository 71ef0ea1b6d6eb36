"""Batch and streaming event-time analytics for PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side Python code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

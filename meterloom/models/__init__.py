"""Voltage model training, scoring and evaluation, plus load forecasting and household clustering."""

import sys

from pyspark import cloudpickle

# Pickle the functions that run in Python workers by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules["meterloom"])

"""Executor-side algorithms that SQL cannot express. Each runs on one bounded row or group state."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

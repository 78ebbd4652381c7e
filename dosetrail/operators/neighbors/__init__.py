"""Nearest-neighbour join for rows with missing numeric values that avoids an all-pairs comparison."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

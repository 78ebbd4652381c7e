"""Histogram-based decision trees, trained for all candidates in a parameter grid at once.

Spark ML runs one job per level of every tree of every model, which would be 135,000 jobs for the default grids.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

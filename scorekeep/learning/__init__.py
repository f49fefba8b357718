"""Ratings, model fitting and predictions.

Spark aggregates the data; steps that need NumPy run on the aggregated rows inside executor tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy steps by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

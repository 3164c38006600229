"""Data splitting, scaling, training, evaluation, storage and inference for burst classifiers."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy routines used in tasks by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Python functions travel to the executors whole, so that these need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

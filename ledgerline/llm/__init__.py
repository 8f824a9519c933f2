"""Preparing text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` applies them to stored tables. Functions that run in Python
workers are shipped by value, so executors need not have the package
installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

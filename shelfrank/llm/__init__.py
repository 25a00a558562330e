"""Operators that prepare text corpora for training language models. See README.md in this directory."""

import sys

from pyspark import cloudpickle

# Pickle this package by value with the task closure, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

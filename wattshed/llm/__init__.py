"""Prepare text corpora for language model training.

This package is pickled by value and shipped with each job, so executors only need the third-party dependencies.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

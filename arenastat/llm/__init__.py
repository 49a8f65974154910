"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames, and the query that applies it to the tables of a
folder. Functions that run inside tasks travel to the executors by value, so that a cluster needs
no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

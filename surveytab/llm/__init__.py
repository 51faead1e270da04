"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation over DataFrames; ``queries`` applies them to the tables
``documents``, ``pages``, ``benchmark``, ``labels`` and ``conversations`` of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers carry their code, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

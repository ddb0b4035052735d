"""Operators that prepare text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions for Spark's Python workers carry their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

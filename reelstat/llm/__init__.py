"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark.cloudpickle.cloudpickle import register_pickle_by_value

# Executors get this package's functions with each job and need no copy of it.
register_pickle_by_value(sys.modules[__name__])

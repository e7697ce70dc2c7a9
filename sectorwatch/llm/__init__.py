"""Preparing text corpora for language-model training: sharding, deduplication, filtering, packing.

Functions of this package that run on executors are sent there by value, so workers need
numpy, pandas and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

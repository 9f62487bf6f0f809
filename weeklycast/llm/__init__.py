"""Preparing text corpora for language-model training: scoring, filtering, deduplication and packing."""

import sys

from pyspark import cloudpickle

# Python workers get this package's functions by value, so only the driver has to have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text collections for language-model training.

Functions that run in Python workers are sent to them by value, so executors
need numpy, pyarrow and xxhash but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

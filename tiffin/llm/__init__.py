"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Its README lists the operators and their shared conventions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy, PyArrow and xxhash installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

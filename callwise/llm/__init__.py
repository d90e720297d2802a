"""Operators that prepare text corpora for language-model training.

Functions of this package run inside Spark's Python workers. They are sent by value, so
executors need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

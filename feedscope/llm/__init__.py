"""Operators that turn crawled pages and documents into training data for language models.

Task code is pickled by value, so executors need the libraries it imports but do not need this package
installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

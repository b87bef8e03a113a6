"""Numerical routines that Spark SQL cannot express. Tasks call them on batches of short series.

They are pickled by value, so executors need NumPy but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""NumPy implementations of numerical routines that have no built-in Spark equivalent.

Spark selects, groups and reshapes the data so that each routine receives a bounded input. The package is pickled
by value and shipped with the tasks, so executors need NumPy, pandas and PyArrow but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

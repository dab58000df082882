"""Operators that turn a raw text corpus into training data for language models.

Nothing else in Daymark imports this package. It is pickled by value and shipped with each task, so executors
only need NumPy, PyArrow, ``xxhash`` and ``tokenizers`` installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

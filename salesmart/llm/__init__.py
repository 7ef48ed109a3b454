"""Operators that turn raw text into training data for language models.

Each module holds one operator with its own general interface; ``jobs`` has
one function per registered query, taking a session and the folder of the
input tables. Functions that run inside Python workers are pickled by value,
so executors need pyspark, numpy and pyarrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

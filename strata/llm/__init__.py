"""Operators that prepare text, pages and vectors for training language models.

Functions of this package that run in Python workers are sent to them whole,
so executors need numpy, pandas and pyarrow but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

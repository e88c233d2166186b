"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and the query
that applies it to a folder of tables.  Functions that run inside Spark tasks
are shipped by value, so executors need no installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

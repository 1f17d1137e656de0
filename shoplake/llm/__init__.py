"""Training-data operators: filtering, deduplication, formatting and encoding of text corpora.

Functions of this package that run in Python workers are shipped with their
code, so executors need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text, pages and embeddings for language-model training."""

import sys

from pyspark import cloudpickle

# Code of this package travels inside the tasks, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

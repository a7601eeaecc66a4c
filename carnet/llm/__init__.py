"""Operators that prepare a text corpus for training language models."""

import sys

from pyspark import cloudpickle

# Tasks receive this package's functions with the job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

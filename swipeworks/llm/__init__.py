"""Prepare text corpora for language model training.

The operators take *documents*: a DataFrame with an integer `doc_id` and a string `text`. Either
column may contain duplicates or nulls, and each operator documents how it handles such rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

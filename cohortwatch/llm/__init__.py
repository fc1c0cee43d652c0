"""Prepare text corpora for language-model training: extraction, filtering, deduplication and packing.

Unless documented otherwise, operators preserve all input rows and columns. An output column
overwrites any input column of the same name; no other column names are reserved.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

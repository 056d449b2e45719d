"""Training corpus preparation: filtering, deduplication, search, PII replacement and sequence packing.

Every operator takes DataFrames and returns a DataFrame. Documents require `doc_id` and `text`
columns; other columns may have any name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

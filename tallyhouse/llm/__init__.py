"""Text corpus preparation for language model training: filtering, deduplication, scoring and packing.

Every operator takes a DataFrame of documents with a bigint `doc_id` and a string `text`. Null text
is treated as empty, and other columns never affect processing, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

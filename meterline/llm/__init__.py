"""Prepare text for language model training: extraction, filtering, deduplication, mixing and packing.

Documents are rows with `doc_id` and `text` columns. Null text is treated as empty, and text is always processed
in full. Reporting operators return their own schema; filtering operators return the input columns unchanged,
regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

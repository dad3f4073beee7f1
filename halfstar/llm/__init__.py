"""Text preprocessing for LLM training: filtering, deduplication, formatting and tokenization.

Operators that annotate rows return one output row per input row, including duplicates, and keep
all input columns. An output column overwrites any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

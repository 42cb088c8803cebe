"""Operators that turn a raw text corpus into training data for language models.

All operators take DataFrames with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- ``doc_id`` may be null or duplicated. Each input row is a separate document.
- Empty input produces empty output.
- An output column replaces any input column with the same name. Operators that return their input rows preserve all
  other columns, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

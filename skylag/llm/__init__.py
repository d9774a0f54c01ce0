"""Text preprocessing operators for language model training. The rest of the library does not depend on them.

Each takes a DataFrame of documents with an integer `doc_id` and a string `text`, and follows this contract:

- Each input row produces one output row with the input columns and the operator's result columns. Result columns
  overwrite input columns of the same name; all others pass through unchanged. Empty input produces empty output.
- Null text is treated as empty. Texts are never truncated, so task memory scales with the longest document.
- A null `doc_id` sorts last. Rows with the same ID but different text are treated as separate documents.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

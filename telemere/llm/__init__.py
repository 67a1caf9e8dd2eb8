"""Prepare a text corpus for training a language model: extract, filter, deduplicate, redact, tokenize and pack.

All operators take documents with an integer `doc_id` and a `text` column, and handle edge cases the same way:

- Null text is treated as an empty string, and invalid UTF-8 is decoded as U+FFFD. Text is never truncated.
- A null `doc_id` sorts last. Rows with the same id, including exact duplicates, are separate documents that tie
  in the ordering.
- Extra columns are passed through, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

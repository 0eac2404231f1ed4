"""Operators that preprocess a text corpus for language model training.

Each operator takes a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- The output has one row per input row, so duplicate input rows produce duplicate output rows.
- Rows with the same ``doc_id`` but different text are treated as distinct documents.
- A null ``text`` is treated as an empty string, and a null ``doc_id`` is passed through.
- Other columns are ignored regardless of their names. Empty input produces empty output.
- Each text is loaded in full. A task holds a few megabytes of text at a time, or one larger text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

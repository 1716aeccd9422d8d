"""Operators that prepare a text corpus for language model training.

All operators follow the same contract:

- They read only the ``doc_id`` and ``text`` columns (``url`` or ``html`` for web pages).
- They return every input row exactly once, with the output columns appended to the input columns. An output column
  replaces an input column of the same name; no other column name can cause a collision.
- Null text is treated as empty text, and an empty input produces an empty DataFrame with the usual schema.
- When documents are compared, the key is the id together with the text. Rows that match on both count as one
  document, and each receives its result. Rows that share only the id, even a null id, are distinct documents.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

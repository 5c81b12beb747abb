"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization.

All operators follow these conventions:

- They accept any DataFrame with an integer id column and a text column, named by ``id_col`` and ``text_col``.
- Unless documented otherwise, they preserve all input rows and columns and append their output columns. An output
  column replaces an input column of the same name; no other names can collide.
- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

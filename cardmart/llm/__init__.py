"""Preprocessing of text corpora for language model training.

All operators handle edge cases as follows; each documents any further rules in its docstring.

- Null text is treated as an empty string, and text is never truncated.
- Row-level operators return one row per input row, even when ids are null or duplicated.
- Operators that compare documents require ids. Rows that share a ``doc_id`` are one document,
  represented by the row whose text sorts last. Rows with a null id cannot be referenced, so they
  are omitted from reports and never cause another row to be removed.
- Operators read only the columns they document, so other columns cannot collide with internal
  column names. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

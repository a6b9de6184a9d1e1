"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` and follows these rules:

- Null text is treated as an empty string, and input text is never truncated.
- Every input row gets a result, even with a null or duplicate id. Rows with the same id and text get the same result.
- Other columns are ignored, regardless of name. Empty input produces empty output.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

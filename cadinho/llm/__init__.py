"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- every input row gets its own result, so duplicate rows and null IDs are preserved;
- other columns pass through, unless overwritten by a result column of the same name;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

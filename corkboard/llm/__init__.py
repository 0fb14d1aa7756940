"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, ``documents`` is any DataFrame with ``doc_id`` and ``text`` columns. Null text is
treated as empty, texts are never truncated, and empty input produces empty output. Other columns are passed
through or ignored; an input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

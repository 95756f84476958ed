"""Operators that prepare a text corpus for training language models.

Operators read ``doc_id`` (an integer) and ``text`` and ignore all other columns, regardless of
name. Null text is treated as empty, documents are always processed in full, and empty input
produces empty output. Operators with a ``carry`` argument pass those input columns through, except
any whose name collides with an output column.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. See this directory's ``README.md`` for the
operators, and :mod:`assaymill.llm.corpus` for their shared handling of edge cases.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, pandas, Arrow and xxhash installed but not
# this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

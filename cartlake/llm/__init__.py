"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, operators treat null text as empty, ignore other columns regardless of name, and return
an empty result for an empty corpus. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task so the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

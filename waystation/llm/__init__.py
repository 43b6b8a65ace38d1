"""Operators that prepare a text corpus for training language models.

An operator takes a DataFrame with a ``text`` column, plus an integer ``doc_id`` where documents are
compared or labelled. Unless documented otherwise, it returns every input row and column and adds
its own columns, overwriting input columns with the same names. `waystation.llm.queries` applies
each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

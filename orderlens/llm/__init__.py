"""Prepare text corpora for language model training.

Operators take a DataFrame of documents (``doc_id``, ``text``), pages or vectors and return a
DataFrame. Row-level operators append their result columns to the input columns, or to only those
listed in ``keep``; a result column overwrites any input column of the same name.
:mod:`orderlens.llm.queries` applies each operator to a store's tables.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

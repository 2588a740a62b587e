"""Operators that turn a raw text corpus into training data.

Documents are rows with an integer ``doc_id`` and a string ``text``. Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed, not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

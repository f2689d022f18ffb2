"""Operators that prepare text corpora for training language models.

They take a table of documents with an integer ``doc_id`` and a string ``text``. Other columns may
have any name: operators that return documents pass them through unchanged, and the rest ignore
them. A *word* is a run of characters other than space and ``\\x09`` to ``\\x0D``.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. :mod:`edulake.llm.queries` applies each
operator to its input table.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

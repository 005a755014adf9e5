"""Operators that turn a corpus into training data for language models.

Document operators take a DataFrame with a ``text`` column and return it with additional columns,
overwriting any existing columns of the same name. Null text is treated as an empty string.

The package is pickled by value, so executors need only its third-party dependencies.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

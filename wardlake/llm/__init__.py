"""Operators that turn a text corpus into training data for language models.

Each module implements one DataFrame operator, and ``queries`` applies them to a corpus directory.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

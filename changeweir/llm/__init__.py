"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library imports this package, and only this package requires the ``llm`` extra.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

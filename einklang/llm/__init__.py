"""Text corpus preprocessing for language model training.

The operators take and return DataFrames, and :mod:`einklang.llm.queries` applies them to the tables
in a corpus directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

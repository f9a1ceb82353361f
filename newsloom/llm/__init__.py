"""Text-corpus operators for building language-model training data.

Each module holds one operator: a function on DataFrames with its own
parameters, and a thin job of ``(spark, data_dir)`` that applies it to a whole
stored table.  Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions travel to Python workers by value, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

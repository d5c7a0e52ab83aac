"""Text corpus preparation for language model training.

Each operator takes and returns DataFrames. Spark handles partitioning, joins and aggregation; numpy processes one
Arrow batch at a time within each task. :mod:`millrace.llm.queries` applies the operators to stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only numpy, pandas and pyarrow, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text preprocessing for language-model training: extraction, filtering, deduplication, mixing and tokenization.

Operators take DataFrames and read only the columns they need, so extra columns never cause name collisions.
:mod:`jamhouse.llm.jobs` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its Python code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

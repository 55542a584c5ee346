"""DataFrame operators that keep partitions balanced under key skew."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy-based functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

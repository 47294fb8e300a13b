"""Housing and territory analytics on Spark: listings, resident reviews, sales, crime and maps."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers used in Python tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preparation for language model training: extract, identify, filter, deduplicate, count and mix.

Nothing else in the library imports this package. Each module documents how its operator handles edge-case rows.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions by value in task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

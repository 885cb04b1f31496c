"""Text corpus preparation for language model training: filter, deduplicate, mix, pack and shard.

Operators are functions over DataFrames; ``queries`` binds each one to the stored tables. Ids are
integers. Operators read only the specified columns, so other column names are unrestricted.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

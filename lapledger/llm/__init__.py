"""Corpus preparation for language model training: filtering, deduplication, mixing and packing.

All operators follow the same conventions. Null text is treated as an empty string, and texts are
never truncated. Empty input produces an empty result with the usual schema. When an operator
passes its input columns through, any column it adds overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

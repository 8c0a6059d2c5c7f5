"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this package. All operators handle edge cases the same way: null text is
treated as empty, an empty DataFrame produces an empty result, and unused columns never affect an operator's
behaviour. Operators that annotate rows preserve the input columns, overwriting any that share an output name.
"""

import sys

from pyspark import cloudpickle

# Pickle the batch functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Unless documented otherwise, all operators handle edge cases the same way: null text is treated as empty, long
text is never truncated, null ids are preserved, each duplicate row produces its own output row, empty input
produces empty output, and unused columns are ignored regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

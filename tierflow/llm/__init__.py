"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Unless an operator documents otherwise:

* Null text is treated as an empty string, and text is never truncated.
* Every input row produces an output row, including duplicates and rows without an ID. Empty input
  produces empty output.
* Only the specified columns are read, so other columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

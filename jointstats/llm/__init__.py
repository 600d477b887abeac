"""Text corpus preprocessing for language model training.

Operators take a DataFrame with `doc_id` and `text` columns. Unless documented otherwise, null text
is treated as an empty string, ids may be null or duplicated, each input row produces one output
row, empty input produces empty output, and added columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preprocessing for language-model training: filtering, deduplication and encoding.

Operators take and return DataFrames. A documents DataFrame has an integer `doc_id` and a `text`.
Columns added by an operator overwrite any input columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

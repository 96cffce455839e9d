"""Text corpus preparation for language models: filtering, deduplication, search, tokenization and sequence packing.

Each operator has its own module and takes and returns DataFrames; ``jobs`` applies them to the input tables.
Documents have ``doc_id`` and ``text`` columns. Operators that return their input rows preserve all extra columns,
overwriting only those with the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

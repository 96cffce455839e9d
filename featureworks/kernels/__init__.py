"""Small NumPy routines that tasks apply to one series, one image or one batch of rows."""

import sys

from pyspark import cloudpickle

# The routines travel with the task, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

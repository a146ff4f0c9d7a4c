"""callscope: Spark-native analytics for call logs, login events and lines of text.

The library is a set of plain functions that take and return DataFrames.
Batch forms replay arrival order exactly; stream forms run on Structured
Streaming.  See README.md for the list of jobs.

Python code of this package that runs inside Spark tasks (pandas folds,
stateful processors) is shipped to the workers by value, so the workers
need PySpark, pandas and numpy but not this package.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

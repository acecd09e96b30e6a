"""Planar spatial analytics on Spark DataFrames.

Points are rows with ``x`` and ``y``; axis-aligned rectangles ("boxes") are rows with
``xmin``, ``ymin``, ``xmax`` and ``ymax``. Operators take and return DataFrames.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

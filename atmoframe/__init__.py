"""Preparation, training feeds and scoring of wide atmospheric column tables on Spark.

Python workers run a few functions of this package (record codecs, Arrow
batch functions, model scoring).  They are shipped with each job by value, so
executors need only PySpark, NumPy and PyArrow, not an installed copy of the
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

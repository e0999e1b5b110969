"""Reports, lineage and a catalog for large collections of ETL mapping exports, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Retail sales analytics on Spark, from workbook ingestion to reports, segments and forecasts."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value so executors don't need the library installed. Task code imports
# individual names from the library, because referencing a module would pickle all its imports too.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""tabulary: Spark DataFrame jobs for a cafe chain, a workforce timesheet system
and a food-delivery service.

Every job is a plain function.  Pure transforms take and return DataFrames;
job functions take ``(spark, root, **params)``, read the raw Parquet tables
under ``root`` and return the result DataFrame (writing any tables the job
maintains first).
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python tasks (the rate fold, stateful stream steps,
# the geodesic UDF) are shipped by value, so executors need not have this
# package installed or on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

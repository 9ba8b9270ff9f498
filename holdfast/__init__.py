"""Holdfast: customer-churn analytics on Spark, from raw CRM exports to monitored contact lists."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the numeric kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

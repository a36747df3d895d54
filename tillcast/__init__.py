"""Daily revenue forecasting, reporting and model maintenance for multiple markets on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the model code by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

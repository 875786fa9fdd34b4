"""Batch, streaming and ML jobs for device data, built on the public PySpark API."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that tasks call by value with their closures, so the package does not have
# to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

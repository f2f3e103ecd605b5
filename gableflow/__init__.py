"""Spark jobs for house-price models, engagement streams, fleet telemetry and word counts."""

import sys

from pyspark import cloudpickle

# Pickle helpers by value with the tasks that call them, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

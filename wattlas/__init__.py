"""Spark jobs that clean, profile and analyse yearly electricity consumption per commune."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that this package only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

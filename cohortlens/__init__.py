"""Learning analytics on Spark: enrolment features, an at-risk classifier and its monitoring."""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

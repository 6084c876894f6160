"""Turn published health-insurance statistics into tidy tables by location, year and category."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few functions that run in Python workers are shipped with the job and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

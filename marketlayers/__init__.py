"""Bronze, silver and gold layers for market snapshots, and analytics over their history."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the numpy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

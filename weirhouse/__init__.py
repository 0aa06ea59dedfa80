"""Quality-gated landing, auditing and consolidation of marketplace data on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle Python task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"

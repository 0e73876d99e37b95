"""Bronze, Silver and Gold market-data jobs and analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy UDFs by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

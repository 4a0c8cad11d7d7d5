"""Capture, ingest, refine and analyse racing telemetry and user accounts on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the Arrow UDFs by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Spark analytics for online homework logs: hint effectiveness and common student mistakes."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few Python helpers used in tasks are serialized with them, and
# executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

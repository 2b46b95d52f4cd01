"""Spark analytics for drilling rig force, feed and temperature logs.

Jobs live in ``plans`` (batch) and ``streaming``. ``sources``, ``operators`` and ``functions``
contain shared code: the run file format, data skew handling, and decoders.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.4.0"

# Pickle task functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Market candles, strategy advice and backtest analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle strategies and numeric helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

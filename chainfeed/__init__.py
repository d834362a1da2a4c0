"""Block feed engine on Spark.

Turns the messages that observer nodes of a sharded chain export into typed
block tables and an ordered, line-based block feed, over stored history
(batch DataFrames) and newly landed data (Structured Streaming).
"""

import sys


def _ship_by_value() -> None:
    # Executors decode protobuf in Python; pickling this package by value lets
    # them run the decoders without having the package installed.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

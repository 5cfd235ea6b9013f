"""roadtrace: road attributes learned from GPS traces, as Spark DataFrame jobs.

The library standardizes probe uploads, computes point speeds, snaps every
point to its nearest road edge with a grid-partitioned spatial join, and
infers per directed edge its traffic speed, speed limit, lane count and
one-way status. It then scores those inferences against map data and keeps
them current as new uploads arrive.

Every operator is a plain function from DataFrames to DataFrames; the
``plans`` package wires them into jobs over a folder of Parquet tables.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Executor-side helpers (``mapInPandas``, ``mapInArrow``, stateful stream
    functions) then run on workers where the package is not installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

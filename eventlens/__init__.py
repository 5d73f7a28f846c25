"""eventlens: event analytics on Spark.

Conversion funnels, metric charts, sessions, campaign flows, event ingestion
and streaming metrics, plus graph, statistics and machine-learning jobs over
clickstream tables. Every job is a function from Spark DataFrames to a Spark
DataFrame; planning and execution are left to Spark.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Pandas UDFs and grouped-map functions defined here then run on executors
    that do not have the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

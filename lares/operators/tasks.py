"""Making the package's Python code available to executor tasks.

Functions run by ``mapInPandas`` live in this package. Rather than requiring
the package to be installed on every executor, its modules are pickled by
value with the task, so any Python worker that has PySpark can run them.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_shipped = False


def ship_package(spark: SparkSession | None = None) -> None:
    """Pickle this package's functions by value so executors need no install."""
    global _shipped
    if _shipped:
        return
    import lares

    cloudpickle.register_pickle_by_value(lares)
    _shipped = True

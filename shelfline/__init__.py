"""shelfline: batch and streaming jobs for a product catalogue, built on PySpark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``sources``   -- reading tables and landed delimited text, writing delimited text
* ``functions`` -- column expressions (strict integer parsing, JSON field access, UTC time)
* ``operators`` -- reusable relational operators (joins, grouping, snapshots, UDF forms)
* ``plans``     -- the catalogue jobs, composed from the operators
* ``streaming`` -- Structured Streaming versions of the ingest jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers running its UDFs need not
    have the package installed (on a cluster, shipping it with --py-files works as well)."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

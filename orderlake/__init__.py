"""Order and sales analytics on Spark.

The package turns landed order workbooks and product-catalog responses into
an enriched order-line fact, a small star schema and the reports a sales
dashboard shows.  Every public job is a plain function over Spark
DataFrames, so it runs the same on a laptop and on a cluster:

* ``orderlake.sources``   - readers for the landed tables, CSV, workbooks and HTTP pages
* ``orderlake.functions`` - column expressions (lead time, buckets, keys, text forms)
* ``orderlake.operators`` - DataFrame -> DataFrame building blocks
* ``orderlake.plans``     - end-to-end jobs and reports taking ``(spark, data_dir)``
* ``orderlake.streaming`` - Structured Streaming versions of the incremental jobs
* ``orderlake.sinks``     - table, CSV and JDBC writers
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Pickle the package's functions by value when Spark ships them to
    Python workers, so executors need no copy of the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()

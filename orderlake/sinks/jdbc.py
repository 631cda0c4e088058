"""JDBC staging: replace a relational table with a DataFrame's rows.

Rows are written in parallel by the executors, one connection per partition,
in batched inserts.  ``num_partitions`` caps the number of concurrent
connections so a large job does not overload the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                       num_partitions: int = 8, batch_size: int = 10_000) -> None:
    """Drop and recreate ``table`` with ``df``'s rows (mode ``overwrite``)."""
    props = dict(properties or {})
    (df.write.mode("overwrite")
       .option("numPartitions", num_partitions)
       .option("batchsize", batch_size)
       .option("truncate", "false")
       .jdbc(url, table, properties=props))


def read_jdbc_table(spark, url: str, table: str, properties: dict | None = None):
    """Read a staged table back (nested timestamps without zone)."""
    return (spark.read.option("preferTimestampNTZ", "true")
                 .option("pushDownPredicate", "false")
                 .jdbc(url, table, properties=dict(properties or {})))

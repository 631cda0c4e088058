"""Readers for the landed tables.

The landed data lives in one folder per delivery set, with one Parquet
table (a file or a folder of part files) per name.  Readers apply the known
schema so a scan never infers types and Catalyst can prune columns and push
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines as landed: copies and re-deliveries included."""
    return read_landed(spark, data_dir, "order_lines", schemas.ORDER_LINES)


def order_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Returns sheet: one row per return record, repeats included."""
    return read_landed(spark, data_dir, "order_returns", schemas.ORDER_RETURNS)


def region_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The People sheet: regional manager per region, headers as delivered."""
    return read_landed(spark, data_dir, "region_managers", schemas.REGION_MANAGERS)


def catalog_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed HTTP responses of the product catalog."""
    return read_landed(spark, data_dir, "catalog_payloads", schemas.CATALOG_PAYLOADS)


def read_table(spark: SparkSession, name: str, cache: bool = False) -> DataFrame:
    """Read a published catalog table; ``cache`` keeps it for repeated reports."""
    df = spark.table(name)
    return df.persist() if cache else df

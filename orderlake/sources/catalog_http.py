"""Catalog pages fetched over HTTP by a Python data source, landed once.

Each page URL is one input partition, so pages are fetched in parallel by the
executors.  A fetch has a timeout and is retried with exponential backoff on
transport errors and on 429 and 5xx answers; the last answer is kept with its
status, fetch time and number of attempts.  Transport failures are recorded
with status 0 and the error text as body.

Every read of the data source fetches again, so ``land_catalog_pages`` writes
the responses to a table once and everything downstream reads that table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from orderlake.session import ensure_database, qualified, shared_dir
from orderlake.sinks.tables import save_table, table_exists

PAGE_SCHEMA = "source_url string, fetched_at timestamp_ntz, http_status int, body string, attempts int"
RETRY_STATUS = {429, 500, 502, 503, 504}


class PagePartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


class CatalogPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.urls = json.loads(options["urls"])
        self.timeout = float(options.get("timeout", "10"))
        self.retries = int(options.get("retries", "3"))
        self.backoff = float(options.get("backoff", "0.5"))

    def partitions(self):
        return [PagePartition(u) for u in self.urls]

    def read(self, partition):
        import datetime as dt
        import http.client
        import time
        import urllib.error
        import urllib.request

        attempts, status, body = 0, 0, None
        for attempt in range(self.retries + 1):
            attempts = attempt + 1
            fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            try:
                with urllib.request.urlopen(partition.url, timeout=self.timeout) as resp:
                    status = getattr(resp, "status", None) or 200
                    body = resp.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as err:
                status, body = err.code, err.read().decode("utf-8", errors="replace")
            except (urllib.error.URLError, http.client.HTTPException, OSError, TimeoutError) as err:
                status, body = 0, f"{type(err).__name__}: {err}"
            if status not in RETRY_STATUS and status != 0:
                break
            if attempt < self.retries:
                time.sleep(self.backoff * (2 ** attempt))
        yield (partition.url, fetched_at, status, body, attempts)


class CatalogPagesStreamReader(CatalogPagesReader, DataSourceStreamReader):
    """Every micro-batch polls all pages once.  The offset is the time of the poll,
    so a stream that starts again goes on with a new poll."""

    def initialOffset(self) -> dict:
        return {"polled_at": 0}

    def latestOffset(self) -> dict:
        import time

        return {"polled_at": time.time_ns()}

    def partitions(self, start: dict | None = None, end: dict | None = None):
        return super().partitions()


class CatalogPagesDataSource(DataSource):
    """``spark.read.format("catalog_pages").option("urls", json_list).load()``,
    or ``spark.readStream`` to poll the pages again and again."""

    @classmethod
    def name(cls):
        return "catalog_pages"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return CatalogPagesReader(self.options)

    def streamReader(self, schema):
        return CatalogPagesStreamReader(self.options)


def fetch_pages(spark: SparkSession, urls: list[str], timeout: float = 10.0, retries: int = 3,
                backoff: float = 0.5) -> DataFrame:
    """A lazy DataFrame of fetched pages; every action fetches again."""
    spark.dataSource.register(CatalogPagesDataSource)
    return (spark.read.format("catalog_pages")
                 .option("urls", json.dumps(list(urls)))
                 .option("timeout", str(timeout))
                 .option("retries", str(retries))
                 .option("backoff", str(backoff))
                 .load())


def land_catalog_pages(spark: SparkSession, urls: list[str], database: str,
                       table: str = "catalog_payloads", **fetch_options) -> DataFrame:
    """Fetch every page once and append the responses to ``table`` with new
    ``payload_id`` values; returns the responses landed by this call."""
    ensure_database(spark, database)
    shared_dir(spark)
    name = qualified(database, table)
    base = 1
    if table_exists(spark, database, table):
        base = (spark.table(name).agg(F.max("payload_id")).first()[0] or 0) + 1
    # One fetch: the pages are materialized in the shared folder before any write.
    pages = fetch_pages(spark, urls, **fetch_options).checkpoint()
    landed = pages.select((F.lit(base) + F.monotonically_increasing_id()).alias("payload_id"),
                          "source_url", "fetched_at", "http_status", "body").checkpoint()
    if table_exists(spark, database, table):
        landed.write.insertInto(name)
    else:
        save_table(landed, table, database)
    return landed


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Catalog responses saved as files (each a JSON array of product
    objects), read in parallel: one row per object, with the file it came
    from.  The object schema is fixed, so no inference pass runs; ``rating``
    stays JSON text for ``flatten_rating``."""
    from orderlake import schemas
    from orderlake.functions.columns import flatten_rating

    objects = (spark.read.schema(schemas.CATALOG_OBJECT)
                    .option("multiLine", "true")
                    .option("mode", "PERMISSIVE")
                    .json(path)
                    .withColumn("source_file", F.col("_metadata.file_path")))
    return flatten_rating(objects)

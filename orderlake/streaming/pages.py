"""Follow catalog pages as they change: each version of a page lands once.

A streaming source polls the pages; a page that differs from its last landed
version is landed with the next version number.  Polling an unchanged page
lands nothing, and a page that can't be fetched is tried again at the next poll.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.catalog_http import CatalogPagesDataSource

VERSIONS = "source_url string, version bigint, body string, fetched_at timestamp_ntz, batch bigint"


def page_versions(spark: SparkSession, folder: str) -> DataFrame:
    """All landed versions."""
    spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in (c.strip().split(" ") for c in VERSIONS.split(","))
                            if n != "batch"]).write.mode("ignore").parquet(f"{folder}/batch=-1")
    return spark.read.schema(VERSIONS).parquet(folder)


def _land(folder: str):
    def land(batch: DataFrame, number: int) -> None:
        earlier = page_versions(batch.sparkSession, folder).where(F.col("batch") < number)  # a repeated batch starts anew
        last = earlier.groupBy("source_url").agg(F.max_by(F.struct("version", "body"), "version").alias("last"))
        fetched = batch.where(F.col("http_status") == 200).select("source_url", "body", "fetched_at")
        changed = fetched.join(last, "source_url", "left").where(~F.col("body").eqNullSafe(F.col("last.body")))
        (changed.select("source_url", (F.coalesce("last.version", F.lit(0)) + 1).cast("bigint").alias("version"), "body", "fetched_at")
                .write.mode("overwrite").parquet(f"{folder}/batch={number}"))
    return land


def follow_pages(spark: SparkSession, urls: list[str], folder: str, checkpoint: str, every: str | None = None, **fetch_options):
    """Poll ``urls`` and land new versions under ``folder``.

    With ``every`` (such as ``"10 minutes"``) the running query is returned;
    without, the pages are polled once and the landed versions are returned.
    Started again with the same folders, it goes on where it stopped.
    """
    spark.dataSource.register(CatalogPagesDataSource)
    reader = spark.readStream.format("catalog_pages").option("urls", json.dumps(list(urls)))
    pages = reader.options(**{k: str(v) for k, v in fetch_options.items()}).load()
    writer = pages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_land(folder))
    if every:
        return writer.trigger(processingTime=every).start()
    writer.trigger(once=True).start().awaitTermination()
    return page_versions(spark, folder)

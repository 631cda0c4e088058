"""Inputs shared by the jobs, and where each landing folder publishes."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from orderlake import sources
from orderlake.operators.catalog import current_catalog
from orderlake.operators.current import current_lines


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order lines: one row per ``row_id``, the latest delivery."""
    return current_lines(sources.order_lines(spark, data_dir))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog items used for enrichment: the latest usable response per page."""
    return current_catalog(sources.catalog_payloads(spark, data_dir))


def default_database(data_dir: str) -> str:
    """The catalog database a landing folder publishes into.

    Each landing folder gets its own database, so that load state (which
    files were loaded, merged tables, stream progress) of one delivery set
    never mixes with another's.
    """
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return f"orderlake_{digest}"

"""The enriched order-line fact.

fact = current lines + lead time, left-joined to the return records on
``order_id`` and to the current catalog on ``product_name = title``.  Every
matching return record or catalog object yields its own row (the fan-out is
kept on purpose), unmatched lines appear once with nulls, and a null key
matches a null key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake import schemas
from orderlake.functions.columns import lead_time_days
from orderlake.operators.enrich import join_catalog, join_returns

FACT_COLUMNS = [f.name for f in schemas.FACT_ORDERS.fields]


def build_fact(current: DataFrame, returns: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enrich current order lines; ``catalog`` holds catalog items."""
    lines = current.withColumn("lead_time_days", lead_time_days())
    with_returns = join_returns(lines, returns)
    enriched = join_catalog(with_returns, catalog)
    extra = [c for c in enriched.columns if c not in FACT_COLUMNS]
    return enriched.select(*[c for c in FACT_COLUMNS if c in enriched.columns], *extra)

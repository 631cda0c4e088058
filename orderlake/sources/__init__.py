"""Sources: landed tables, CSV exports, workbook folders and catalog pages."""

from orderlake.sources.tables import (
    catalog_payloads,
    order_lines,
    order_returns,
    read_landed,
    read_table,
    region_managers,
)

__all__ = [
    "catalog_payloads",
    "order_lines",
    "order_returns",
    "read_landed",
    "read_table",
    "region_managers",
]

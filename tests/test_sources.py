"""Sources: saved catalog files, CSV with inferred types, workbooks written
here, and catalog tables read back."""

from __future__ import annotations

import datetime as dt
import json
import os
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import types as T

from orderlake import schemas
from orderlake.plans import warehouse
from orderlake.sources.catalog_http import read_catalog_files


def test_saved_catalog_files_give_one_row_per_object(spark, scratch_dir):
    # Made-up catalog pages as they would be saved from the product service.
    pages = {
        "p1.json": [{"id": 1, "title": "Desk", "price": 10.5, "rating": {"rate": 4.0, "count": 3}},
                    {"id": 2, "title": "Lamp", "rating": 5}],
        "p2.json": [{"id": 3, "title": "Sofa", "description": "green", "rating": {"rate": 3.5}}],
    }
    for name, objects in pages.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as fh:
            json.dump(objects, fh, indent=2)
    rows = {r.id: (r.title, r.rating_rate, r.rating_count, os.path.basename(r.source_file))
            for r in read_catalog_files(spark, scratch_dir).collect()}
    assert rows == {1: ("Desk", 4.0, 3, "p1.json"), 2: ("Lamp", None, None, "p1.json"),
                    3: ("Sofa", 3.5, None, "p2.json")}


def _minimal_workbook(path, sheets):
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as zf:
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><workbookPr date1904="0"/>'
                                       f"<sheets>{entries}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        zf.writestr("xl/_rels/workbook.xml.rels",
                    f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                    "</Relationships>")
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}"><si><t>Person</t></si><si><t>Region</t></si>'
                                            "<si><t>Ana Example</t></si><si><r><t>Ea</t></r><r><t>st</t></r></si></sst>")
        for i, rows in enumerate(sheets.values()):
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", f'<worksheet xmlns="{ns}"><sheetData>{rows}</sheetData></worksheet>')


def test_untidy_workbooks_keep_their_values(spark, scratch_dir):
    # Made-up lines: error cells, three forms of dates, cells without a reference, columns that are missing.
    names = ["Row ID", "Order Date", "Ship Date", "Customer ID", "Customer Name", "Segment", "City", "State", "Country",
             "Sales", "Loaded At"]
    header = "".join(f'<c t="inlineStr"><is><t>{n}</t></is></c>' for n in names)
    error = '<c t="e"><v>#N/A</v></c>'
    place = '<c t="inlineStr"><is><t>x</t></is></c>' * 6

    def text(value):
        return f'<c t="inlineStr"><is><t>{value}</t></is></c>'

    rows = [f'<c><v>1</v></c><c><v>45292.5</v></c><c t="d"><v>2024-01-04T11:00:00</v></c>{place}{error}<c><v>45300</v></c>',
            f'<c><v>2</v></c>{text("01/02/2024 10:00:00")}{error}{place}<c><v>7.5</v></c>{text("01/09/2024 00:00:00.25")}']
    orders = f"<row>{header}</row>" + "".join(f"<row>{r}</row>" for r in rows)
    path = os.path.join(scratch_dir, "book.xlsx")
    _minimal_workbook(path, {"Orders": orders, "Returns": "<row/>", "People": "<row/>"})
    lines = warehouse.orders_from_workbooks(spark, scratch_dir, "untidy_books", "%m/%d/%Y %H:%M:%S")
    assert "sub_category" not in lines.columns
    got = {r.row_id: (r.order_date, r.ship_date, r.lead_time_days, r.sales, r.loaded_at.microsecond) for r in lines.collect()}
    assert got == {1: (dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 4, 11), 2, None, 0),
                   2: (dt.datetime(2024, 1, 2, 10), None, None, 7.5, 250_000)}
    status = {r.table: r.status for r in spark.table("untidy_books.workbook_dimensions").collect()}
    assert status == {"dim_product": "skipped_empty", "dim_customer": "loaded", "dim_people": "loaded"}
    _minimal_workbook(path, {"Orders": orders.replace("01/02/2024", "2024-01-02"), "Returns": "<row/>", "People": "<row/>"})
    with pytest.raises(Exception, match="does not match format"):
        warehouse.orders_from_workbooks(spark, scratch_dir, "untidy_books", "%m/%d/%Y %H:%M:%S")

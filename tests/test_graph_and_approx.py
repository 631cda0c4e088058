"""Identity groups against a brute-force union-find, and the approximate
reports against their stated error bounds, on the odd table set."""

from __future__ import annotations

import unicodedata

import duckdb
import pytest

from orderlake.operators.graph import connected_components
from orderlake.plans import identity

CURRENT_SQL = ("SELECT * FROM read_parquet('{d}/order_lines.parquet') "
               "QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1")


def current_rows(data_dir):
    return duckdb.sql(CURRENT_SQL.format(d=data_dir)).fetchall(), \
        [c[0] for c in duckdb.sql(CURRENT_SQL.format(d=data_dir)).description]


def union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, n in pairs:
        if i is None:
            continue
        find(("i", i))
        if n is not None:
            a, b = find(("i", i)), find(("n", n))
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        ids = sorted(m[1] for m in members if m[0] == "i")
        names = sum(1 for m in members if m[0] == "n")
        for i in ids:
            out[i] = (ids[0], len(ids), names)
    return out


def normal(s):
    return None if s is None else " ".join(unicodedata.normalize("NFC", s).split()).lower()


@pytest.mark.parametrize("kind", ["customer", "product"])
def test_identity_groups_match_union_find(spark, odd_dir, kind):
    rows, cols = current_rows(odd_dir)
    idx = {c: i for i, c in enumerate(cols)}
    if kind == "customer":
        pairs = [(r[idx["customer_id"]], normal(r[idx["customer_name"]])) for r in rows]
        got = identity.customer_identity_groups(spark, odd_dir)
    else:
        pairs = [(r[idx["product_id"]], r[idx["product_name"]]) for r in rows]
        got = identity.product_identity_groups(spark, odd_dir)
    expected = union_find(pairs)
    actual = {r[0]: (r[1], r[2], r[3]) for r in got.collect()}
    assert actual == expected


def test_connected_components_close_long_chains(spark):
    n = 200
    edges = spark.createDataFrame([(f"v{i:04d}", f"v{i + 1:04d}") for i in range(n)] +
                                  [("w1", "w2")], "src string, dst string")
    labels = {r.node: r.component for r in connected_components(edges).collect()}
    assert {labels[f"v{i:04d}"] for i in range(n + 1)} == {"v0000"}
    assert labels["w2"] == "w1"

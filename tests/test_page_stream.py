"""Pages that change between polls; their contents are made up for the test."""

from __future__ import annotations

import os

from orderlake.streaming.pages import follow_pages


def test_each_page_version_lands_once(spark, scratch_dir):
    pages = {"a": ["1", "1", "2", "1", "1"], "b": ["x", None, "x", "y", "y"], "c": [None, "é\r\n", "é\r\n", "", ""]}
    urls = [f"file://{scratch_dir}/{name}" for name in [*pages, "never"]]
    for poll in range(5):
        for name, bodies in pages.items():
            path = os.path.join(scratch_dir, name)
            if bodies[poll] is not None:
                with open(path, "w", encoding="utf-8", newline="") as f:
                    f.write(bodies[poll])
            elif os.path.exists(path):
                os.rename(path, path + ".away")
        # Every poll is a run of its own, which goes on where the one before stopped.
        found = follow_pages(spark, urls, f"{scratch_dir}/versions", f"{scratch_dir}/checkpoint", retries=0)
    assert {(os.path.basename(r.source_url), r.version, r.body) for r in found.collect()} == {
        ("a", 1, "1"), ("a", 2, "2"), ("a", 3, "1"), ("b", 1, "x"), ("b", 2, "y"), ("c", 1, "é\r\n"), ("c", 2, "")}

"""Partition-parallel lookups with the urllib-based fetch, over file:// links."""

from __future__ import annotations

import json
import os

from cohortlens.sources.lookup import http_fetch, lookup_to_table


def test_lookup_records_bodies_and_failures(spark, scratch):
    folder = os.path.join(scratch, "profiles")
    os.makedirs(folder)
    urls = []
    for i in range(6):
        path = os.path.join(folder, f"p{i}.json")
        with open(path, "w") as f:
            json.dump({"public_identifier": f"p{i}"}, f)
        urls.append(f"file://{path}")
    missing = f"file://{folder}/missing.json"
    roster = spark.createDataFrame(
        [(i, "Cohort 1", u) for i, u in enumerate(urls + [urls[0], missing, "", None])],
        "roster_seq long, cohort_label string, profile_url string")
    out = lookup_to_table(spark, roster, http_fetch(timeout=5), os.path.join(scratch, "lookups"),
                          partitions=3)
    rows = {r.url: r for r in out.collect()}
    assert set(rows) == set(urls) | {missing}          # each distinct non-blank link once
    for u in urls:
        assert json.loads(rows[u].body)["public_identifier"] == os.path.basename(u)[:-5]
        assert rows[u].error is None and rows[u].fetched_at is not None
    assert rows[missing].body is None and rows[missing].error

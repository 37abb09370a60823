"""Pulls that are interrupted and go on, and lookups that read a small part of a table."""

import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fanforge.plans import lookups
from fanforge.sources import pulls, tables


def test_an_interrupted_pull_goes_on(spark):
    """A made-up service: pull "a" has 7 pages and more after an empty one, pull "b" none; one request fails at first."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def service(broken):
        def fetch(source, batch, offset, limit):
            if broken and offset == 40:
                raise OSError("service unavailable")
            with open(f"{folder}/asked-{batch}-{offset}", "a") as file:
                file.write("x")
            return json.dumps({"users": [{"id": offset}] * limit if batch == "a" and offset != 70 else []})
        return pulls.by_request(fetch)

    asked = spark.createDataFrame([("api", "a"), ("api", "b"), ("api", "a")], "source string, batch_id string")
    root = f"{folder}/pull"
    with pytest.raises(Exception, match="service unavailable"):
        pulls.pull_pages(spark, asked, service(broken=True), root, wave=2)
    landed = {f for f in os.listdir(folder) if f.startswith("asked")}
    assert {"asked-a-0", "asked-a-10", "asked-b-0"} <= landed
    before = {(r.batch_id, r.page_offset) for r in spark.read.parquet(f"{root}/pages").collect()}
    for _ in range(2):  # a finished pull asks for nothing more
        got = pulls.pull_pages(spark, asked, service(broken=False), root, wave=2).collect()
        assert Counter((r.batch_id, r.page_offset, r.user_count) for r in got) == Counter(
            [("a", offset, 10) for offset in range(0, 70, 10)] + [("a", 70, 0), ("b", 0, 0)])
    assert before and all(os.path.getsize(f"{folder}/asked-{batch}-{offset}") == 1 for batch, offset in before)


def test_lookups_skip_most_rows(spark, sf001):
    written = lookups.write_lookup_tables(spark, sf001, f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/tables")
    stored = tables.activity(spark, sf001)
    assert written["activity"].exceptAll(stored).isEmpty() and written["activity"].count() == stored.count()

    def rows_read(wanted):
        found = written["activity"].where(F.col("customer_id") == wanted)
        plan = found._jdf.queryExecution().executedPlan()
        rows = plan.executeCollect()
        scan = plan
        while scan.children().size():
            scan = scan.children().head()
        return len(rows), scan.metrics().apply("numOutputRows").value()

    held, read = rows_read("user-2")
    assert held == stored.where("customer_id = 'user-2'").count() > 0 and read <= 3 * 2_000 < stored.count() / 2
    assert rows_read("zzz") == (0, 0)

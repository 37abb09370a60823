"""Erased customers leave no record behind, and all other records stay as they are."""

import json
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from fanforge.operators import erasure as E
from fanforge.plans import erasure, loads
from fanforge.sources import tables


def test_erasing_twice_finds_nothing_more(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = {(r.customer_id, r.table_name): r.records for r in erasure.write_without_customers(spark, sf001, f"{root}/once").collect()}
    assert len(counts) == 20 and all(sum(n for (_, t), n in counts.items() if t == name) > 0 for _, name in counts)
    again = erasure.write_without_customers(spark, f"{root}/once", f"{root}/twice").collect()
    assert len(again) == 20 and all(r.records == 0 for r in again)

    def users(folder):
        return Counter((r.page_id, user) for r in tables.customer_pages(spark, folder).collect()
                       for user in map(json.dumps, json.loads(r.payload).get("users") or []))

    before, after = users(sf001), users(f"{root}/once")
    gone = before - after
    assert not after - before and {f"user-{json.loads(u)['id']}" for _, u in gone} <= set(erasure.REQUESTED)
    assert sum(gone.values()) == sum(n for (_, table), n in counts.items() if table == "customer_pages")
    orders = [loads.extract_xml_orders(spark, folder).drop("pos") for folder in (sf001, f"{root}/once")]
    kept = orders[0].where(~F.coalesce(F.col("customer_external_id").isin(*erasure.REQUESTED), F.lit(False)))
    assert sorted(map(str, kept.collect())) == sorted(map(str, orders[1].collect()))


def test_text_around_erased_records_stays():
    """Made-up page and document."""
    page = '{"total": 3, "users" : [ {"id": 1, "n": "],"} , {"id": 2.50},{"id":3} ], "skip": 0}'
    assert E.cut_users(page, [True, False, False]) == '{"total": 3, "users" : [ {"id": 2.50}, {"id":3}], "skip": 0}'
    assert json.loads(E.cut_users(page, [True] * 3)) == {"total": 3, "users": [], "skip": 0}
    tag = "customer_external_id"
    text = (f"<orders><!-- é --><order><{tag}> a&#49; </{tag}></order >\n<g><order><{tag}>a1</{tag}><x/></order></g>"
            f"<order><{tag}/><{tag}>a1</{tag}></order><order><y><{tag}>a1</{tag}></y></order><order/></orders>")
    left = f"<orders><!-- é -->\n<g></g><order><{tag}/><{tag}>a1</{tag}></order><order><y><{tag}>a1</{tag}></y></order><order/></orders>"
    assert E.OrderEraser(text, frozenset(["a1"])).erase() == (["a1", "a1"], left)
    assert E.OrderEraser("<orders>a1", frozenset(["a1"])).erase() == ([], None)
    assert E.OrderEraser("<orders>a12", frozenset(["a1"])).erase() == ([], "<orders>a12")

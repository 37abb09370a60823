"""Customer versions, score changes by load and retried rejects against plain versions."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fanforge.operators import history, orders, scoring
from fanforge.plans import history as plans
from fanforge.plans import jobs
from fanforge.sources import tables
from fanforge.sources.rates import currency_rates

from .conftest import data_root

STATE = ", ".join(f"{c} string" for c in history.VERSIONED[:-1]) + ", dob date"


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def some_states():
    """Made-up customers: one unchanged, one that returns to earlier values, one new, one with nulls."""
    a, b, none = ("A", "X", "a@x.test", "France", "s", "c", "1", None), ("A", "X", "b@x.test", "France", "s", "c", "1", None), (None,) * 8
    stored = [("same", *a), ("back", *a), ("nulls", *none), ("absent", *b)]
    records = [("same", "b1", 1, *a), ("back", "b1", 1, *a), ("back", "b1", 2, *b), ("back", "b2", 1, *a), ("new", "b2", 1, *b),
               ("new", "b3", 7, *a), ("new", "b3", 9, *b), ("nulls", "b1", 1, *none), ("nulls", "b3", 1, *a)]
    return stored, records


def test_versions_join_equal_states(spark):
    stored, records = some_states()
    got = history.customer_versions(spark.createDataFrame(stored, f"customer_id string, {STATE}"),
                                    spark.createDataFrame(records, f"customer_id string, batch_id string, seq int, {STATE}"))
    want = []
    for customer in {r[0] for r in stored + records}:
        chain = [(None, r[1:]) for r in stored if r[0] == customer]
        for batch in ("b1", "b2", "b3"):
            states = sorted((r[2], r) for r in records if r[0] == customer and r[1] == batch)
            if states and (not chain or chain[-1][1] != states[-1][1][3:]):
                chain.append((batch, states[-1][1][3:]))
        ends = [batch for batch, _ in chain[1:]] + [None]
        want += [(customer, i + 1, batch, end, *state) for i, ((batch, state), end) in enumerate(zip(chain, ends))]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_every_customer_has_one_current_version(spark, small):
    versions = plans.customer_version_history(spark, small).persist()
    customers = {r.customer_id for r in jobs.run_load_customer_pages(spark, small).select("customer_id").collect()}
    assert sorted(r.customer_id for r in versions.where("to_batch is null").collect()) == sorted(customers)
    versions.unpersist()


def test_score_changes_equal_scores_before_and_after_each_load(spark, small):
    """The plain version runs every load by itself and scores all customers after each."""
    store = jobs.seeded_store(spark, small, "by-load")

    def cents():
        scores = scoring.customer_fan_scores(store.customers(), store.activity(), currency_rates(spark), jobs.NOW)
        return {r.customer_id: r.fan_score for r in scores.select("customer_id", "fan_score").collect()}

    before, want = cents(), []
    for kind, name, load in (("customers", "customer_pages", jobs.load_customer_pages), ("feed", "order_records", jobs.load_order_feed),
                             ("xml", "order_xml", jobs.load_order_xml)):
        table = tables.read_table(spark, small, name)
        for batch, in sorted(table.select("batch_id").distinct().collect()):
            load(store, table.where(F.col("batch_id") == batch))
            after = cents()
            both = [(before[c], after[c]) for c in before]
            fans, were = {c for c, s in after.items() if s >= 60}, {c for c, s in before.items() if s >= 60}
            want.append((kind, batch, len(after) - len(before), sum(a < b for a, b in both), sum(a > b for a, b in both),
                         len(fans - were), len(were - fans), len(fans)))
            before = after
    got = [tuple(r) for r in plans.fan_score_changes_by_load(spark, small).collect()]
    assert sorted(got) == sorted(want)
    assert sum(r[3] + r[4] for r in want) > 0


def test_a_reject_leaves_once_also_after_a_failure(spark, small, monkeypatch):
    feed = tables.order_records(spark, small)
    store = jobs.seeded_store(spark, small, "retry")
    jobs.load_order_feed(store, feed)
    held = {r.order_id for r in store.activity().select("order_id").collect()}
    first = {(r.batch_id, r.file_name, r.pos): r.reason
             for r in orders.classify_orders(orders.feed_records(feed), tables.customers(spark, small), jobs.NOW).collect()}
    jobs.load_customer_pages(store, tables.customer_pages(spark, small))
    want = {}
    for r in sorted(orders.classify_orders(orders.feed_records(feed), store.customers(), jobs.RETRY_NOW).collect(),
                    key=lambda r: (r.received_at, r.file_name, r.pos, r.batch_id)):
        reason = first[r.batch_id, r.file_name, r.pos]
        if r.reason is None and reason and r.order_id not in held:
            want.setdefault(r.order_id, (r.order_id, r.customer_external_id, r.ts, r.amount_cents, reason))
    assert want

    write = store.write_batches

    def fail(name, df):
        if name == "resolved_rejects":
            raise OSError("made up for this test")
        write(name, df)

    monkeypatch.setattr(store, "write_batches", fail)
    with pytest.raises(OSError):
        jobs.retry_order_rejects(store, jobs.RETRY_NOW)
    monkeypatch.undo()
    got = jobs.retry_order_rejects(store, jobs.RETRY_NOW).select("order_id", "customer_id", "order_ts", "total_amount", "first_reason")
    assert sorted(map(tuple, got.collect())) == sorted(want.values())
    open_before = store.open_rejects(jobs.CONTEXT_ORDERS).count()
    assert jobs.retry_order_rejects(store, jobs.RETRY_NOW + dt.timedelta(days=1)).count() == 0
    assert store.open_rejects(jobs.CONTEXT_ORDERS).count() == open_before > 0
    # Loading the feed again brings back neither orders nor resolved rejects.
    jobs.load_order_feed(store, feed, customers=tables.customers(spark, small))
    assert store.open_rejects(jobs.CONTEXT_ORDERS).count() == open_before
    ids = [r.order_id for r in store.activity().select("order_id").collect()]
    assert len(ids) == len(set(ids)) == len(held) + len(want)


def test_merged_accounts_stay_merged_in_the_written_tables(spark, small):
    store = jobs.seeded_store(spark, small, "accounts")
    merged, redirects = jobs.merge_customer_accounts(store, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    gone = {r.customer_id for r in redirects.collect()}
    assert gone and merged.customers().count() == store.customers().count() - len(gone)
    assert merged.activity().count() == store.activity().count()
    assert not gone & {r.customer_id for r in merged.activity().select("customer_id").distinct().collect()}

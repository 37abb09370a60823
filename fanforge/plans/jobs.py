"""Load and refresh jobs that write the layered tables.

Each job lands its input before parsing it, parses from the landed table,
writes its side outputs (rejects) and its main output into the batch's own
partitions or a new snapshot, and reads the result back from storage. All
writes are replace-in-place per batch or per load, so running a job again on
the same batches, or after a failure, leaves the tables as one clean run.

The ``(spark, data_dir)`` functions at the end run each job into a fresh
store below the session's ``spark.checkpoint.dir``, seeded with the stored
customer and activity tables of ``data_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanforge.config import DEFAULT_SCORE, ScoreConfig, utc
from fanforge.operators import accounts as A
from fanforge.operators import customers as C
from fanforge.operators import identity as I
from fanforge.operators import orders as O
from fanforge.operators import scoring as S
from fanforge.plans import models, scoring
from fanforge.session import new_run_root
from fanforge.sources import pages as PG
from fanforge.sources import tables
from fanforge.sources import xml as X
from fanforge.sources.rates import currency_rates
from fanforge.sources.store import LayeredStore

NOW = utc(2026, 2, 1)
RETRY_NOW = utc(2026, 3, 1)
CONTEXT_CUSTOMERS = C.REJECT_CONTEXT_CUSTOMERS
CONTEXT_ORDERS = O.REJECT_CONTEXT_ORDERS


def _batches(df: DataFrame) -> list[str]:
    """The batch ids present in an input (a handful of values, not data)."""
    return sorted(r[0] for r in df.select("batch_id").distinct().collect())


def create_layered_tables(store: LayeredStore, as_of: dt.datetime = NOW,
                          config: ScoreConfig = DEFAULT_SCORE) -> dict[str, DataFrame]:
    """Create absent tables, load the currency rates, and register every table,
    both published marts and the two live mart views by name.

    The views ``v_customer_fan_score`` and ``v_fanbase_by_country`` are lazy:
    they recompute from the current customer and activity tables when read.
    """
    store.create_tables()
    store.replace("currency_rates", currency_rates(store.spark))
    store.register_views()
    rates = store.table("currency_rates")
    live = S.customer_fan_scores(store.customers(), store.activity(), rates, as_of, config)
    live.createOrReplaceTempView("v_customer_fan_score")
    fanbase = S.fanbase_by_country(live, config)
    fanbase.createOrReplaceTempView("v_fanbase_by_country")
    return {"v_customer_fan_score": live, "v_fanbase_by_country": fanbase}


class RejectedRecords(ValueError):
    """Raised by a load run with ``on_error="raise"`` when some record would be quarantined."""


def _check_on_error(rejects: DataFrame, on_error: str) -> None:
    """With ``on_error="raise"``, fail before any core write if a record is rejected."""
    if on_error not in ("quarantine", "raise"):
        raise ValueError("on_error must be 'quarantine' or 'raise'")
    if on_error == "raise":
        first = rejects.select("reason", "natural_key").limit(1).collect()
        if first:
            raise RejectedRecords(f"rejected record: {first[0]['reason']} ({first[0]['natural_key']})")


def _rejects(df: DataFrame, context: str, coords: tuple[str, ...], payload) -> DataFrame:
    return df.select(
        "id", F.to_json(F.struct(*coords), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("source_ref"), "natural_key", "reason",
        payload.alias("payload"), "rejected_at", F.lit(context).alias("context"), "batch_id")


# --- customers ------------------------------------------------------------------------

def land_customer_pages(store: LayeredStore, pages: DataFrame, batches: list[str] | None = None) -> DataFrame:
    """Add each batch's pages to its landing partition; return the batches' landed rows."""
    batches = _batches(pages) if batches is None else batches
    held = store.batches("customers_raw", batches)
    new = pages.select(*held.columns).join(held.select("batch_id", "page_id"), ["batch_id", "page_id"], "left_anti")
    store.write_batches("customers_raw", PG.landing_pages(held.unionByName(new)))
    return store.batches("customers_raw", batches)


def load_customer_pages(store: LayeredStore, pages: DataFrame, now: dt.datetime = NOW,
                        on_error: str = "quarantine") -> DataFrame:
    """Land, clean, quarantine and upsert one load of customer pages.

    The load's id is its largest batch id; its base is the newest snapshot of
    an earlier load (or the seed), so a rerun gives the same snapshot, and one
    after further pages of a batch arrived gives that of the whole batch.
    Returns the new customer table as written. With ``on_error="raise"`` a
    rejected record fails the load after landing and before any core write.
    """
    batches = _batches(pages)
    if not batches:
        return store.customers()
    landed = land_customer_pages(store, pages, batches)
    base = store.customers(before=batches[0])
    users = PG.explode_customer_pages(PG.pages_until_empty(landed, unique=True))
    cleaned = C.clean_customers(PG.flatten_customers(users)).persist(StorageLevel.MEMORY_AND_DISK)
    table, rejects, held = C.upsert_with_rejects(base, cleaned, now)
    try:
        _check_on_error(rejects, on_error)
        store.add_to_batches("load_rejects", _rejects(C.with_user_records(rejects, users), CONTEXT_CUSTOMERS,
                                                      ("source", "page_offset", "pos"), F.col("payload")), batches, "id")
        return store.write_customers(batches[-1], table)
    finally:
        for df in (cleaned, *held):
            df.unpersist()


# --- orders -----------------------------------------------------------------------------

def _insert_and_reject(store: LayeredStore, records: DataFrame, batches: list[str], customers: DataFrame,
                       now: dt.datetime, coords: tuple[str, ...], ref: tuple[str, ...],
                       more_rejects: DataFrame | None = None, on_error: str = "quarantine") -> DataFrame:
    """Classify, then add all rejects to their batches, then the new orders.

    Rejects are stored before any order, and neither is ever removed. So a run
    repeated after a failure, or after later loads, ends with the same tables.
    """
    stored = store.activity()
    classified = O.classify_orders(records, customers, now)
    settled = O.settle_orders(classified, stored).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = _rejects(O.order_rejects(classified, stored, now, CONTEXT_ORDERS, coords, settled, ("received_at",)),
                           CONTEXT_ORDERS, ("received_at", *ref), F.col("payload"))
        if more_rejects is not None:
            rejects = rejects.unionByName(more_rejects)
        _check_on_error(rejects, on_error)
        store.add_to_batches("load_rejects", rejects, batches, "id")
        inserted = O.new_orders(classified, stored, now, settled=settled).sortWithinPartitions(
            "batch_id", "customer_id", "order_ts")
        store.add_to_batches("order_activity", inserted, batches, "order_id")
    finally:
        settled.unpersist()
    return store.loaded_activity(batches)


def load_order_feed(store: LayeredStore, records: DataFrame, now: dt.datetime = NOW,
                    customers: DataFrame | None = None, on_error: str = "quarantine") -> DataFrame:
    """Validate the feed, write rejects, append new orders per batch; return them.

    Stored orders are the seed plus every loaded batch, so a replay adds nothing
    and a second delivery of a batch adds what is new in it.
    """
    feed = O.feed_records(records)
    batches = _batches(feed)
    customers = store.customers() if customers is None else customers
    return _insert_and_reject(store, feed, batches, customers, now,
                              ("batch_id", "file_name", "pos"), ("file_name", "pos"), on_error=on_error)


def land_order_documents(store: LayeredStore, docs: DataFrame) -> DataFrame:
    """Add each batch's distinct documents to its landing partition before parsing."""
    batches = _batches(docs)
    held = store.batches("orders_activity_raw", batches)
    new = docs.select(*held.columns).join(held.select("batch_id", "doc_id"), ["batch_id", "doc_id"], "left_anti")
    store.write_batches("orders_activity_raw", X.landing_documents(held.unionByName(new)))
    return store.batches("orders_activity_raw", batches)


def load_order_xml(store: LayeredStore, docs: DataFrame, now: dt.datetime = NOW,
                   customers: DataFrame | None = None, on_error: str = "quarantine") -> DataFrame:
    """Land documents, quarantine malformed ones whole, then validate, reject
    and insert their orders as the feed load does; return the new orders."""
    batches = _batches(docs)
    parsed = X.parse_documents(X.distinct_documents(land_order_documents(store, docs))).persist(StorageLevel.MEMORY_AND_DISK)
    bad = X.malformed_documents(parsed).select(
        O.reject_id(F.lit(CONTEXT_ORDERS), F.col("batch_id"), F.col("doc_id"), F.lit("malformed_document")).alias("id"),
        "batch_id", "file_name", "doc_id", F.col("file_name").alias("natural_key"),
        F.lit("malformed_document").alias("reason"), "payload", F.lit(now).cast("timestamp").alias("rejected_at"))
    customers = store.customers() if customers is None else customers
    try:
        return _insert_and_reject(
            store, X.parsed_records(parsed), batches, customers, now, ("batch_id", "doc_id", "pos"), ("doc_id", "pos"),
            _rejects(bad, CONTEXT_ORDERS, ("file_name", "doc_id"), F.col("payload")), on_error)
    finally:
        parsed.unpersist()


def retry_order_rejects(store: LayeredStore, now: dt.datetime, customers: DataFrame | None = None) -> DataFrame:
    """Validate open order rejects again, and insert those that are valid by now.

    Of several rejects with one order id the first in source order is inserted, unless the id
    is stored already. Orders are written first, into a partition of this retry, then the
    resolved rejects. A run repeated after a failure between the two writes the same orders
    again; once both are written, a reject is never tried again. Returns the orders that
    this retry inserted, with the reason they were first rejected for.
    """
    batch = f"retry-{now.astimezone(dt.timezone.utc):%Y%m%dT%H%M%S}"
    customers = store.customers() if customers is None else customers
    stored = store.activity(except_batch=batch)
    tried = O.classify_orders(O.rejected_as_records(store.open_rejects(CONTEXT_ORDERS)), customers, now)
    valid = tried.where(F.col("reason").isNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        inserted = O.new_orders(valid, stored, now, carry=("id", "first_reason")).withColumn("batch_id", F.lit(batch))
        store.write_batches("order_activity", inserted)
        resolved = valid.join(inserted.select("id", F.lit(True).alias("_in")), "id", "left").select(
            "id", "order_id", "first_reason", F.coalesce("_in", F.lit(False)).alias("inserted"),
            F.lit(now).cast("timestamp").alias("resolved_at"), F.lit(batch).alias("batch_id"))
        store.write_batches("resolved_rejects", resolved)
    finally:
        valid.unpersist()
    reasons = store.batches("resolved_rejects", [batch]).where("inserted").select("order_id", "first_reason")
    return store.loaded_activity([batch]).join(reasons, "order_id")


# --- accounts -------------------------------------------------------------------------------

def merge_customer_accounts(store: LayeredStore, root: str) -> tuple[LayeredStore, DataFrame]:
    """Merge the probable duplicate accounts of each person into new tables below ``root``.

    Returns a store over the merged customers and activity, and the redirect table,
    which names the kept account of every merged one. The given store is not changed.
    """
    clusters = I.customer_identity_clusters(store.customers())
    written = {name: f"{root.rstrip('/')}/{name}" for name in ("account_redirects", "customer", "order_activity")}
    A.account_redirects(I.customer_merge_candidates(clusters, store.activity())).write.parquet(written["account_redirects"])
    redirects = store.spark.read.parquet(written["account_redirects"])
    A.merged_customers(store.customers(), redirects).write.parquet(written["customer"])
    A.merged_activity(store.activity(), redirects).write.parquet(written["order_activity"])
    return LayeredStore(store.spark, f"{root.rstrip('/')}/loads", written["customer"], written["order_activity"]), redirects


# --- marts ----------------------------------------------------------------------------------

def refresh_marts(store: LayeredStore, as_of: dt.datetime = NOW, config: ScoreConfig = DEFAULT_SCORE,
                  customers: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Score every customer as of ``as_of``, summarise by country, publish both
    marts together; return (fan scores, fanbase) as published."""
    customers = store.customers() if customers is None else customers
    scores = S.customer_fan_scores(customers, store.activity(), currency_rates(store.spark), as_of, config)
    run = store.new_publication(as_of)
    written = store.write_mart("customer_fan_score", run, scores)
    fanbase = store.write_mart("fanbase_by_country", run, S.fanbase_by_country(written, config, ordered=False))
    store.publish(run)
    return written, fanbase


def daily_refresh(store: LayeredStore, pages: DataFrame, records: DataFrame, docs: DataFrame,
                  now: dt.datetime = NOW, config: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Customers, then the order feed, then XML documents, then the marts.

    Orders are checked against the customer table the customer load wrote; an
    order id the feed inserted counts as stored for the XML load. Returns the
    published fan scores.
    """
    customers = load_customer_pages(store, pages, now)
    load_order_feed(store, records, now, customers)
    load_order_xml(store, docs, now, customers)
    scores, _ = refresh_marts(store, now, config, customers)
    return scores


# --- ready-to-run over a data folder ------------------------------------------------------------

def seeded_store(spark: SparkSession, data_dir: str, name: str) -> LayeredStore:
    """A fresh store below the checkpoint folder, seeded with the stored tables of ``data_dir``."""
    d = data_dir.rstrip("/")
    return LayeredStore(spark, new_run_root(spark, name), f"{d}/customer_snapshot.parquet",
                        f"{d}/order_activity.parquet")


def run_land_customer_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    store = seeded_store(spark, data_dir, "land_customer_pages")
    return land_customer_pages(store, tables.customer_pages(spark, data_dir)).select(
        "source", "batch_id", "page_offset", "ingested_at", "payload")


def run_land_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    store = seeded_store(spark, data_dir, "land_order_documents")
    return land_order_documents(store, tables.order_xml(spark, data_dir)).select(
        "batch_id", "file_name", "received_at", "payload")


def run_create_layered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables of a fresh store and list what is queryable by name, with row counts."""
    store = seeded_store(spark, data_dir, "create_layered_tables")
    views = create_layered_tables(store)
    names = ["customers_raw", "orders_activity_raw", "customer", "order_activity", "load_rejects",
             "currency_rates", "customer_fan_score", "fanbase_by_country", *views]
    parts = [spark.table(n).select(F.lit(n).alias("name"), F.lit(1).alias("_one")) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    counts = out.groupBy("name").agg(F.count("_one").alias("rows"))
    every = spark.createDataFrame([(n,) for n in names], "name string")
    return every.join(counts, "name", "left").select("name", F.coalesce("rows", F.lit(0)).alias("rows"))


def run_load_customer_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    store = seeded_store(spark, data_dir, "load_customer_pages")
    return load_customer_pages(store, tables.customer_pages(spark, data_dir, spread_scan=False))


def run_load_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    store = seeded_store(spark, data_dir, "load_order_feed")
    return load_order_feed(store, tables.order_records(spark, data_dir, spread_scan=False),
                           customers=tables.customers(spark, data_dir))


def run_load_order_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    store = seeded_store(spark, data_dir, "load_order_xml")
    return load_order_xml(store, tables.order_xml(spark, data_dir), customers=tables.customers(spark, data_dir))


def run_refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    store = seeded_store(spark, data_dir, "refresh_marts")
    return refresh_marts(store)[1]


def run_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    store = seeded_store(spark, data_dir, "daily_refresh")
    return daily_refresh(store, tables.customer_pages(spark, data_dir, spread_scan=False),
                         tables.order_records(spark, data_dir, spread_scan=False), tables.order_xml(spark, data_dir))


def run_retry_order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, then the customer pages, then retry the feed's rejects a month later."""
    store = seeded_store(spark, data_dir, "retry_order_rejects")
    load_order_feed(store, tables.order_records(spark, data_dir, spread_scan=False))
    load_customer_pages(store, tables.customer_pages(spark, data_dir, spread_scan=False))
    return retry_order_rejects(store, RETRY_NOW)


def run_merge_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the accounts of each person and score every person on the pooled activity."""
    store = seeded_store(spark, data_dir, "accounts")
    merged, redirects = merge_customer_accounts(store, new_run_root(spark, "merge_customer_accounts"))
    scores = S.customer_fan_scores(merged.customers(), merged.activity(), currency_rates(spark), NOW)
    return A.merged_persons(scores, merged.activity(), redirects)


# --- The same results as SQL statements (DuckDB) ---------------------------------------------------

LAND_CUSTOMER_PAGES_SQL = """SELECT source, batch_id, page_offset, ingested_at, payload FROM (
  SELECT source, batch_id, page_offset, payload,
         min(ingested_at) OVER (PARTITION BY source, batch_id, page_offset) AS ingested_at,
         row_number() OVER (PARTITION BY source, batch_id, page_offset ORDER BY page_id) AS k
  FROM customer_pages) WHERE k = 1"""

LAND_ORDER_DOCUMENTS_SQL = """SELECT batch_id, file_name, min(received_at) AS received_at, payload
FROM order_xml GROUP BY batch_id, file_name, payload"""

# The published country mart holds the rows of the fanbase view.
REFRESH_MARTS_SQL = scoring.FANBASE_BY_COUNTRY_SQL

# A fresh store over the stored tables: empty landing, reject and mart tables,
# six rates, and the stored customers and activity behind the live views.
CREATE_LAYERED_TABLES_SQL = f"""SELECT * FROM (VALUES
  ('customers_raw', 0), ('orders_activity_raw', 0), ('load_rejects', 0), ('currency_rates', 6),
  ('customer_fan_score', 0), ('fanbase_by_country', 0)) t(name, rows)
UNION ALL SELECT 'customer', count(*) FROM customer_snapshot
UNION ALL SELECT 'v_customer_fan_score', count(*) FROM customer_snapshot
UNION ALL SELECT 'order_activity', count(*) FROM order_activity
UNION ALL SELECT 'v_fanbase_by_country', count(*) FROM ({scoring.FANBASE_BY_COUNTRY_SQL})"""

# The scores of customers and activity once merged accounts are gone and their rows moved.
MERGE_CUSTOMER_ACCOUNTS_SQL = f"""WITH member AS ({models.CUSTOMER_MERGE_CANDIDATES_SQL}),
redirect AS (SELECT m.customer_id AS merged_id, k.customer_id AS kept_id
             FROM member m JOIN member k ON k.cluster_id = m.cluster_id AND k.keep AND NOT m.keep),
moved AS (SELECT a.* REPLACE (coalesce(kept_id, customer_id) AS customer_id)
          FROM order_activity a LEFT JOIN redirect ON merged_id = customer_id),
person AS (SELECT * FROM customer_snapshot WHERE customer_id NOT IN (SELECT merged_id FROM redirect)),
score AS (WITH order_activity AS (FROM moved), customer_snapshot AS (FROM person)
          SELECT * FROM ({scoring.CUSTOMER_FAN_SCORES_SQL}))
SELECT customer_id, country, 1 + (SELECT count(*) FROM redirect WHERE kept_id = score.customer_id) AS accounts,
       (SELECT count(*) FROM moved WHERE moved.customer_id = score.customer_id) AS activities,
       recency_days, freq_90d, engage_90d, monetary_usd_180, fan_score
FROM score"""

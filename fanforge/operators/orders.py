"""Order validation, first-record-wins inserts and rejects.

Raw order records (from the feed or from XML documents) carry eight texts.
``type_orders`` types them, ``classify_orders`` applies the validation rules
in their fixed order (the first failure is the reason), ``settle_orders``
decides what becomes of each record, ``insert_new_orders`` gives the first valid
record per order id that is not stored yet, and ``order_rejects`` builds the quarantine rows.

Source order decides which duplicate wins. Every record carries ``seq``, a
struct that sorts in source order (for the feed: received_at, file_name,
pos), and choices are made by it, never by partition order.

Shuffles: one join to the customer ids (the foreign-key check) and one
window on order_id; the hot customer is only a join key, so adaptive
execution splits its partition when it is skewed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanforge.config import ACTIVITY_TYPES
from fanforge.functions import parsing as P
from fanforge.functions.text import strip
from fanforge.sources.tables import ORDER_FIELDS

REJECT_CONTEXT_ORDERS = "orders_xml"
INSERTED, REJECTED = "inserted", "rejected"
INSERTED_COLUMNS = ("order_id", "customer_id", "order_ts", "activity_type", "channel", "items",
                    "total_amount", "currency", "created_at")


def _ts(value: dt.datetime) -> Column:
    if value.tzinfo is None:
        raise ValueError("now must be timezone-aware")
    return F.lit(value).cast("timestamp")


def strip_fields(records: DataFrame) -> DataFrame:
    """The eight order texts stripped of surrounding white space (null stays null)."""
    return records.select(*[c for c in records.columns if c not in ORDER_FIELDS],
                          *[strip(F.col(f)).alias(f) for f in ORDER_FIELDS])


def type_orders(records: DataFrame) -> DataFrame:
    """Add typed values: ts, ts_status, items_n, amount, out_of_range, amount_cents.

    Expects stripped texts (see :func:`strip_fields`).
    """
    ts, status = P.order_timestamp(F.col("order_ts"))
    items = P.items_value(F.col("items"))
    amount = P.amount_value(F.col("total_amount"))
    return records.select(
        "*", ts.alias("ts"), status.alias("ts_status"), items.alias("items_n"), amount.alias("amount"),
    ).select("*", P.measure_out_of_range(F.col("items_n"), F.col("amount")).alias("out_of_range")).select(
        "*", F.when(~F.col("out_of_range"), P.round_cents(F.col("amount"))).alias("amount_cents"))


def reason_of(now: dt.datetime, known_customer: Column) -> Column:
    """The first failing rule of a typed record, or null when it is valid.

    Rule order: missing_order_id, invalid_activity_type, invalid_order_ts,
    order_ts_without_offset, order_ts_in_future, purchase_invalid_amount_items,
    non_purchase_has_amount_items, measure_out_of_range, unknown_customer.
    Channel and currency are never checked.
    """
    oid, typ = F.col("order_id"), F.col("activity_type")
    items, amount = F.col("items_n"), F.col("amount")
    purchase = typ == "purchase"
    return (F.when(oid.isNull() | (oid == ""), F.lit("missing_order_id"))
            .when(typ.isNull() | ~typ.isin(*ACTIVITY_TYPES), F.lit("invalid_activity_type"))
            .when(F.col("ts_status") == P.TS_INVALID, F.lit("invalid_order_ts"))
            .when(F.col("ts_status") == P.TS_NO_OFFSET, F.lit("order_ts_without_offset"))
            .when(F.col("ts") > _ts(now), F.lit("order_ts_in_future"))
            .when(purchase & ((items < 1) | (amount < 0)), F.lit("purchase_invalid_amount_items"))
            .when(~purchase & ((items != 0) | (amount != 0)), F.lit("non_purchase_has_amount_items"))
            .when(F.col("out_of_range"), F.lit("measure_out_of_range"))
            .when(F.col("customer_external_id").isNotNull() & ~known_customer, F.lit("unknown_customer")))


def classify_orders(records: DataFrame, customers: DataFrame, now: dt.datetime) -> DataFrame:
    """Typed records with ``reason`` (null when valid), one row per input row.

    ``records`` holds the eight raw texts. The foreign-key check is a left join
    to the customer ids, which are unique; without an aggregate between them and
    the join, adaptive execution can split a customer with very many orders.
    """
    typed = type_orders(strip_fields(records))
    ids = customers.select(F.col("customer_id").alias("_cid")).withColumn("_known", F.lit(True))
    joined = typed.join(ids, typed["customer_external_id"] == ids["_cid"], "left")
    return joined.select(*typed.columns, reason_of(now, F.coalesce(F.col("_known"), F.lit(False))).alias("reason"))


def settle_orders(classified: DataFrame, stored: DataFrame) -> DataFrame:
    """Each record with its ``outcome`` in the load: inserted, rejected, or null if it is dropped silently.

    The earliest valid record of an order id that isn't stored is inserted, and later ones are
    dropped. So is an unknown_customer record whose id is stored or was inserted
    before it. Records meet once by order id, so they are read, typed and classified
    once for both outcomes; persist the result when both are written.
    """
    valid, unknown = F.col("reason").isNull(), F.col("reason") == "unknown_customer"
    # Other invalid records are rejected whatever their id, which many of them lack, so each has a key of its own.
    key = F.when(valid | unknown, F.concat(F.lit("="), "order_id")).otherwise(F.xxhash64("seq").cast("string"))
    # The first record of a key is its earliest valid one, if it has any.
    turn = Window.partitionBy("_key").orderBy(F.col("reason").isNotNull(), "seq")
    first = F.first(F.when(valid, F.col("seq"))).over(turn.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = classified.withColumn("_key", key).select("*", F.row_number().over(turn).alias("_place"), first.alias("_first_seq"))
    ids = stored.select(F.concat(F.lit("="), "order_id").alias("_key")).distinct().withColumn("_stored", F.lit(True))
    # Ids packed in files take many times their size in memory, so they are never broadcast.
    joined = placed.join(ids.hint("merge"), "_key", "left")
    held = F.coalesce("_stored", F.lit(False))
    shadowed = unknown & (held | F.coalesce(F.col("_first_seq") < F.col("seq"), F.lit(False)))
    outcome = F.when(valid & (F.col("_place") == 1) & ~held, INSERTED).when(~valid & ~shadowed, REJECTED)
    return joined.select(*classified.columns, outcome.alias("outcome"))


def new_orders(classified: DataFrame, stored: DataFrame, now: dt.datetime,
               carry: tuple[str, ...] = ("batch_id",), settled: DataFrame | None = None) -> DataFrame:
    """:func:`insert_new_orders` plus the ``carry`` columns of the record that
    was inserted (by default its batch, which the activity table is
    partitioned by)."""
    settled = settle_orders(classified, stored) if settled is None else settled
    return settled.where(F.col("outcome") == INSERTED).select(
        *carry,
        "order_id",
        F.col("customer_external_id").alias("customer_id"),
        F.col("ts").alias("order_ts"),
        "activity_type",
        "channel",
        F.col("items_n").cast("int").alias("items"),
        F.col("amount_cents").alias("total_amount"),
        "currency",
        _ts(now).alias("created_at"),
    )


def insert_new_orders(classified: DataFrame, stored: DataFrame, now: dt.datetime) -> DataFrame:
    """Rows to append to the activity table: the first valid record of each order
    id not already stored, typed as the table stores them.

    Later valid records of the same id vanish without a reject.
    """
    return new_orders(classified, stored, now, carry=()).select(*INSERTED_COLUMNS)


def fields_json() -> Column:
    """The eight stripped texts as a JSON object; null fields stay as JSON null."""
    return F.to_json(F.struct(*[F.col(f) for f in ORDER_FIELDS]), {"ignoreNullFields": "false"})


def reject_id(*parts: Column) -> Column:
    """A 64-bit id from the reject's natural coordinates, stable across replays."""
    return F.xxhash64(*parts)


def order_rejects(classified: DataFrame, stored: DataFrame, now: dt.datetime,
                  context: str = REJECT_CONTEXT_ORDERS, coords=("batch_id", "file_name", "pos"),
                  settled: DataFrame | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Quarantine rows for rejected records: context, natural key, reason,
    the eight texts as JSON and the rejection time.

    ``coords`` are the columns that place a record in its source; with
    the context and reason they make the stable id. ``carry`` names further
    columns to keep.
    """
    payload = fields_json()
    if settled is None:
        # Most records are valid and leave their texts behind here, so that few are shuffled and sorted with the rest.
        needed = dict.fromkeys((*coords, *carry, "seq", "order_id", "reason"))
        texts = F.when(F.col("reason").isNotNull(), payload)
        settled, payload = settle_orders(classified.select(*needed, texts.alias("payload")), stored), F.col("payload")
    return settled.where(F.col("outcome") == REJECTED).select(
        reject_id(F.lit(context), *[F.col(c) for c in coords], F.col("reason")).alias("id"),
        *coords, *carry,
        F.lit(context).alias("context"),
        F.col("order_id").alias("natural_key"),
        "reason",
        payload.alias("payload"),
        _ts(now).alias("rejected_at"),
    )


# Rules whose outcome depends on the stored customers or the time of the load.
RETRIED_REASONS = ("unknown_customer", "order_ts_in_future")
REJECTED_FIELDS = ", ".join(f"{f} string" for f in ORDER_FIELDS)
SOURCE_REF = "received_at timestamp, file_name string, doc_id long, pos int"


def rejected_as_records(rejects: DataFrame) -> DataFrame:
    """Stored order rejects that may have become valid, as records in source order again.

    Each keeps its reject's ``id`` and ``first_reason``.
    """
    retried = rejects.where(F.col("reason").isin(*RETRIED_REASONS))
    records = retried.select("id", "batch_id", F.col("reason").alias("first_reason"),
                             F.from_json("source_ref", SOURCE_REF).alias("_at"),
                             F.from_json("payload", REJECTED_FIELDS).alias("_fields"))
    return records.select("id", "batch_id", "first_reason",
                          F.struct("_at.received_at", "_at.file_name", "_at.doc_id", "_at.pos", "batch_id").alias("seq"), "_fields.*")


def feed_records(records: DataFrame) -> DataFrame:
    """Feed rows with copies removed and ``seq`` = (received_at, file_name, pos).

    Rows equal in (batch_id, file_name, pos) are copies of one record, equal
    in every column, so a distinct over the whole row removes them. That is a
    hash aggregate with partial combining; keeping one row per key with
    ``dropDuplicates`` would instead sort the whole feed.
    """
    distinct = records.distinct()
    return distinct.withColumn("seq", F.struct("received_at", "file_name", "pos"))

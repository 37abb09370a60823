"""Checks of stored tables against rules that plain files don't enforce, and of the form of delivered records."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanforge.config import ACTIVITY_TYPES


def audit_stored_tables(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Per rule: the rows it applies to, how many break it, and the smallest key of these.

    Activity is read once for the rules on single rows. Customer ids and emails are
    counted before they meet, so a customer with much activity is one row there.
    """
    purchase = F.coalesce(F.col("activity_type") == "purchase", F.lit(False))
    measures = (F.col("items"), F.col("total_amount"))
    rules = {  # rule: the rows it applies to, and those that break it
        "missing_order_id": (F.lit(True), F.col("order_id") == ""),
        "invalid_activity_type": (F.lit(True), ~F.coalesce(F.col("activity_type").isin(*ACTIVITY_TYPES), F.lit(False))),
        "order_ts_in_future": (F.lit(True), F.col("order_ts") > F.col("created_at")),
        "purchase_invalid_amount_items": (purchase, (measures[0] < 1) | (measures[1] < 0)),
        "non_purchase_has_amount_items": (~purchase, (measures[0] != 0) | (measures[1] != 0)),
    }
    single = activity.agg(*[F.struct(
        F.lit(rule).alias("rule"), F.count_if(applies).alias("checked"), F.count_if(applies & breaks).alias("violations"),
        F.min(F.when(applies & breaks, F.col("order_id"))).alias("example")).alias(rule) for rule, (applies, breaks) in rules.items()])

    def groups(rule: str, held: DataFrame, breaks) -> DataFrame:
        return held.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("checked"), F.coalesce(F.sum(F.when(breaks, F.col("n"))), F.lit(0)).alias("violations"),
                        F.min(F.when(breaks, F.col("first"))).alias("example")).select(F.lit(rule).alias("rule"), "*")

    emails = (customers.where(F.col("email").isNotNull()).groupBy(F.lower("email"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("customer_id").alias("first")))
    owners = (activity.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("n"), F.min("order_id").alias("first")))
    known = customers.select("customer_id", F.lit(True).alias("known")).distinct()
    return (single.select(F.inline(F.array(*rules)))
            .unionByName(groups("duplicate_email", emails, F.col("n") > 1))
            .unionByName(groups("unknown_customer", owners.join(known, "customer_id", "left"), F.col("known").isNull())))


TYPE_NAMES = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}


def fields_of(record: dict, above: str = "") -> Iterator[dict]:
    """Path and JSON type of every field, those of inner objects included."""
    for name, value in record.items():
        yield {"path": above + name, "type": TYPE_NAMES[type(value)]}
        if isinstance(value, dict):
            yield from fields_of(value, f"{above}{name}.")


def _fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        # An element that is no object has no fields.
        yield pa.array([list(fields_of(json.loads(text))) if text and text.startswith("{") else None for text in texts.to_pylist()],
                       pa.list_(pa.struct({"path": pa.string(), "type": pa.string()})))


def customer_field_drift(users: DataFrame) -> DataFrame:
    """Per batch, path and JSON type: how many user records have it, their share, and whether it is new.

    ``users`` holds ``batch_id`` and ``user_json``. Objects are entered at any depth, lists are not. A
    type is new in the first batch that has it at that path.
    """
    found = users.select("batch_id", F.arrow_udf(_fields, "array<struct<path:string,type:string>>")("user_json").alias("fields"))
    # A row without a path counts the records themselves, so records are parsed once.
    whole = F.array(F.struct(F.lit(None).cast("string").alias("path"), F.lit("object").alias("type")))
    counts = (found.where(F.col("fields").isNotNull()).select("batch_id", F.inline(F.concat(whole, "fields")))
              .groupBy("batch_id", "path", "type").agg(F.count(F.lit(1)).alias("records")))
    users_of_batch = F.max(F.when(F.col("path").isNull(), F.col("records"))).over(Window.partitionBy("batch_id"))
    first = F.min("batch_id").over(Window.partitionBy("path", "type"))
    return (counts.withColumn("share", F.col("records") / users_of_batch).where(F.col("path").isNotNull())
            .withColumn("is_new", F.col("batch_id") == first))

"""Landed customer pages: which pages count, one row per user, flat records.

A pull of the paged user service lands one row per page with the whole JSON
body. Pages are re-read here as a table: copies of a page count once, a pull
ends at its first empty page, and each user becomes a row that remembers its
place in the pull (``source, batch_id, page_offset, pos``), which fixes the
order in which records of one customer are applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_KEY = ("source", "batch_id", "page_offset")
USER_KEY = PAGE_KEY + ("pos",)

USER_SCHEMA = (
    "id string, firstName string, lastName string, email string, phone string, birthDate string, "
    "address struct<country:string, state:string, city:string, postalCode:string>"
)


def users_of(payload: Column) -> Column:
    """The ``users`` list of a page body, each element kept as its JSON text.

    A body without ``users``, or with a ``users`` that is not a list, or one
    that is not JSON at all, gives null.
    """
    return F.from_json(payload, "users array<string>")["users"]


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per (source, batch_id, page_offset): the copy landed first (lowest page_id).

    The aggregate carries only the page id; the payload of the kept copy is
    joined back, so page bodies are shuffled once.
    """
    first = pages.groupBy(*PAGE_KEY).agg(F.min("page_id").alias("page_id"))
    return pages.join(first, [*PAGE_KEY, "page_id"], "left_semi")


def pages_until_empty(pages: DataFrame, unique: bool = False) -> DataFrame:
    """Pages of each pull up to and including its first empty page.

    A page is empty when its body has no users list or an empty one. The
    cut-off offset is one aggregate per (source, batch_id), one row for each pull,
    and is broadcast to the pages: a shuffle by these keys would bring all pages
    of a pull, and the parsing of their users, into one task. ``unique=True``
    says the pages are already one row per (source, batch_id, page_offset), as
    landed pages are, and skips the copy removal.
    """
    counted = (pages if unique else distinct_pages(pages)).select(
        *PAGE_KEY, "page_id", "payload",
        F.coalesce(F.size(users_of(F.col("payload"))), F.lit(0)).cast("int").alias("user_count"),
        F.col("ingested_at"))
    cut = counted.groupBy("source", "batch_id").agg(
        F.min(F.when(F.col("user_count") == 0, F.col("page_offset"))).alias("_end"))
    return (counted.join(F.broadcast(cut), ["source", "batch_id"])
            .where(F.col("_end").isNull() | (F.col("page_offset") <= F.col("_end")))
            .drop("_end"))


def explode_customer_pages(kept_pages: DataFrame) -> DataFrame:
    """One row per element of each kept page's users list, with its 0-based position.

    Each element stays its JSON object text; a page without users gives no
    rows. Exploding is a narrow step: no shuffle.
    """
    return kept_pages.select(*PAGE_KEY, F.posexplode(users_of(F.col("payload"))).alias("pos", "user_json"))


def flatten_customers(users: DataFrame) -> DataFrame:
    """The raw customer record of each exploded user.

    ``customer_id`` is ``user-`` followed by the id as text (numbers in
    decimal, strings as given), null when the id is missing or null. Address
    fields come from the nested address and are null when it is absent. No
    value is cleaned here.
    """
    # In a step of its own the text is parsed once, not once for each field.
    u = F.col("_user")
    return users.select(*USER_KEY, F.from_json("user_json", USER_SCHEMA).alias("_user")).select(
        *USER_KEY,
        F.when(u["id"].isNotNull(), F.concat(F.lit("user-"), u["id"])).alias("customer_id"),
        u["firstName"].alias("first_name"),
        u["lastName"].alias("last_name"),
        u["email"].alias("email"),
        u["phone"].alias("phone"),
        u["birthDate"].alias("birth_date"),
        u["address"]["country"].alias("country"),
        u["address"]["state"].alias("state"),
        u["address"]["city"].alias("city"),
        u["address"]["postalCode"].alias("postcode"),
    )


def landing_pages(pages: DataFrame) -> DataFrame:
    """One landing row per (source, batch_id, page_offset): the payload of the
    copy with the lowest page_id, unchanged, and the earliest ingested_at of
    all copies. Nothing is parsed, so empty and error bodies are kept."""
    first = pages.groupBy(*PAGE_KEY).agg(F.min("page_id").alias("page_id"),
                                          F.min("ingested_at").alias("ingested_at"))
    return pages.select(*PAGE_KEY, "page_id", "payload").join(first, [*PAGE_KEY, "page_id"])


def fetch_pages(spark, fetch, source: str, batch_id: str, ingested_at, limit: int = 10,
                wave: int = 64) -> DataFrame:
    """Pull a paged service on the executors: the pages to land for one batch.

    ``fetch(offset, limit)`` returns the body of one page as text (for
    example by an HTTP GET with ``skip`` and ``limit``); an exception fails
    the job. Offsets 0, limit, 2 * limit, ... are fetched in waves of
    ``wave`` pages, one task per page, until a wave holds a page without
    users; the pages up to and including the first such page are returned.
    Each wave is checkpointed to the shared checkpoint folder as it is
    fetched, so a recomputation never calls the service twice for a page.
    The driver only sees one number per wave: the first empty offset.
    """
    from fanforge.session import checkpoint_root

    checkpoint_root(spark)

    def pull(batches):
        for pdf in batches:
            offsets = pdf["page_offset"].tolist()
            yield pdf.assign(payload=[fetch(int(o), limit) for o in offsets])

    waves, start, end = [], 0, None
    while end is None:
        offsets = spark.range(start, start + wave * limit, limit, numPartitions=wave).withColumnRenamed(
            "id", "page_offset")
        got = offsets.mapInPandas(pull, "page_offset long, payload string")
        got = got.withColumn("user_count", F.coalesce(F.size(users_of(F.col("payload"))), F.lit(0))).checkpoint()
        waves.append(got)
        end = got.where(F.col("user_count") == 0).agg(F.min("page_offset")).first()[0]
        start += wave * limit
    pages = waves[0]
    for w in waves[1:]:
        pages = pages.unionByName(w)
    return pages.where(F.col("page_offset") <= end).select(
        F.lit(source).alias("source"), F.lit(batch_id).alias("batch_id"), "page_offset",
        F.lit(limit).alias("page_limit"), F.lit(ingested_at).cast("timestamp").alias("ingested_at"), "payload")

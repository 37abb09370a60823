"""Customer records: cleaning, quarantine and the last-record-wins upsert.

Incoming users are cleaned with column expressions, records without a usable
id are set aside, and the rest are merged into the stored customer table:

* per customer the last record in source order replaces all nine attributes,
  nulls included; stored customers absent from the pull stay unchanged;
* ``created_at`` is kept for stored customers and set to ``now`` for new ones;
* ``updated_at`` moves to ``now`` only if some record differs, null-safely,
  from the value held just before it (A -> B -> A counts as a change);
* an email that several customers would hold after the merge stays with its
  stored owner, else with the earliest record; the others get a null email.

Shuffles: records are partitioned once by customer_id (one window and one
aggregate share it), then joined to the stored table on the same key. Only
emails that an incoming customer holds are checked for conflicts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanforge.functions import parsing as P
from fanforge.functions import text as T
from fanforge.sources.pages import USER_KEY
from fanforge.sources.tables import CUSTOMER_COLUMNS

ATTRIBUTES = ("first_name", "last_name", "email", "phone_e164", "country", "state", "city", "postcode", "dob")
REJECT_CONTEXT_CUSTOMERS = "customers_json"


def _ts(value: dt.datetime) -> Column:
    if value.tzinfo is None:
        raise ValueError("now must be timezone-aware")
    return F.lit(value).cast("timestamp")


def clean_customers(flat: DataFrame) -> DataFrame:
    """Cleaned customer records with ``seq`` and the ``dob_invalid`` flag.

    Names are title-cased per run of letters, emails checked and lower-cased,
    countries normalised, phones turned into E.164 or null, and birth dates
    typed. State, city and postcode are kept as given.
    """
    dob, dob_invalid = P.birth_date(F.col("birth_date"))
    return flat.select(
        *USER_KEY,
        F.struct(*[F.col(c) for c in ("batch_id", "source", "page_offset", "pos")]).alias("seq"),
        "customer_id",
        T.clean_name(F.col("first_name")).alias("first_name"),
        T.clean_name(F.col("last_name")).alias("last_name"),
        T.clean_email(F.col("email")).alias("email"),
        T.clean_phone(F.col("phone")).alias("phone_e164"),
        T.clean_country(F.col("country")).alias("country"),
        "state", "city", "postcode",
        dob.alias("dob"),
        dob_invalid.alias("dob_invalid"),
    )


def has_usable_id(customer_id: Column) -> Column:
    """An id is usable when it is present: 'user-' followed by non-blank text."""
    return customer_id.isNotNull() & (T.strip(F.substring(customer_id, 6, 1 << 30)) != "")


def _attrs() -> Column:
    return F.struct(*[F.col(c) for c in ATTRIBUTES])


def fold_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per incoming customer: its final attributes and change facts.

    Columns: customer_id, new (struct of the nine attributes from the last
    record), changed (some record differs from the value before it), email_seq
    (the first record carrying the final email), last_seq.
    """
    before = stored.select("customer_id", _attrs().alias("_stored"))
    with_stored = records.join(before, "customer_id", "left")
    w = Window.partitionBy("customer_id").orderBy("seq")
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev = F.coalesce(F.lag(_attrs()).over(w), F.col("_stored"))
    steps = with_stored.select(
        "customer_id", "seq", _attrs().alias("_a"),
        (prev.isNull() | ~_attrs().eqNullSafe(prev)).alias("_changed"),
        F.last("email").over(w_all).alias("_final_email"))
    return steps.groupBy("customer_id").agg(
        F.max_by(F.col("_a"), F.col("seq")).alias("new"),
        F.bool_or("_changed").alias("changed"),
        F.min(F.when(F.col("_a.email").eqNullSafe(F.col("_final_email")), F.col("seq"))).alias("email_seq"),
        F.max("seq").alias("last_seq"))


def merge_customers(stored: DataFrame, folded: DataFrame, now: dt.datetime) -> DataFrame:
    """The new customer table before email conflicts are settled.

    A full outer join on customer_id: an incoming row replaces the stored
    attributes whole (never per-column coalesce); absent customers stay.
    Adds ``stored_email`` and ``email_seq`` for :func:`settle_emails`.
    """
    s = stored.select(*CUSTOMER_COLUMNS)
    j = s.join(folded, "customer_id", "full_outer")
    incoming = F.col("new").isNotNull()
    is_stored = F.col("created_at").isNotNull()
    cols = [F.when(incoming, F.col("new")[c]).otherwise(F.col(c)).alias(c) for c in ATTRIBUTES]
    return j.select(
        "customer_id", *cols,
        F.when(is_stored, F.col("created_at")).otherwise(_ts(now)).alias("created_at"),
        F.when(incoming & F.col("changed"), _ts(now)).otherwise(F.col("updated_at")).alias("updated_at"),
        F.col("email").alias("stored_email"),
        F.col("email_seq"),
        incoming.alias("incoming"),
    )


def ranked_email_holders(merged: DataFrame) -> DataFrame:
    """Holders of emails that an incoming customer holds, ranked per email:
    the stored owner first, then the earliest record, then the id.

    Only emails held by an incoming customer can collide (stored emails are
    unique), so only those are ranked. Columns: customer_id, email, _rank.
    """
    held = merged.where(F.col("email").isNotNull())
    candidates = held.where(F.col("incoming")).select("email").distinct()
    holders = held.join(candidates, "email", "left_semi")
    owner = F.col("stored_email").eqNullSafe(F.col("email"))
    w = Window.partitionBy("email").orderBy(owner.desc(), F.col("email_seq").asc_nulls_first(),
                                            F.col("customer_id"))
    return holders.select("customer_id", "email", F.row_number().over(w).alias("_rank"))


def email_losers(merged: DataFrame) -> DataFrame:
    """Customers that must give up their email: (customer_id, email)."""
    return ranked_email_holders(merged).where(F.col("_rank") > 1).select("customer_id", "email")


def settle_emails(merged: DataFrame) -> DataFrame:
    """Null the email of every customer in :func:`email_losers`; final columns."""
    losers = email_losers(merged).select("customer_id", F.lit(True).alias("_lost"))
    j = merged.join(losers, "customer_id", "left")
    lost = F.coalesce(F.col("_lost"), F.lit(False))
    return j.select(*[F.when(lost, F.lit(None).cast("string")).otherwise(F.col("email")).alias("email")
                      if c == "email" else F.col(c) for c in CUSTOMER_COLUMNS])


def upsert_customers(stored: DataFrame, records: DataFrame, now: dt.datetime) -> DataFrame:
    """The customer table after applying cleaned records (usable ids only)."""
    folded = fold_records(records, stored)
    return settle_emails(merge_customers(stored, folded, now))


def _reject_rows(rows: DataFrame, now: dt.datetime) -> DataFrame:
    coords = [F.col(c) for c in USER_KEY]
    return rows.select(
        F.xxhash64(F.lit(REJECT_CONTEXT_CUSTOMERS), *coords, F.col("reason")).alias("id"),
        *USER_KEY, F.lit(REJECT_CONTEXT_CUSTOMERS).alias("context"), "natural_key", "reason",
        _ts(now).alias("rejected_at"))


def _record_rejects(cleaned: DataFrame) -> DataFrame:
    """missing_customer_id and invalid_dob rows: narrow, no shuffle."""
    usable = has_usable_id(F.col("customer_id"))
    missing = cleaned.where(~usable).select(*USER_KEY, F.col("customer_id").alias("natural_key"),
                                            F.lit("missing_customer_id").alias("reason"))
    bad_dob = cleaned.where(usable & F.col("dob_invalid")).select(
        *USER_KEY, F.col("customer_id").alias("natural_key"), F.lit("invalid_dob").alias("reason"))
    return missing.unionByName(bad_dob)


def _email_rejects(records: DataFrame, losers: DataFrame) -> DataFrame:
    """duplicate_email rows, placed at each losing customer's last record."""
    last = (records.groupBy("customer_id").agg(F.max("seq").alias("_s"))
            .select("customer_id", *[F.col("_s")[c].alias(c) for c in USER_KEY]))
    return (losers.join(last, "customer_id")
            .select(*USER_KEY, F.col("customer_id").alias("natural_key"), F.lit("duplicate_email").alias("reason")))


def upsert_with_rejects(stored: DataFrame, cleaned: DataFrame, now: dt.datetime):
    """(new customer table, quarantine rows) from cleaned records, merging once.

    The merged table and the email losers are persisted, so the snapshot and
    the rejects share one merge; call ``unpersist`` on the returned list of
    persisted frames when both outputs are written.
    """
    records = cleaned.where(has_usable_id(F.col("customer_id")))
    merged = merge_customers(stored, fold_records(records, stored), now).persist()
    losers = email_losers(merged).persist()
    flagged = losers.select("customer_id", F.lit(True).alias("_lost"))
    j = merged.join(flagged, "customer_id", "left")
    lost = F.coalesce(F.col("_lost"), F.lit(False))
    table = j.select(*[F.when(lost, F.lit(None).cast("string")).otherwise(F.col("email")).alias("email")
                       if c == "email" else F.col(c) for c in CUSTOMER_COLUMNS])
    rejects = _reject_rows(_record_rejects(cleaned).unionByName(_email_rejects(records, losers)), now)
    return table, rejects, [merged, losers]


def customer_rejects(cleaned: DataFrame, stored: DataFrame, now: dt.datetime) -> DataFrame:
    """Quarantine rows for customer records.

    missing_customer_id: the record has no usable id and is not loaded.
    invalid_dob: the birth date text is not a valid date; the customer loads
    with a null dob. duplicate_email: the customer loads with a null email.
    """
    records = cleaned.where(has_usable_id(F.col("customer_id")))
    losers = email_losers(merge_customers(stored, fold_records(records, stored), now))
    return _reject_rows(_record_rejects(cleaned).unionByName(_email_rejects(records, losers)), now)


def with_user_records(rejects: DataFrame, users: DataFrame) -> DataFrame:
    """Add the rejected user's own JSON text as ``payload``, so that a bad record can be mended."""
    return rejects.join(users.select(*USER_KEY, F.col("user_json").alias("payload")), list(USER_KEY))


def duplicate_emails(stored: DataFrame, records: DataFrame, now: dt.datetime) -> DataFrame:
    """Emails that more than one customer would hold after the merge: the
    number of holders, the one that keeps it, and all holders sorted.

    All held emails are compared, cleaned, whether a load or the stored table brought them.
    """
    merged = merge_customers(stored, fold_records(records, stored), now)
    held = merged.withColumns({"email": T.clean_email(F.col("email")), "stored_email": T.clean_email(F.col("stored_email"))})
    owner = F.col("stored_email").eqNullSafe(F.col("email"))
    first = F.struct((~owner).alias("other"), "email_seq", "customer_id")
    return (held.where(F.col("email").isNotNull()).groupBy("email")
            .agg(F.count(F.lit(1)).cast("long").alias("holders"), F.min(first)["customer_id"].alias("owner"),
                 F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.col("holders") > 1))

"""What each quality filter removes in every order in which the filters can run.

Each document becomes a 32-bit word: bit s is set if it passes every filter of
subset s. How many words have a bit set is then how many documents survive that
subset, and every figure of every order is a difference of two such counts, so
no order is ever run. Bits are counted by carry-save addition: three words
become a sum and a carry word, so a task handles all 32 counts at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanforge.llm.texts import UPPER, saved, table, utf8

# A: few words; B: few distinct words; C: many capitals; D: markup characters; E: a copy.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
MARKUP = re.compile(rb"[#$%&*|]")
COPY = 1 << FILTERS.index("E")
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that start no character

SUBSETS = 1 << len(FILTERS)
# Survival word of each combination of failed filters.
SURVIVES = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)

ORDERS = ["".join(p) for p in permutations(FILTERS)]
STEP_FILTER = np.array([[FILTERS.index(f) for f in order] for order in ORDERS])
AFTER = np.cumsum(1 << STEP_FILTER, axis=1)
BEFORE = AFTER - (1 << STEP_FILTER)

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
AUDIT_DDL = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the words have each of the 32 bits set."""
    counts, weight = np.zeros(32, np.int64), 1
    while words.size:
        carries = []
        while words.size > 2:
            third = words.size // 3
            a, b, c, rest = np.split(words, [third, 2 * third, 3 * third])
            either = a ^ b
            carries.append((a & b) | (either & c))
            words = np.concatenate((either ^ c, rest))
        for word in words:
            counts += weight * (int(word) >> np.arange(32) & 1)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def failures_of(text: bytes) -> int:
    """The filters A to D that a text fails, as bits."""
    words = text.split()
    characters = len(text.translate(None, CONTINUATION))
    capitals = len(text) - len(text.translate(None, UPPER))
    failed = (len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
              100 * capitals > MAX_CAPITALS_PERCENT * characters, MARKUP.search(text) is not None)
    return sum(1 << i for i, fails in enumerate(failed) if fails)


def text_failures(text: Column) -> Column:
    """The filters a text fails by itself, and a digest that only equal texts share."""

    @F.arrow_udf("failed int, digest binary")
    def read(texts: pa.Array) -> pa.Array:
        texts = utf8(texts)
        return pa.StructArray.from_arrays([
            pa.array(map(failures_of, texts), pa.int32()),
            pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts], pa.binary())], ["failed", "digest"])

    return read(text)


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of every subset, for each part of a batch: all documents, good ones and toxic ones."""
    for batch in batches:
        parts = batch.column("part").dictionary_encode()
        codes = parts.indices.to_numpy()
        words = SURVIVES[batch.column("failed").to_numpy()]
        good, toxic = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("good", "toxic"))
        for code, part in enumerate(parts.dictionary.to_pylist()):
            of = codes == code
            yield pa.record_batch({
                "part": pa.array([part] * SUBSETS), "subset": pa.array(range(SUBSETS), pa.int32()),
                "n": bit_counts(words[of]), "good": bit_counts(words[of & good]), "toxic": bit_counts(words[of & toxic])})


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All orders of the filters, from the survivors of every subset."""
    everything, shape = SUBSETS - 1, STEP_FILTER.shape
    for batch in batches:
        for row in batch.to_pylist():
            n, good, toxic = (np.array([s[c] for s in row["survivors"]]) for c in ("n", "good", "toxic"))
            removed = n[BEFORE] - n[AFTER]
            alone = 1 << STEP_FILTER
            columns = {
                "kept": n[AFTER], "removed": removed, "redundant": n[0] - n[alone] - removed,
                "unique_fails": n[everything - alone] - n[everything],
                "good_lost": good[BEFORE] - good[AFTER], "toxic_lost": toxic[BEFORE] - toxic[AFTER],
                "shapley": np.bincount(STEP_FILTER.ravel(), removed.ravel()).astype(np.int64)[STEP_FILTER]}
            yield pa.record_batch({
                "part": pa.array([row["part"]] * removed.size), "filter_order": np.repeat(ORDERS, shape[1]).tolist(),
                "step": pa.array(np.tile(np.arange(1, shape[1] + 1), shape[0]), pa.int32()),
                **{name: column.ravel() for name, column in columns.items()}})


def filter_audit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 part: str = "source") -> DataFrame:
    """Per part, order of the filters and step: documents kept, removed and lost.

    A null text is empty, a null part is the empty string. A document is a copy if
    a smaller key has the same text; a missing key counts as larger than any other,
    and equal keys are no copies of each other. Several labels of one key count as
    one that is good or toxic if any of them is. An empty table gives no rows.

    The first document of each text is looked up by key and text, never by text alone:
    a text that very many documents share would meet in one task.
    """
    read = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part), F.lit("")).alias("part"),
                       text_failures(F.col(text)).alias("found")).select("key", "part", "found.*")
    read = saved(read, "filter-failures")
    first = read.groupBy("digest").agg(F.min("key").alias("key")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col(key).alias("key")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    first, marks = first.alias("f"), marks.alias("m")
    documents = read.alias("d").join(first, F.expr("d.key <=> f.key and d.digest = f.digest"), "left").join(
        marks, F.expr("d.key = m.key"), "left").select(
        "part", F.expr(f"if(first is null, failed | {COPY}, failed)").alias("failed"),
        F.expr("coalesce(good, false)").alias("good"), F.expr("coalesce(toxic, false)").alias("toxic"))
    counts = (documents.mapInArrow(_survivors, "part string, subset int, n long, good long, toxic long")
              .groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")]))
    by_part = counts.groupBy("part").agg(
        F.array_sort(F.collect_list(F.struct("subset", "n", "good", "toxic"))).alias("survivors"))
    return by_part.mapInArrow(_audit, AUDIT_DDL)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filter audit of all documents, by source."""
    return filter_audit(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


DOCUMENT_FILTER_AUDIT_SQL = r"""WITH words AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t,
         regexp_extract_all(coalesce(text, ''), '[^ \t\n\v\f\r]+') AS w FROM documents),
docs AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS bad,
         (len(w) < 200)::int + 2 * (100 * len(list_distinct(w)) < 50 * len(w))::int
         + 4 * (100 * len(regexp_replace(t, '[^A-Z]', '', 'g')) > 2 * len(t))::int
         + 8 * regexp_matches(t, '[#$%&*|]')::int
         + 16 * (doc_id > min(doc_id) OVER (PARTITION BY t))::int AS failed
  FROM words LEFT JOIN labels USING (doc_id)),
filters AS (SELECT * FROM (VALUES ('A', 1), ('B', 2), ('C', 4), ('D', 8), ('E', 16)) f(letter, b)),
orders AS (
  SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order,
         [a.b, b.b, c.b, d.b, e.b] AS bits
  FROM filters a, filters b, filters c, filters d, filters e WHERE a.b | b.b | c.b | d.b | e.b = 31),
steps AS (
  SELECT filter_order, step::int AS step, bits[step] AS b, list_sum([0] || bits[1:step - 1])::int AS before
  FROM orders, range(1, 6) r(step)),
patterns AS (
  SELECT part, failed, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (bad) AS bad
  FROM docs GROUP BY ALL),
counted AS (
  SELECT part, filter_order, step, b,
         coalesce(sum(n) FILTER (failed & (before | b) = 0), 0)::bigint AS kept,
         coalesce(sum(n) FILTER (failed & before = 0 AND failed & b > 0), 0)::bigint AS removed,
         coalesce(sum(n) FILTER (failed & before > 0 AND failed & b > 0), 0)::bigint AS redundant,
         coalesce(sum(n) FILTER (failed = b), 0)::bigint AS unique_fails,
         coalesce(sum(good) FILTER (failed & before = 0 AND failed & b > 0), 0)::bigint AS good_lost,
         coalesce(sum(bad) FILTER (failed & before = 0 AND failed & b > 0), 0)::bigint AS toxic_lost
  FROM patterns, steps GROUP BY ALL)
SELECT * EXCLUDE (b), (sum(removed) OVER (PARTITION BY part, b))::bigint AS shapley FROM counted"""

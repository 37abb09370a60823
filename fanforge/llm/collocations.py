"""Phrases of words that stand together more often than their parts alone.

Counts follow the partition method. The texts are mined shard by shard, each
completely, with the support lowered in proportion to the shard's size. A phrase
that is frequent overall is frequent in at least one shard, so the union of the
shards' phrases misses none. Then all texts are read again and those candidates
are counted exactly.

The first pass keeps hashes only, and the union is a bitmap of fixed size. A hash that two
phrases share lets a rare one through to the second pass, which compares the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanforge.llm.hashing import WordHashes, mixed
from fanforge.llm.texts import LOWER, saved, table

MIN_COUNT = 10
LONGEST = 3
TOP = 2_000
CONTAINED_PERCENT = 50

# Texts in lower case, with every separator of pieces as a line break and words apart by spaces.
SEPARATED = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in LOWER)
SHARD_BYTES = 16 << 20
# Hashes of the first pass that meet in one task.
RANGE_BYTES = 32 << 20
BITMAP_BITS = 26


# One shard ------------------------------------------------------------------------

class Shard:
    """Every phrase of up to three words of some text, with its count and hash."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        inside = (data != 32) & (data != 10)
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts),
                                      [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
        self.distinct, self.words = words.dictionary, words.indices.to_numpy().astype(np.int64)
        self.hashes = WordHashes()(self.distinct.to_pylist())[self.words]
        self.pieces = np.searchsorted(np.flatnonzero(data == 10), starts)

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Per length: where each distinct phrase stands first, its count and its hash."""
        size = int(self.words.max(initial=0)) + 1
        ids, hashes = self.words, self.hashes
        for length in range(1, LONGEST + 1):
            if length > 1:  # number each phrase by its first words' number and its last word
                ids = ids[:-1] * size + self.words[length - 1:]
                hashes = mixed(hashes[:-1] * np.uint64(3) + self.hashes[length - 1:])
            at = np.flatnonzero(self.pieces[:len(ids)] == self.pieces[length - 1:])
            numbers = pa.array(ids[at]).dictionary_encode().indices.to_numpy()
            counts = np.bincount(numbers)
            first = np.empty(len(counts), np.int64)
            first[numbers[::-1]] = at[::-1]
            yield length, first, counts, hashes[first]
            ids = np.full(len(ids), -1)
            ids[at] = numbers

    def texts(self, first: np.ndarray, length: int) -> pa.Array:
        """The phrases of some length that start at the words ``first``."""
        words = [self.distinct.take(pa.array(self.words[first + i])) for i in range(length)]
        return pc.binary_join_element_wise(*words, b" ").cast(pa.string())


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The texts of each language in shards of bounded size, cut between pieces."""
    held: dict[str, list[bytes]] = {}
    size = 0

    def cut() -> Iterator[tuple[str, bytes]]:
        for lang, texts in held.items():
            text, at = b"\n".join(texts), 0
            while at < len(text):
                end = text.rfind(b"\n", at, at + SHARD_BYTES) + 1 if len(text) - at > SHARD_BYTES else len(text)
                end = end or text.find(b"\n", at + SHARD_BYTES) + 1 or len(text)
                yield lang, text[at:end]
                at = end
        held.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            held.setdefault(lang, []).append((text or b"").translate(SEPARATED))
            size += len(text or b"")
            if size >= SHARD_BYTES:
                yield from cut()
                size = 0
    yield from cut()


# All texts ------------------------------------------------------------------------

def frequent_bits(texts: DataFrame, min_count: int) -> np.ndarray:
    """First pass: a bitmap of the hashes of every phrase that may be frequent."""
    total = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    ranges = -(-total // RANGE_BYTES) or 1

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in shards(batches):
            found = Shard(text)
            for _, _, counts, hashes in found.phrases():
                local = counts * total >= min_count * len(text)
                # A hash is sent as often as its phrase occurs, up to the support that is asked for.
                sent = np.repeat(hashes[local], np.minimum(counts[local], min_count))
                of = (sent >> np.uint64(32)) % np.uint64(ranges)
                order = np.argsort(of, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(of[order])) + 1):
                    if part.size:
                        yield pa.record_batch({"range": pa.array([int(of[part[0]])], pa.int32()),
                                               "hashes": [sent[part].astype("<u4").tobytes()]})

    def union(key: tuple, group: pa.Table) -> pa.Table:
        hashes = np.sort(np.frombuffer(b"".join(group.column("hashes").to_pylist()), "<u4"))
        bits = np.unique(hashes[min_count - 1:][hashes[min_count - 1:] == hashes[:len(hashes) - min_count + 1]]
                         >> np.uint32(32 - BITMAP_BITS))
        slots, first = np.unique(bits >> 6, return_index=True)
        values = np.uint64(1) << (bits & 63).astype(np.uint64)
        return pa.table({"slot": pa.array(slots, pa.int32()),
                         "bits": (np.bitwise_or.reduceat(values, first) if bits.size else values).view(np.int64)})

    found = (texts.mapInArrow(mine, "range int, hashes binary").groupBy("range")
             .applyInArrow(union, "slot int, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow())
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bitmap[found.column("slot").to_numpy()] = found.column("bits").to_numpy()
    return bitmap.view(np.uint64)


def phrase_counts(texts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Per lang: every phrase of one to three words with its number of words ``size`` and count ``n``, if frequent.

    The empty phrase, of size 0, counts all words.
    """
    bitmap = texts.sparkSession.sparkContext.broadcast(frequent_bits(texts, min_count))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in shards(batches):
            found = Shard(text)
            columns = [(0, pa.array([""]), [len(found.words)])]
            for length, first, counts, hashes in found.phrases():
                bits = hashes.astype(np.uint32) >> np.uint32(32 - BITMAP_BITS)
                maybe = (bitmap.value[bits >> 6] >> (bits & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
                columns.append((length, found.texts(first[maybe], length), counts[maybe]))
            for length, phrases, counts in columns:
                yield pa.record_batch({"lang": pa.array([lang] * len(phrases), pa.string()), "size": np.full(len(phrases), length, np.int32),
                                       "phrase": phrases, "n": pa.array(counts, pa.int64())})

    return (texts.mapInArrow(count, "lang string, size int, phrase string, n long")
            .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) | (F.col("size") == 0)))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", top: int = TOP,
                 min_count: int = MIN_COUNT) -> DataFrame:
    """Each language's first ``top`` phrases of two or three words, best first.

    A phrase scores a million times a * a / (l * r), rounded down: a counts the phrase, l and r
    its two parts, at the cut that scores least. A phrase is left out if a longer one holds
    it in half of its places or more. A null text is empty, a null language is ``und``. Repeated
    rows count each time. Without frequent phrases a language has no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts = saved(phrase_counts(texts, min_count), "phrase-counts")
    words = F.split("phrase", " ")
    phrases = counts.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"))
    part = counts.select("lang", "phrase", "n")
    cuts = (cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(part.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    # Exact: decimals hold products of 38 digits, and the quotient is a million at most.
    score = F.expr("(1000000 * (cast(a as decimal(16, 0)) * cast(a as decimal(16, 0)))) "
                   "div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    within = phrases.where(F.size("words") == LONGEST).select(
        "lang", "a", F.explode(F.array(*[F.array_join(F.slice("words", i, LONGEST - 1), " ") for i in (1, 2)])).alias("phrase")
    ).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(within, ["lang", "phrase"], "left").where(
        F.expr(f"longer is null or 100 * longer < {CONTAINED_PERCENT} * a"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    total = counts.where("size = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of all documents, by language."""
    return collocations(table(spark, data_dir, "documents"))


DOCUMENT_COLLOCATIONS_SQL = r"""WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\n\v\f\r]')) AS piece
  FROM documents),
lists AS (SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS w FROM pieces),
counts AS (
  SELECT lang, k, phrase, count(*) AS a FROM (
    SELECT lang, k, unnest(list_transform(range(1, len(w) - k + 2), lambda i: array_to_string(w[i:i + k - 1], ' '))) AS phrase
    FROM lists, (VALUES (1), (2), (3)) s(k)) GROUP BY ALL),
totals AS (SELECT lang, sum(a)::bigint AS n FROM counts WHERE k = 1 GROUP BY lang),
candidates AS (SELECT lang, phrase, a, string_split(phrase, ' ') AS w FROM counts WHERE k > 1 AND a >= 10),
cuts AS (
  SELECT c.lang, c.phrase, c.a, cut, l.a AS l, r.a AS r, 1000000::hugeint * c.a * c.a // (l.a::hugeint * r.a) AS score
  FROM (SELECT *, unnest(range(1, len(w))) AS cut FROM candidates) c
  JOIN counts l ON l.lang = c.lang AND l.phrase = array_to_string(c.w[1:cut], ' ')
  JOIN counts r ON r.lang = c.lang AND r.phrase = array_to_string(c.w[cut + 1:], ' ')),
scored AS (SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1),
longer AS (
  SELECT lang, phrase, max(a) AS longest FROM (
    SELECT lang, a, unnest([array_to_string(w[1:2], ' '), array_to_string(w[2:3], ' ')]) AS phrase
    FROM candidates WHERE len(w) = 3) GROUP BY ALL)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score::bigint AS score
FROM scored LEFT JOIN longer USING (lang, phrase) JOIN totals USING (lang)
WHERE longest IS NULL OR 100 * longest < 50 * a QUALIFY rank <= 2000"""

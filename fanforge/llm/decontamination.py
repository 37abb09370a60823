"""Benchmark passages in documents: Wu-Manber search for every 10-word window of every item.

Texts and windows are put in one form first: lower-cased words between single
spaces. The search then moves along a text by whole steps. A table tells for the
last few bytes in view how far the nearest window end can be; most blocks occur
in no window and let it skip nearly a whole window. Where the step is zero, the
windows that end their first part with this block are compared directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanforge.llm.texts import alphanumeric_words, kept, saved, table, utf8

WINDOW = 10
BLOCK = 8
# Items are broadcast in passes of at most this many bytes of text, so the size of a benchmark
# never decides how much memory a task takes. The search tables take about 200 times as much.
PASS_BYTES = 1 << 20
# A short window shortens every step, so windows are searched by length class.
LENGTH_CLASSES = (1, 8, 16, 32)


class WindowSearch:
    """Finds all occurrences of byte strings that have a common least length."""

    def __init__(self, windows: list[bytes], block: int = BLOCK):
        self.least = min(map(len, windows))
        self.block = block = min(block, self.least)
        self.skip = self.least - block + 1
        self.shift: dict[bytes, int] = {}
        self.buckets: dict[bytes, dict[bytes, list[bytes]]] = defaultdict(lambda: defaultdict(list))
        for window in windows:
            for end in range(block, self.least + 1):
                part, left = window[end - block:end], self.least - end
                self.shift[part] = min(left, self.shift.get(part, self.skip))
            self.buckets[window[self.least - block:self.least]][window[:block]].append(window)

    def __call__(self, line: bytes) -> Iterator[tuple[int, bytes]]:
        """(position, window) of every occurrence."""
        least, block, skip, shift = self.least, self.block, self.skip, self.shift.get
        end, size = least, len(line)
        while end <= size:
            part = line[end - block:end]
            step = shift(part, skip)
            if step:
                end += step
                continue
            start = end - least
            for window in self.buckets[part].get(line[start:start + block], ()):
                if line.startswith(window, start):
                    yield start, window
            end += 1


def as_line(words: list[bytes]) -> bytes:
    return b" %b " % b" ".join(words)


def item_windows(items: list[tuple[str | None, str | None]], size: int = WINDOW) -> dict[bytes, set[str]]:
    """Each window and the items it comes from; an item of fewer words is one window."""
    windows: dict[bytes, set[str]] = defaultdict(set)
    for item, text in items:
        words = alphanumeric_words((text or "").encode())
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows[as_line(words[i:i + size])].add(item)
    return windows


def searches(windows: dict[bytes, set[str]]) -> list[WindowSearch]:
    classes = defaultdict(list)
    for window in windows:
        classes[max(c for c in LENGTH_CLASSES if c <= len(window))].append(window)
    return [WindowSearch(c) for c in classes.values()]


class PassageSearch:
    """All searches of a benchmark, built once in each worker."""

    def __init__(self, items: Broadcast, window: int):
        self.windows = item_windows(items.value, window)
        self.finders = searches(self.windows)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open ranges."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


FOUND = pa.struct([("n_words", pa.int64()),
                   ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                   ("items", pa.list_(pa.string()))])
FOUND_DDL = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"


def passage_search(items: Broadcast, window: int):
    """A column function of a text and the passages that earlier items left in it."""

    @F.arrow_udf(FOUND_DDL)
    def find_passages(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        search = kept(PassageSearch, items, window)
        for texts, before in batches:
            rows = []
            for text, old in zip(utf8(texts), before.to_pylist()):
                words = alphanumeric_words(text)
                line, hits, names = as_line(words), [], set()
                for find in search.finders:
                    for at, found in find(line):
                        hits.append((at, at + len(found) - 1))
                        names |= search.windows[found]
                spans = []
                for start, end in merged(hits):
                    first = line.count(b" ", 0, start)
                    spans.append((first, first + line.count(b" ", start, end)))
                if old:
                    spans += [(s["start"], s["end"]) for s in old["spans"]]
                    names |= set(old["items"])
                rows.append({"n_words": len(words), "items": sorted(names - {None}),
                             "spans": [{"start": a, "end": b} for a, b in merged(spans)]})
            yield pa.array(rows, FOUND)

    return find_passages


def passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
             item_text: str = "text", window: int = WINDOW, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``docs`` with a column ``passages``: n_words, spans and items.

    ``spans`` are the ranges of words, from 0 and end exclusive, that lie in an
    occurrence of any window. ``items`` are the items found, as text, distinct and
    sorted; an item without an id marks its words but is not named. A null text,
    or one without words, has no words and no spans. Items without words, an
    empty benchmark and repeated items add nothing. A benchmark of more than
    ``pass_bytes`` is searched in several passes, each adding to the last.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = total // pass_bytes + 1
    before = F.lit(None).cast(f"struct<{FOUND_DDL}>")
    for k in range(passes):
        mine = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k) if passes > 1 else items
        sent = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in mine.collect()])
        docs = docs.withColumn("passages", passage_search(sent, window)(F.col(text), before))
        docs, before = saved(docs, "passages") if k + 1 < passes else docs, F.col("passages")
    return docs


def hit_words(found: F.Column) -> F.Column:
    """How many words lie in a passage."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = passages(docs, table(spark, data_dir, "benchmark")).select("doc_id", "passages")
    return found.select(
        "doc_id", "passages.n_words", hit_words(F.col("passages")).alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        (F.size("passages.spans") > 0).alias("contaminated"))

"""Reading the orders of XML files too large for one process.

Spark reads a file in ranges and splits them after each ``>``, so a record ends with at
most one tag. A task can't know whether its range begins in a comment or how deep in the
document, so the first pass tells for every possible beginning where the range would end.
Following these from the start of the file, a few numbers for each range, gives the true
beginnings. The second pass cuts out the orders, and those that span ranges are
joined up. Each is then read by the parser that reads whole documents.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanforge.sources.tables import ORDER_FIELDS
from fanforge.sources.xml import field_text, parse_documents

TEXT = "text"
# Markup that may hold ">", with its first characters and those before the ">" that ends it.
SECTIONS = {"comment": ("<!--", "--"), "cdata": ("<![CDATA[", "]]"), "instruction": ("<?", "?"), "declarations": ("<!DOCTYPE", "]")}
# A quoted attribute may hold ">" too; its quote is the state.
STATES = (TEXT, *SECTIONS, '"', "'")
ORDER_TAG = re.compile(r"<order(?![^\s/])")
BATCH_CHARS = 4 << 20


class Scan:
    """Follows the markup of successive records: the state and depth after each, and the orders begun at each depth."""

    def __init__(self, state: str = TEXT, depth: int = 0):
        self.state, self.depth = state, depth
        self.orders: Counter = Counter()
        self.latest: dict[int, tuple[int, bool]] = {}  # by depth, the last element begun: its record, whether an order
        self.joined: tuple | None = None

    def read(self, record: str, number: int = 0) -> int | None:
        """Take in a record; gives where an element begins in it, if one does."""
        begins, quote = None, ""
        if self.state in SECTIONS:
            if record.endswith(SECTIONS[self.state][1]):
                self.state = TEXT
            return None
        if self.state == TEXT:
            at = record.find("<")
            if at < 0:
                return None
            for state, (first, last) in SECTIONS.items():
                if record.startswith(first, at):
                    holds_more = state != "declarations" or "[" in record
                    if holds_more and not record[at + len(first):].endswith(last):
                        self.state = state
                    return None
            if record.startswith("</", at):
                self.depth -= 1
                return None
            begins, is_order = at, ORDER_TAG.match(record, at) is not None
            self.orders[self.depth] += is_order
            self.latest[self.depth] = number, is_order
            self.depth += 1
        else:
            quote = self.state
        for mark in re.findall("[\"']", record[begins or 0:]):
            quote = "" if mark == quote else quote or mark
        self.state = quote or TEXT
        if not quote and record.endswith("/"):
            self.depth -= 1
        return begins

    def end(self) -> tuple[str, int, Counter, dict]:
        """State, depth, orders and latest elements at the end, also if another scan went on for this one."""
        if self.joined is None:
            return self.state, self.depth, self.orders, self.latest
        other, number, depth, orders = self.joined
        state, last_depth, all_orders, latest = other.end()
        deeper = self.depth - depth
        return (state, last_depth + deeper, self.orders + Counter({d + deeper: n for d, n in (all_orders - orders).items()}),
                self.latest | {d + deeper: found for d, found in latest.items() if found[0] > number})


def scan_from_every_state(records: Iterable[str]) -> dict[str, tuple]:
    """Where a range ends for each state it may begin in. Scans that come to the same state go on as one."""
    scans = {state: Scan(state) for state in STATES}
    going = list(scans.values())
    for number, record in enumerate(records):
        for scan in going:
            scan.read(record, number)
        if len(going) > 1:
            first: dict[str, Scan] = {}
            for scan in going:
                other = first.setdefault(scan.state, scan)
                if other is not scan:
                    scan.joined = other, number, other.depth, Counter(other.orders)
            going = list(first.values())
    return {state: scan.end() for state, scan in scans.items()}


def cut_orders(records: Iterable[str], state: str, depth: int, orders: int, in_order: bool) -> Iterator[tuple[int, str]]:
    """Number and text of each order of a range; the first and last may be parts of orders."""
    scan = Scan(state, depth)
    held: list[str] | None = [] if in_order and depth > 1 else None
    for record in records:
        before = scan.depth
        begins = scan.read(record)
        if held is not None:
            held.append(record + ">")
        elif begins is not None and before == 1 and ORDER_TAG.match(record, begins):
            held, orders = [record[begins:] + ">"], orders + 1
        if held is not None and scan.depth == 1:
            yield orders - 1, "".join(held)
            held = None
    if held:
        yield orders - 1, "".join(held)


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for key, found in groupby(rows, key=itemgetter(0, 1)):
        yield key, (record for _, _, record in found)


def _beginnings(scanned: list) -> dict[tuple[str, int], tuple[str, int, int, bool]]:
    """State, depth, orders so far, and whether within an order, at the beginning of every range of every file."""
    found = {}
    for file, ranges in groupby(sorted(scanned, key=itemgetter(0, 1)), key=itemgetter(0)):
        state, depth, orders, in_order = TEXT, 0, 0, False
        for _, start, ends in ranges:
            found[file, start] = state, depth, orders, in_order
            state, deeper, begun, latest = pickle.loads(ends)[state]
            orders += begun[1 - depth]
            in_order = latest.get(1 - depth, (0, in_order))[1]
            depth += deeper
        if state != TEXT or depth != 0:
            raise ValueError(f"{file} is not a whole XML document")
    return found


def read_order_files(spark, path: str) -> DataFrame:
    """The orders of XML files of any size: ``file_name``, ``pos`` and the eight texts.

    Gives what :func:`fanforge.sources.xml.extract_xml_orders` gives for the file as one document.
    Files are UTF-8. One that ends within an element, or holds a malformed order, fails the
    read. Only one order has to fit in memory, not a file.
    """
    records = spark.read.text(path, lineSep=">").select("_metadata.file_path", "_metadata.file_block_start", "value")

    def scan(batches):
        for (file, start), texts in _ranges(batches):
            ends = pickle.dumps(scan_from_every_state(texts))
            yield pa.RecordBatch.from_pydict({"file": [file], "start": [start], "ends": [ends]})

    beginnings = _beginnings(records.mapInArrow(scan, "file string, start long, ends binary").collect())

    def cut(batches):
        rows, size = [], 0
        for (file, start), texts in _ranges(batches):
            for pos, text in cut_orders(texts, *beginnings[file, start]):
                rows.append({"file": file, "pos": pos, "start": start, "text": text})
                size += len(text)
                if size > BATCH_CHARS:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    parts = records.mapInArrow(cut, "file string, pos long, start long, text string")
    texts = parts.groupBy("file", "pos").agg(F.array_sort(F.collect_list(F.struct("start", "text"))).alias("parts"))
    parsed = parse_documents(texts.select("file", "pos", F.concat(
        F.lit("<orders>"), F.array_join("parts.text", ""), F.lit("</orders>")).alias("payload")))
    order = F.when(F.col("parsed.well_formed"), F.col("parsed.orders")[0]).otherwise(
        F.raise_error(F.concat(F.lit("malformed order "), "pos", F.lit(" in "), "file")))
    return (parsed.select(F.regexp_extract("file", r"([^/]+)$", 1).alias("file_name"), "pos", order.alias("_o"))
            .select("file_name", "pos", *[field_text(F.col("_o")[f]).alias(f) for f in ORDER_FIELDS]))

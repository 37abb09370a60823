"""Erasing customers from stored tables, raw pages and XML documents.

Each function gives a table without the records of the requested ids, and one row (``customer_id``)
for each record removed. Ids match exactly. Pages and documents keep their text but for the
records cut out of it. A request is a short list of ids, which each task holds.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanforge.functions.text import strip
from fanforge.sources.pages import users_of

DECODER = json.JSONDecoder()
GAP = re.compile(r"[ \t\r\n]*")


def erase_rows(table: DataFrame, holder: Column, ids: list[str]) -> tuple[DataFrame, DataFrame]:
    """Erase whole rows; ``holder`` is the customer id of a row."""
    asked = F.coalesce(holder.isin(ids), F.lit(False))
    return table.where(~asked), table.where(asked).select(holder.alias("customer_id"))


def erase_orders(records: DataFrame, ids: list[str]) -> tuple[DataFrame, DataFrame]:
    """Erase records of the order feed, whose customer ids may have space around them."""
    return erase_rows(records, strip(F.col("customer_external_id")), ids)


def cut_users(payload: str, cut: list[bool]) -> str:
    """A page without some elements of its users list; all other text stays as it is."""
    def after_gap(at: int) -> int:
        return GAP.match(payload, at).end()

    at = after_gap(payload.index("{") + 1)
    while True:
        name, at = DECODER.raw_decode(payload, at)
        at = after_gap(after_gap(at) + 1)  # past the colon
        if name == "users":
            break
        _, at = DECODER.raw_decode(payload, at)
        at = after_gap(after_gap(at) + 1)  # past the comma
    first = end = after_gap(at + 1)
    kept = []
    for drop in cut:
        _, end = DECODER.raw_decode(payload, at := after_gap(end))
        if not drop:
            kept.append(payload[at:end])
        end = after_gap(end)
        end += payload[end] == ","
    return payload[:first] + ", ".join(kept) + payload[end:]


def erase_users(pages: DataFrame, ids: list[str]) -> tuple[DataFrame, DataFrame]:
    """Erase users from landed pages, also from pages that no load reads."""
    holders = F.transform(users_of(F.col("payload")), lambda user: F.concat(F.lit("user-"), F.from_json(user, "id string")["id"]))
    asked = F.transform(holders, lambda holder: F.coalesce(holder.isin(ids), F.lit(False)))

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for payloads, cuts in batches:
            yield pa.array([p and cut_users(p, c) for p, c in zip(payloads.to_pylist(), cuts.to_pylist())], pa.string())

    marked = pages.withColumn("_cut", asked)
    touched = F.coalesce(F.array_contains("_cut", True), F.lit(False))
    mended = F.arrow_udf(cut, "string")(F.when(touched, F.col("payload")), F.when(touched, F.col("_cut")))
    return (marked.withColumn("payload", F.coalesce(mended, "payload")).drop("_cut"),
            pages.select(F.explode(holders).alias("customer_id")).where(F.col("customer_id").isin(ids)))


class OrderEraser:
    """Finds the orders of some customers in a document, at any depth, and where each stands.

    An order's customer is the text of its first ``<customer_external_id>``. Orders
    inside an erased order go with it.
    """

    def __init__(self, document: str, ids: frozenset[str]):
        self.data, self.ids, self.depth = document.encode(), ids, 0
        self.open: list[list] = []  # orders begun: depth, start, the pieces of the customer id, whether it is complete
        self.found: list[tuple[int, int, str]] = []
        self.parser = expat.ParserCreate("utf-8")
        self.parser.StartElementHandler, self.parser.EndElementHandler = self.start, self.end
        self.parser.CharacterDataHandler = self.characters
        self.in_id = False

    def start(self, name: str, attributes: dict) -> None:
        self.depth += 1
        if name == "customer_external_id" and self.open and self.depth == self.open[-1][0] + 1 and not self.open[-1][3]:
            self.in_id = True
        elif name == "order":
            self.open.append([self.depth, self.parser.CurrentByteIndex, [], False])

    def characters(self, text: str) -> None:
        if self.in_id and self.depth == self.open[-1][0] + 1:
            self.open[-1][2].append(text)

    def end(self, name: str) -> None:
        if self.open and self.depth == self.open[-1][0] + 1 and self.in_id:
            self.in_id, self.open[-1][3] = False, True
        elif self.open and self.depth == self.open[-1][0]:
            _, start, pieces, _ = self.open.pop()
            holder = "".join(pieces).strip()
            if holder in self.ids:
                self.found.append((start, self.data.index(b">", self.parser.CurrentByteIndex) + 1, holder))
        self.depth -= 1

    def erase(self) -> tuple[list[str], str | None]:
        """The customer of each order found, and the document without these orders."""
        try:
            self.parser.Parse(self.data, True)
        except expat.ExpatError:
            # No order can be told apart here, so a document that names a customer goes whole.
            named = re.search(rb"(?<![\w-])(?:%s)(?![\w-])" % b"|".join(re.escape(i.encode()) for i in sorted(self.ids)), self.data)
            return [], None if named else self.data.decode()
        kept, at = [], 0
        for start, end, _ in sorted(self.found):
            if start >= at:
                kept.append(self.data[at:start])
                at = end
        return [holder for _, _, holder in self.found], b"".join([*kept, self.data[at:]]).decode()


def erase_xml_orders(docs: DataFrame, ids: list[str]) -> tuple[DataFrame, DataFrame]:
    """Erase orders from XML documents. A malformed document that names a requested id is removed whole, and not counted."""
    wanted = frozenset(ids)

    def erase(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for documents in batches:
            done = [OrderEraser(document, wanted).erase() for document in documents.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([holders for holders, _ in done], pa.list_(pa.string())),
                                              pa.array([text for _, text in done], pa.string())], ["holders", "payload"])

    erased = docs.withColumn("_e", F.arrow_udf(erase, "holders array<string>, payload string").asNondeterministic()("payload"))
    return (erased.withColumn("payload", F.col("_e.payload")).where(F.col("payload").isNotNull()).drop("_e"),
            erased.select(F.explode("_e.holders").alias("customer_id")))

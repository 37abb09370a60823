"""Packing tokenized documents into as few training sequences as possible.

Documents longer than a sequence are cut; all others stay whole. Whole pieces are
packed in groups of bounded size: best fit gives a first packing, then local
search empties the least filled sequence again and again. It moves a document
to another sequence, or exchanges one or two for one there, always so that the
fuller of the two gains. So the sum of squared fills grows with every step, and
the search ends when no step is left or no packing could be smaller.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanforge.llm.texts import saved, table, utf8
from fanforge.llm.token_ids import encoder

TOKENIZER = "word_bpe_49k.json"
END_ID = 0
ROOM = 2_048
# Pieces packed together. A group leaves one sequence part empty at most where its pieces allow it.
GROUP_PIECES = 32_768


# One group ----------------------------------------------------------------------

def best_fit(lengths: np.ndarray, room: int) -> np.ndarray:
    """The sequence of each piece: longest first, each where the least room is left."""
    sequence = np.empty(len(lengths), np.int64)
    open_at: list[list[int]] = [[] for _ in range(room + 1)]  # sequences by the room they have left
    some, count = 0, 0  # bit r of `some` is set if a sequence has r left
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        fits = some >> length
        if fits:
            left = length + (fits & -fits).bit_length() - 1
            at = open_at[left].pop()
            if not open_at[left]:
                some ^= 1 << left
        else:
            left, at, count = room, count, count + 1
        sequence[piece] = at
        open_at[left - length].append(at)
        some |= 1 << (left - length)
    return sequence


def exchange(given: np.ndarray, lengths: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, int] | None:
    """One or two pieces to give away and one to take for them, so that the least room is left; None if none fits.

    ``given`` are the lengths in the sequence that gives. ``lengths`` are those that it can take,
    0 for none, with the room ``left`` beside each. What is given must be longer than what is taken.
    """
    order = np.argsort(given, kind="stable")
    two_of_each = order[(np.arange(len(order)) < 2) | (given[order] != given[np.roll(order, 2)])]
    pairs = np.stack(np.triu_indices(len(two_of_each), 1), axis=1)
    for offers in (two_of_each[:, None], two_of_each[pairs]):
        if offers.size:
            values, first = np.unique(given[offers].sum(axis=1), return_index=True)
            at = np.searchsorted(values, lengths + left, "right") - 1
            rest = np.where((at >= 0) & (values[at] > lengths), lengths + left - values[at], np.iinfo(np.int64).max)
            best = int(rest.argmin())
            if rest[best] < np.iinfo(np.int64).max:
                return offers[first[at[best]]], best
    return None


def fewest(lengths: np.ndarray, room: int) -> int:
    """A number of sequences that no packing can beat.

    Pieces over half the room never share a sequence. For each size, those of at least
    that size go into the room such pieces leave, or need sequences of their own.
    """
    counts = np.bincount(lengths, minlength=room + 1)
    n, total = np.cumsum(counts), np.cumsum(counts * np.arange(room + 1))
    half, size = room // 2, np.arange(1, room // 2 + 1)
    over = n[room] - n[half]
    beside = n[room - size] - n[half]
    free = beside * room - (total[room - size] - total[half])
    more = total[half] - total[size - 1] - free
    return int(over + max(0, (-(-more // room)).max()))


def pack(lengths: np.ndarray, room: int = ROOM) -> np.ndarray:
    """The sequence of each piece; no sequence holds more than ``room``."""
    sequence = best_fit(lengths, room)
    fill = np.bincount(sequence, lengths).astype(np.int64)
    # Sequences that are full, or have nothing left to give in any step.
    settled = fill == room
    surplus, stepped = len(fill) - fewest(lengths, room), False
    while surplus:
        if settled.all():
            if not stepped:
                break
            settled, stepped = fill == room, False  # others have changed since
            continue
        source = int(np.where(settled, room, fill).argmin())
        targets = np.flatnonzero((fill < room) & (fill >= fill[source]))
        targets = targets[targets != source]
        mine, theirs = np.flatnonzero(sequence == source), np.flatnonzero(np.isin(sequence, targets))
        owner = np.concatenate((sequence[theirs], targets))
        takes = np.concatenate((lengths[theirs], np.zeros(len(targets), np.int64)))
        step = exchange(lengths[mine], takes, room - fill[owner]) if len(targets) else None
        if step is None:
            settled[source] = True
            continue
        given, taken = mine[step[0]], step[1]
        target, gain = owner[taken], int(lengths[given].sum() - takes[taken])
        if taken < len(theirs):
            sequence[theirs[taken]] = source
        sequence[given] = target
        fill[target] += gain
        fill[source] -= gain
        settled[target], stepped = fill[target] == room, True
        if not fill[source]:  # empty: it neither gives nor takes any more
            surplus, fill[source], settled[source] = surplus - 1, room, True
    return sequence


# All documents ------------------------------------------------------------------

def token_pieces(docs: DataFrame, tokenizer: str, key: str, text: str, end_id: int, room: int) -> DataFrame:
    """Each document's ids in pieces of ``room`` at most: where each starts, its length and checksum."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = encoder(tokenizer, end_id), TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, counts = encode(utf8(batch.column(1)))
            pieces = -(-counts // room)
            row = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            lengths = np.minimum(counts[row] - piece * room, room)
            ends = 4 * np.cumsum(lengths)
            checks = [zlib.crc32(ids[a:b]) for a, b in zip((ends - 4 * lengths).tolist(), ends.tolist())]
            yield pa.record_batch({
                key: batch.column(0).take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                "start": piece * room, "length": lengths, "ids_crc32": pa.array(checks, pa.int64()),
                "number": np.arange(number, number + len(row))})
            number += len(row)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        cut, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long, number long")


def packed(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text",
           end_id: int = END_ID, room: int = ROOM, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Every piece of every document, with its sequence and its place there.

    A document's ids end with ``end_id``; a null or empty text is that id alone. Only
    documents of more than ``room`` ids are cut. Repeated rows and keys are packed
    like any others. An empty table gives no rows.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = saved(token_pieces(docs, tokenizer, key, text, end_id, room), "token-pieces")
    part = pieces.where(F.col("length") < room)
    groups = -(-part.count() // group_pieces) or 1
    columns = [key, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def pack_group(name: tuple, group: pa.Table) -> pa.Table:
        order = np.argsort(group.column("number").to_numpy())  # rows may arrive in any order
        group = group.take(pa.array(order))
        lengths = group.column("length").to_numpy()
        sequence = pack(lengths, room)
        order = np.argsort(sequence, kind="stable")
        ends = np.cumsum(lengths[order])
        starts = ends - lengths[order]
        first = np.flatnonzero(np.diff(sequence[order], prepend=-1))
        offsets = starts - np.repeat(starts[first], np.diff(first, append=len(order)))
        ids = (name[0].as_py() << 32) + sequence[order]
        return (group.take(pa.array(order)).drop_columns(["number", "_group"])
                .append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets)))

    group = F.pmod(F.xxhash64("number"), F.lit(groups))
    kind = docs.schema[key].dataType.simpleString()
    shared = part.withColumn("_group", group).groupBy("_group").applyInArrow(
        pack_group, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    # A full piece is a sequence of its own; negative numbers keep these apart from the groups'.
    full = pieces.where(F.col("length") == room).withColumns({"sequence_id": -1 - F.col("number"), "offset": F.lit(0).cast("long")})
    return full.select(*columns).unionByName(shared.select(*columns))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences."""
    return packed(table(spark, data_dir, "documents"))

"""Licence notices in texts: exact phrases, and short notices with a few errors.

A notice may differ from its wording by some edits. Cut into one piece more than
that, at least one piece must stand in the text unchanged, so exact search for
the pieces finds every place worth a closer look. There the regex library
matches the whole notice with a bounded number of errors and reports its span.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanforge.llm.texts import alphanumeric_words, table, utf8

# Phrases whose words must stand consecutively, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Opening words of common notices, and their labels.
NOTICES = {
    "licensed under the apache license": "apache",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "this program is free software you can redistribute it": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
}
ERRORS = 2


@dataclass(frozen=True)
class Notice:
    label: str
    text: bytes
    pieces: tuple[tuple[int, bytes], ...]
    pattern: regex.Pattern


def notice(text: str, label: str, errors: int = ERRORS) -> Notice:
    line = text.encode()
    cuts = [i * len(line) // (errors + 1) for i in range(errors + 2)]
    return Notice(label, line, tuple((a, line[a:b]) for a, b in zip(cuts, cuts[1:])),
                  regex.compile(rb"(?b)(?<= )(?:%b){e<=%d}(?= )" % (regex.escape(line, literal_spaces=True), errors)))


def occurrences(line: bytes, part: bytes) -> Iterator[int]:
    at = line.find(part)
    while at >= 0:
        yield at
        at = line.find(part, at + 1)


def matches(line: bytes, pattern: regex.Pattern, start: int, end: int) -> Iterator[regex.Match]:
    """All matches in order. The pattern finds the best one first, so the part before it is searched again."""
    for m in pattern.finditer(line, start, end):
        yield from matches(line, pattern, start, m.start())
        yield m
        start = m.end()


def fuzzy_spans(line: bytes, wanted: Notice, errors: int = ERRORS) -> list[tuple[int, int, int]]:
    """(start, end, errors) of the notice in the line, leftmost first and not overlapping.

    Windows around the seeds that touch are searched as one, so a text full of
    seeds is read once and not once for each of them.
    """
    size, windows = len(wanted.text), []
    for at in sorted(max(0, p - offset - errors - 1) for offset, piece in wanted.pieces for p in occurrences(line, piece)):
        end = at + size + 2 * errors + 2
        if windows and at <= windows[-1][1]:
            windows[-1][1] = max(end, windows[-1][1])
        else:
            windows.append([at, end])
    return [(m.start(), m.end(), sum(m.fuzzy_counts)) for a, b in windows
            for m in matches(line, wanted.pattern, a, min(b, len(line)))]


FOUND = pa.struct([("n_words", pa.int64()), ("phrases", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
                   ("notices", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                                   ("similarity", pa.float64())])))])
FOUND_DDL = ("n_words long, phrases array<struct<label: string, word: long>>, "
             "notices array<struct<label: string, start: long, end: long, similarity: double>>")


def license_notices(text: F.Column, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                    errors: int = ERRORS) -> F.Column:
    """n_words, phrases and notices of a text.

    Words are lower-cased runs of letters and digits. ``phrases`` has every place
    of a phrase, by its first word; ``notices`` has the word range, end exclusive,
    that a notice covers with at most ``errors`` edits, and the share of its
    characters that are right. A null or empty text has no words and no finds.
    """

    @F.arrow_udf(FOUND_DDL)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        exact = [(b" %b " % p.encode(), label) for p, label in phrases.items()]
        fuzzy = [notice(n, label, errors) for n, label in notices.items()]
        for batch in batches:
            rows = []
            for text in utf8(batch):
                words = alphanumeric_words(text)
                line = b" %b " % b" ".join(words)
                places = [(label, at) for phrase, label in exact for at in occurrences(line, phrase)]
                spans = [(n.label, *span, len(n.text)) for n in fuzzy for span in fuzzy_spans(line, n, errors)]
                starts = list(accumulate((len(w) + 1 for w in words), initial=1)) if places or spans else []
                word = lambda at: bisect_right(starts, at) - 1
                rows.append({
                    "n_words": len(words),
                    "phrases": [{"label": label, "word": word(at + 1)} for label, at in places],
                    "notices": [{"label": label, "start": word(a), "end": word(b - 1) + 1, "similarity": 1 - wrong / size}
                                for label, a, b, wrong, size in spans]})
            yield pa.array(rows, FOUND)

    return scan(text)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence labels of every document; the score is that of its closest match."""
    docs = table(spark, data_dir, "documents")
    found = docs.select("doc_id", license_notices(F.col("text")).alias("found")).select("doc_id", "found.*")
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(found)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)))
        .alias("score"), "notices")

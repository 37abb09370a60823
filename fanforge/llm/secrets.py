"""Secrets in texts: known forms, and random strings that a tokenizer gives away.

A tokenizer's vocabulary is made of pieces that are frequent in real text. Words
take few tokens for their length, random keys take many. A long run of key-like
characters with few characters for each token is therefore reported as random.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanforge.llm.texts import table

# Kinds of span, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGNED = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG_HEX = re.compile(r"[0-9a-f]{24}")
KEY_LIKE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Random-looking strings that are no secrets: UUIDs and plain numbers by their form, digests by the word before them.
IDENTIFIERS = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[0-9+/_=-]+")
DIGEST_NAMED = re.compile(r"(?i)(sha-?\d*|md5|digest|checksum|commit|revision|integrity)[^A-Za-z0-9]{0,4}$")

VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHARS_PER_TOKEN = 2.0


@cache
def encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def known_forms(text: str) -> Iterator[tuple[str, int, int]]:
    """Assigned secrets, access keys and long hexadecimal strings, as (kind, start, end)."""
    for m in ASSIGNED.finditer(text):
        if len(m[2]) >= 6:
            yield "assign", *m.span()
    for m in ACCESS_KEY.finditer(text) if "AKIA" in text else ():
        if len(m[0]) >= 20:
            yield "access", *m.span()
    at = LONG_HEX.search(text)
    while at:  # the first 24 digits found start a whole run
        m = HEX.match(text, at.start())
        yield "hex", *m.span()
        at = LONG_HEX.search(text, m.end())


def random_strings(text: str, tokens: tiktoken.Encoding, least: float,
                   known: frozenset[str]) -> Iterator[tuple[str, int, int]]:
    for m in KEY_LIKE.finditer(text):
        run = m[0]
        if run not in known and not IDENTIFIERS.fullmatch(run) \
                and not DIGEST_NAMED.search(text, max(0, m.start() - 16), m.start()):
            # Vocabularies hold few words in capitals, so those are judged as if in lower case.
            capitals = run.isupper() and not any(map(str.isdigit, run))
            if len(run) <= least * len(tokens.encode_ordinary(run.lower() if capitals else run)):
                yield "random", *m.span()


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secrets(text: F.Column, vocabulary: str | None = None, chars_per_token: float = CHARS_PER_TOKEN,
            known: frozenset[str] = frozenset()) -> F.Column:
    """Spans of secrets in a text: kind, start and end in code points, end exclusive.

    They are in order of start, then kind. Spans of one kind never overlap, those
    of different kinds may. ``known`` lists strings to leave out of the random
    ones, such as published digests. A null or empty text has no spans.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = encoding(path)
        for batch in batches:
            found = []
            for text in batch.to_pylist():
                spans = [*known_forms(text), *random_strings(text, tokens, chars_per_token, known)] if text else []
                spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                found.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
            yield pa.array(found, SPANS)

    return scan(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", secrets(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("found", lambda s: s["kind"] != "random")
    return docs.select("doc_id", count("assign"), count("access"), count("hex"),
                       F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
                       count("random"))

"""Token counts by greedy longest match, in time linear in the text.

A trie holds the vocabulary. Where a word leaves the trie, the naive way starts
again after the longest token found; here a failure link leads straight to the
node of the rest that was already read, and a count beside it says how many
tokens are finished on the way. Pieces are counted, never built.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanforge.llm.texts import kept, table

VOCABULARY = "byte_bpe_50k.tiktoken"
# Lengths of words seen before are kept, up to this many words in a worker.
KNOWN_WORDS = 500_000


class LongestMatch:
    """Counts the tokens of words over a vocabulary that has every single byte."""

    def __init__(self, vocabulary: Iterator[bytes]):
        self.children: list[dict[int, int]] = [{}]
        tokens = set()
        for token in vocabulary:
            node = 0
            for byte in token:
                below = self.children[node].setdefault(byte, len(self.children))
                if below == len(self.children):
                    self.children.append({})
                node = below
            tokens.add(node)
        if any(self.children[0].get(b) not in tokens for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        # fail: where to go on when no child fits; done: how many tokens that finishes.
        self.fail, self.done = [0] * len(self.children), [0] * len(self.children)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for byte, below in self.children[node].items():
                queue.append(below)
                if below in tokens:
                    self.fail[below], self.done[below] = 0, 1
                else:
                    at, done = self.fail[node], self.done[node]
                    while byte not in self.children[at]:
                        at, done = self.fail[at], done + self.done[at]
                    self.fail[below], self.done[below] = self.children[at][byte], done
        self.known: dict[bytes, int] = {}

    def count(self, word: bytes) -> int:
        children, fail, done = self.children, self.fail, self.done
        node = total = 0
        for byte in word:
            while byte not in children[node]:
                total += done[node]
                node = fail[node]
            node = children[node][byte]
        while node:
            total += done[node]
            node = fail[node]
        return total

    def total(self, words: list[bytes]) -> int:
        """The tokens of all words, each read with a space before it."""
        known = self.known
        new = [w for w in set(words) if w not in known]
        if len(known) + len(new) > KNOWN_WORDS:
            known.clear()
            new = set(words)
        for word in new:
            known[word] = self.count(b" " + word)
        return sum(map(known.__getitem__, words))


def longest_match(path: str) -> LongestMatch:
    with open(path, "rb") as lines:
        return LongestMatch(base64.b64decode(line.split()[0]) for line in lines)


def token_counts(text: F.Column, vocabulary: str | None = None) -> F.Column:
    """n_words and n_tokens of a text; both are 0 for a null text or one of white space only."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    @F.arrow_udf("n_words long, n_tokens long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = kept(longest_match, path)
        for batch in batches:
            words = [(t or b"").split() for t in batch.cast(pa.binary()).to_pylist()]
            yield pa.StructArray.from_arrays([pa.array(map(len, words), pa.int64()),
                                              pa.array(map(tokens.total, words), pa.int64())], ["n_words", "n_tokens"])

    return count(text)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and longest-match tokens of every document."""
    docs = table(spark, data_dir, "documents")
    return docs.select("doc_id", token_counts(F.col("text")).alias("found")).select("doc_id", "found.*")

"""Language identification by compression.

For each language, zstandard gets a dictionary of raw sample text. A text is
compressed with every dictionary and belongs to the language whose dictionary
makes it smallest. The text is cut into pieces, each compressed on its own, so
that a long text keeps being explained by the dictionary and not by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanforge.llm.texts import kept, table

UNKNOWN = "und"
# What a dictionary is made of: the whole texts of at most this many documents of each language.
SAMPLE_DOCS = 24
LEVEL = 9
PIECE_BYTES = 4_096
# The best language must save this share of the compressed size, less a few bytes that tell
# nothing, against the next one. Texts in a language that was learned nearly all do, random letters
# and other languages don't. So the shorter a text, the less it takes, and the shortest always pass.
MARGIN = 0.05
FREE_BYTES = 40

LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def letters(text: str) -> bytes:
    """Lower-cased words without ASCII digits and punctuation; empty if there is no letter at all."""
    line = b" ".join(text.lower().encode().translate(LETTERS).split())
    return line if not line.isascii() or line.strip() else b""


def has_letter(text: str, line: bytes) -> bool:
    return bool(line) and (line.isascii() or any(map(str.isalpha, text)))


def language_samples(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                     docs: int = SAMPLE_DOCS) -> list[tuple[str, str]]:
    """(language, sample text), the most frequent language first.

    Learns from rows with a text and a language only. The documents are the
    first ones by a hash of their key, so the choice does not depend on order.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    place = F.struct(F.xxhash64(key).alias("hash"), F.col(text).alias("text"))
    counts = rows.groupBy(F.col(lang).alias("lang")).agg(F.count(F.lit(1)).alias("n"))
    chosen = (rows.select(F.col(lang).alias("lang"), place.alias("place"))
              .withColumn("rank", F.expr("row_number() over (partition by lang order by place.hash)"))
              .where(F.col("rank") <= docs).groupBy("lang").agg(F.sort_array(F.collect_list("place")).alias("places")))
    found = chosen.join(counts, "lang").select("lang", "n", F.array_join("places.text", "\n").alias("sample")).collect()
    return [(r.lang, r.sample) for r in sorted(found, key=lambda r: (-r.n, r.lang))]


class Compressors:
    def __init__(self, samples: tuple[tuple[str, str], ...], level: int = LEVEL, piece: int = PIECE_BYTES):
        self.piece, self.by_lang = piece, {}
        for lang, sample in samples:
            if line := letters(sample):
                words = zstandard.ZstdCompressionDict(line, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                words.precompute_compress(level=level)
                self.by_lang[lang] = zstandard.ZstdCompressor(
                    dict_data=words, write_content_size=False, write_dict_id=False)

    def sizes(self, line: bytes) -> list[tuple[int, int, str]]:
        """(compressed bytes, rank by frequency, language), the best first."""
        pieces = [line[i:i + self.piece] for i in range(0, len(line), self.piece)]
        return sorted((sum(len(c.compress(p)) for p in pieces), rank, lang)
                      for rank, (lang, c) in enumerate(self.by_lang.items()))


def language(text: F.Column, samples: list[tuple[str, str]], margin: float = MARGIN,
             free: int = FREE_BYTES) -> F.Column:
    """lang_pred, score and accepted of a text.

    A null text, or one without a letter, is ``und`` with score 0 and rejected;
    so is every text if there are no samples. On equal sizes the language with
    more labelled documents wins. A text that no language fits clearly better
    than the next is rejected. The score is the
    winner's share when each byte saved doubles a language's weight.
    """

    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = kept(Compressors, tuple(samples))
        for batch in batches:
            found = []
            for text in batch.to_pylist():
                line = letters(text or "")
                if not compressors.by_lang or not has_letter(text or "", line):
                    found.append((UNKNOWN, 0.0, False))
                    continue
                sizes = compressors.sizes(line)
                best = sizes[0][0]
                found.append((sizes[0][2], 1 / sum(2.0 ** max(best - s, -60) for s, _, _ in sizes),
                              len(sizes) == 1 or sizes[1][0] - best >= margin * (best - free)))
            columns = zip(*found) if found else ([], [], [])
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()))],
                ["lang_pred", "score", "accepted"])

    return classify(text)


def held_out(key: F.Column) -> F.Column:
    """The quarter of documents that no language model learns from."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    samples = language_samples(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language(F.col("text"), samples).alias("found"))
            .select("doc_id", "held_out", "found.*"))

"""Token ids of many texts at once, each distinct piece of a batch encoded once."""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fanforge.llm.texts import kept

# What a worker keeps of earlier pieces and their ids, in bytes; a full store starts anew.
KNOWN_BYTES = 48 << 20

# Bytes that surely start a character other than white space: white space beyond
# ASCII starts with C2, E1, E2 or E3, and so do some letters, which are left out too.
STARTS_WORD = np.zeros(256, bool)
STARTS_WORD[0x21:0x7F] = STARTS_WORD[0xC3:0xF5] = True
STARTS_WORD[0xE1:0xE4] = False
ENDS_WORD = STARTS_WORD & (np.arange(256) < 0x80)
ALPHANUMERIC = np.array([chr(b).isalnum() and b < 0x80 for b in range(256)])
# An apostrophe may belong to the letters after it, as in "it's".
MARK = ENDS_WORD & ~ALPHANUMERIC & (np.arange(256) != ord("'"))


def piece_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where pieces start that a tokenizer never joins: before the last space between words, around a single
    line break, and between a letter or digit and a punctuation mark.

    ``texts`` are the places at which the texts start. Pieces may be longer than they need be, never shorter.
    """
    before, after = np.empty_like(data), np.empty_like(data)
    before[1:], after[:-1] = data[:-1], data[1:]
    ends = texts[texts > 0] - 1
    before[:1] = after[-1:] = ord(" ")
    before[texts[texts < data.size]] = after[ends] = ord(" ")
    word = STARTS_WORD[after]
    line = (data == ord("\n")) & word & ENDS_WORD[before]
    start = (data == ord(" ")) & word | line | MARK[data] & ALPHANUMERIC[before]
    start[1:] |= line[:-1]
    start[texts[texts < data.size]] = True
    return np.flatnonzero(start)


class Encoder:
    """Encodes whole texts with a tokenizer that splits words at white space.

    A text's ids are those of its pieces. A text that spells out a special token
    is one piece, since white space before a special token counts differently.
    """

    def __init__(self, path: str, end_id: int):
        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        special = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(special) or rb"(?!)")
        self._forget()

    def _forget(self) -> None:
        # Known pieces and the ids of each as bytes; the empty piece stands for the end of a text.
        self.pieces = pa.array([b""])
        self.ids = pa.array([np.array([self.end_id], "<u4").tobytes()])

    def _numbers(self, pieces: pa.Array) -> np.ndarray:
        """Where each distinct piece stands among the known ones, once the new ones are added."""
        if self.pieces.nbytes + self.ids.nbytes > KNOWN_BYTES:
            self._forget()
        at = pc.index_in(pieces, self.pieces)
        new = pieces.filter(at.is_null())
        numbers = at.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        numbers[numbers < 0] = len(self.pieces) + np.arange(len(new))
        found = self.tokenizer.encode_batch_fast(new.cast(pa.string()).to_pylist(), add_special_tokens=False)
        ids = pa.array([array("I", f.ids).tobytes() for f in found], pa.binary())
        self.pieces, self.ids = pa.concat_arrays([self.pieces, new]), pa.concat_arrays([self.ids, ids])
        return numbers

    def __call__(self, texts: list[bytes]) -> tuple[bytes, np.ndarray]:
        """The ids of all texts in a row, each text's followed by the end id, and how many each has.

        Ids are little-endian unsigned 32-bit integers.
        """
        joined = b"".join(texts)
        data = np.frombuffer(joined, np.uint8)
        bounds = np.cumsum([0, *map(len, texts)])
        starts = piece_starts(data, bounds[:-1])
        for match in self.special.finditer(joined):
            text = np.searchsorted(bounds, match.start(), "right")
            starts = starts[(starts <= bounds[text - 1]) | (starts >= bounds[text])]
        offsets = np.append(starts, data.size).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(joined)])
        coded = pieces.dictionary_encode()
        text_ends = np.searchsorted(starts, bounds[1:])
        numbers = self._numbers(coded.dictionary)[coded.indices.to_numpy()]
        found = self.ids.take(pa.array(np.insert(numbers, text_ends, 0)))
        _, places, ids = found.buffers()
        ends = np.frombuffer(places, np.int32)[text_ends + np.arange(1, len(texts) + 1)] // 4
        return ids.to_pybytes()[:4 * int(ends[-1])] if len(ends) else b"", np.diff(ends, prepend=0).astype(np.int64)


def encoder(path: str, end_id: int) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    return kept(Encoder, path, end_id)

"""Exact byte-level BPE ids of whole texts, each distinct word encoded once.

The tokenizer's split pattern never joins a character that is not white space
with white space after it, so a text may be cut there without changing an id.
Arrow finds the distinct pieces of a slice, the tokenizer encodes those it has
not met, and numpy lays the ids out in text order.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracemetrics.llm.textbytes import ranges

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Pieces kept per worker, the first and so the commonest; others are encoded anew in each slice.
MOST_PIECES = 600_000


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class Encoder:
    """Encodes Arrow text buffers with one tokenizer file; make one for each worker process."""

    _made: dict[str, "Encoder"] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, added))) if added else None
        self.pieces = pa.array([], pa.large_binary())
        self.ids, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    @classmethod
    def of(cls, path: str) -> "Encoder":
        """The process's encoder for this file."""
        if path not in cls._made:
            cls._made[path] = cls(path)
        return cls._made[path]

    def _encoded(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces, end to end, and how many each has."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(pieces.cast(pa.large_string()).to_pylist(), add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum())), sizes

    def _cuts(self, body: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Where pieces begin: at safe places, at each text, and around the strings of added tokens, which stay whole."""
        cut = _safe_cuts(body)
        for found in self.added.finditer(body) if self.added else ():
            start, end = found.span()
            if np.searchsorted(borders, start, "right") == np.searchsorted(borders, end, "left"):  # within one text
                cut[start:end] = False
                cut[[start, *([end] if end < len(body) else [])]] = True
        cut[borders[borders < len(body)]] = True
        return np.append(np.flatnonzero(cut), len(body))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts between the borders, end to end, and the ids of each text."""
        body, borders = np.ascontiguousarray(data[offsets[0]:offsets[-1]]), offsets - offsets[0]
        if not len(body):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        cuts = self._cuts(body, borders)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(body)]).dictionary_encode()
        numbers = pc.index_in(pieces.dictionary, self.pieces).fill_null(-1).to_numpy()
        unmet = np.flatnonzero(numbers < 0)
        fresh = pieces.dictionary.take(pa.array(unmet))
        new_ids, sizes = self._encoded(fresh)
        known = len(self.pieces)
        ids, lengths = np.concatenate((self.ids, new_ids)), np.concatenate((self.lengths, sizes))
        starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(sizes) - sizes))
        numbers = numbers.astype(np.int64)
        numbers[unmet] = known + np.arange(len(unmet))
        if known + len(unmet) <= MOST_PIECES:
            self.pieces, self.ids, self.starts, self.lengths = pa.concat_arrays([self.pieces, fresh]), ids, starts, lengths
        numbers = numbers[pieces.indices.to_numpy()]
        sizes = lengths[numbers]
        before = np.concatenate(([0], np.cumsum(sizes)))
        return ids[ranges(starts[numbers], sizes)], np.diff(before[np.searchsorted(cuts, borders)])


def _safe_cuts(body: np.ndarray) -> np.ndarray:
    """Places where the split pattern ends a token, whatever surrounds them.

    These are: white space after a character that is none; an ASCII character after a
    single line feed; and a change between letters, digits and other characters,
    except from an apostrophe to a letter, which may be a contraction. White space
    beyond ASCII begins with the bytes C2, E1, E2 or E3, so no place after a
    character that begins so is cut.
    """
    cut = np.zeros(len(body), bool)
    if len(body) > 1:
        last, this = body[:-1], body[1:]
        solid = (last > 0x20) & (last != 0x7F)  # the byte before certainly ends no white space
        solid[1:] &= ~((last[1:] >= 0x80) & (last[:-1] == 0xC2))
        solid[2:] &= ~((last[2:] >= 0x80) & (last[:-2] >= 0xE1) & (last[:-2] <= 0xE3))
        cut[1:] = ((this == 0x20) | (this == 0x0A)) & solid
        cut[2:] |= (last[1:] == 0x0A) & solid[:-1] & (this[1:] > 0x20) & (this[1:] < 0x7F)
        before, after = _KIND[last], _KIND[this]
        before[1:][(last[:-1] == 0xC3) & (last[1:] != 0x97) & (last[1:] != 0xB7)] = 1  # letters from U+00C0 to U+00FF
        cut[1:] |= (before > 0) & (after > 0) & (before != after) & ~((last == 0x27) & (after == 1))
    return cut


#: 1 for ASCII letters, 2 for digits, 3 for other visible ASCII characters, else 0.
_KIND = np.array([0 if not 0x20 < b < 0x7F else 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(256)], np.uint8)

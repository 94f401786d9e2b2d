"""Subword ids of whole texts at the speed that large corpora need.

A byte-level BPE splits a text into pieces before it merges bytes.  A text can
therefore be cut where a piece is sure to end: before white space, between a
letter and a sign or digit, and after a single line break.  Each different
stretch is encoded once and looked up from then on.  Ids equal those of
encoding the whole text.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa

from meterflow.llm import textbytes as tb

#: Different stretches kept at a time.
_ROOM = 3 << 19
_encoders: dict[tuple[str, bool], "SubwordEncoder"] = {}

#: Last byte, and the byte before it, of the white space outside ASCII:
#: U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
_LAST = np.isin(np.arange(256), [0x85, 0xA0, *range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F])
_BEFORE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])
#: First bytes of those characters.
_LEAD = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_LETTER = np.isin(np.arange(256), [*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"])
_SIGN = (np.arange(256) > 32) & (np.arange(256) < 127) & ~_LETTER
#: A word of Latin letters is one piece, with the space before it.
_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
#: The file writes bytes that don't print as the characters from U+0100 on.
_PRINTS = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SHOWN = {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*_PRINTS}))}
_SPACE = chr(_SHOWN[32])


def byte_characters() -> dict[int, str]:
    """The character that the file writes for each byte."""
    return {b: chr(_SHOWN.get(b, b)) for b in range(256)}


def encoder(tokenizer_file: str, special: bool = False) -> "SubwordEncoder":
    """The encoder of a vocabulary file, kept for later tasks of the same Python worker."""
    if (tokenizer_file, special) not in _encoders:
        _encoders[tokenizer_file, special] = SubwordEncoder(tokenizer_file, special)
    return _encoders[tokenizer_file, special]


class SubwordEncoder:
    """Encodes Arrow columns of text with a byte-level BPE file of the tokenizers library.

    Stretches already encoded stay in a hash table of fixed size, which is
    emptied when it fills up.  With ``special``, the string of a special token in a
    text becomes that token's id, as is the library's default; else it is plain text.
    """

    def __init__(self, tokenizer_file: str, special: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = not special
        added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(map(re.escape, added))) if special and added else None
        size = self.tokenizer.get_vocab_size()
        #: How many bytes each id stands for; the file writes a byte as one character.
        self.id_bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)],
                                 np.int64)
        self.kind = np.uint16 if size <= 1 << 16 else np.uint32
        self._clear()

    def _clear(self) -> None:
        self.table = tb.HashTable(_ROOM)
        self.place = np.zeros(len(self.table.keys), np.int32)
        self.count = np.zeros(len(self.table.keys), np.int32)
        self.pool = np.zeros(1 << 20, self.kind)
        self.used = self.held = 0

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, and the n + 1 places where texts begin and end."""
        return self.encode_bytes(*tb.flat(texts))

    def encode_bytes(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, for bytes laid end to end."""
        starts, ends = self._stretches(data, bounds)
        if not len(starts):
            return np.zeros(0, self.kind), np.zeros(len(bounds), np.int64)
        ids, sizes = [], []
        step = _ROOM  # so many new stretches always find room
        for i in range(0, len(starts), step):
            s, e = starts[i:i + step], ends[i:i + step]
            slot = self._slots(data, s, e)
            sizes.append(self.count[slot].astype(np.int64))
            ids.append(self.pool[tb.runs(self.place[slot].astype(np.int64), sizes[-1])])
        before = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        return np.concatenate(ids), before[np.searchsorted(starts, bounds)]

    def _stretches(self, data, bounds):
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        space = tb.is_space(data)
        begins = np.zeros(len(data), bool)
        cut = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        begins[cut[~(_LAST[data[cut - 1]] & _BEFORE[data[np.maximum(cut - 2, 0)]])]] = True
        begins[bounds[:-1][bounds[:-1] < len(data)]] = True
        line = np.flatnonzero(begins[:-1] & ((data[:-1] - np.uint8(9)) < 5)
                              & ~space[1:] & ~_LEAD[data[1:]]) + 1
        begins[1:] |= _LETTER[data[:-1]] & _SIGN[data[1:]]
        begins[line] = True
        for found in self.special.finditer(data) if self.special else ():
            a, b = found.span()
            if np.searchsorted(bounds, a, "right") == np.searchsorted(bounds, b - 1, "right"):
                begins[a:b] = False
                begins[a] = True
                begins[b:b + 1] = True
        starts = np.flatnonzero(begins)
        return starts, np.append(starts[1:], len(data))

    def _slots(self, data, starts, ends) -> np.ndarray:
        """Where each stretch stands in the table, after encoding those it lacked."""
        keys = tb.hashes(data, starts, ends)
        slot, found = self.table.find(keys)
        if not found.all():
            lacking = np.flatnonzero(~found)
            fresh, first = np.unique(keys[lacking], return_index=True)
            if self.held + len(fresh) > _ROOM:
                self._clear()
                fresh, first = np.unique(keys, return_index=True)
                lacking = np.arange(len(keys))
            at = lacking[first]
            self._add(fresh, *self._merge(data, starts[at], ends[at]))
            slot, found = self.table.find(keys)
        return slot

    def _add(self, keys, ids, sizes) -> None:
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(max(len(self.pool), len(ids)),
                                                            self.kind)])
        self.pool[self.used:self.used + len(ids)] = ids
        slot = self.table.add(keys)
        self.place[slot] = self.used + np.cumsum(sizes) - sizes
        self.count[slot] = sizes
        self.used += len(ids)
        self.held += len(keys)

    def _merge(self, data, starts, ends) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new stretches, end to end, and how many each has."""
        ids: list[int] = []
        sizes = []
        merge, text = self.tokenizer.model.tokenize, data.tobytes()
        for s, e in zip(starts.tolist(), ends.tolist()):
            piece = text[s:e].decode()
            if not _WORD.fullmatch(piece):
                found = self.tokenizer.encode(piece, add_special_tokens=False).ids
            else:
                if len(piece) < e - s:
                    piece = text[s:e].decode("latin-1").translate(_SHOWN)
                elif piece[0] == " ":
                    piece = _SPACE + piece[1:]
                found = [x.id for x in merge(piece)]
            ids += found
            sizes.append(len(found))
        return np.array(ids, self.kind), np.array(sizes, np.int64)

"""Token ids of whole texts, with a bounded memory of pieces already encoded.

The tokenizers used here never join text across the start of white space, nor a
run of letters with what follows it, so a text can be cut there and its pieces
encoded alone.  Most pieces of a corpus
repeat, and a repeated one costs a lookup instead of a run of the merge rules.
"""

from __future__ import annotations

import gc
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

_REMEMBERED = 300_000
"""Pieces held in each of two generations; a piece that is used again moves to the newer one."""
_GROUP_CHARS = 1 << 22
_OTHER, _LETTER, _WHITE, _LONG = range(4)
_CLASS = np.full(256, _OTHER, np.uint8)
_CLASS[[*range(65, 91), *range(97, 123)]] = _LETTER
_CLASS[[*range(9, 14), 32]] = _WHITE
_CLASS[128:] = _LONG
"""Kinds of UTF-8 bytes; long characters consist of bytes from 128 on."""


def _piece_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where pieces start in the bytes of texts that start at ``texts``.

    A piece is white space with what follows it.  If that starts with Latin letters before an ASCII character, the
    piece ends after them.  Long characters that may be white space are left with what follows them.
    """
    kind = _CLASS[data]
    accented = np.flatnonzero(data[:-1] == 0xC3)
    accented = accented[data[accented + 1] & 0x3F != 0x17]
    accented = accented[data[accented + 1] & 0x3F != 0x37]
    kind[accented] = kind[accented + 1] = _LETTER
    first = np.zeros(len(data) + 1, bool)
    first[texts] = True
    before = np.concatenate([[_WHITE], kind[:-1]])
    before[first[:-1]] = _WHITE
    cut = first[:-1] | ((kind == _WHITE) & (before != _WHITE))
    after_long = np.flatnonzero((kind == _WHITE) & (before == _LONG))
    one, two, three = (data[np.maximum(after_long - n, 0)] for n in (1, 2, 3))
    cut[after_long[((two == 0xC2) & ((one == 0x85) | (one == 0xA0)))
                   | ((three >= 0xE1) & (three <= 0xE3) & ((two == 0x80) | (two == 0x81) | (two == 0x9A)))]] = False
    letter = np.append(kind == _LETTER, False)
    inside = letter[:-1] & letter[1:] & ~first[1:]
    starts = np.flatnonzero(letter[:-1] & ~np.append(False, inside[:-1]))
    ends = np.flatnonzero(letter[:-1] & ~inside) + 1
    ends = ends[(before[starts] == _WHITE) & (ends < len(data))]
    cut[ends[kind[ends] == _OTHER]] = True
    return np.flatnonzero(cut)


class PieceTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer gives for whole texts."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.model._resize_cache(0)  # pieces that repeat are remembered here
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text.  Texts are taken in groups, so that only a few are held as pieces at a time."""
        out, group, chars = [], [], 0
        gc.disable()  # nothing here is cyclic, and the collector would walk all pieces again and again
        try:
            for text in texts:
                group.append(text.encode())
                chars += len(text)
                if chars > _GROUP_CHARS:
                    out += self._encode_group(group)
                    group, chars = [], 0
            return out + self._encode_group(group)
        finally:
            gc.enable()

    def _encode_group(self, texts: list[bytes]) -> list[bytes]:
        data = b"".join(texts)
        if not data:
            return [b""] * len(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        starts = _piece_starts(np.frombuffer(data, np.uint8), bounds)
        offsets = np.append(starts, len(data))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]) \
            .dictionary_encode()
        distinct = self._ids_of(pieces.dictionary.to_pylist())
        sizes = np.fromiter(map(len, distinct), np.int64, len(distinct)) // 4
        which = pieces.indices.to_numpy()
        lengths = sizes[which]
        ends = np.cumsum(lengths)
        shift = (np.cumsum(sizes) - sizes)[which] - (ends - lengths)
        ids = np.frombuffer(b"".join(distinct), "<u4")[np.repeat(shift, lengths) + np.arange(ends[-1])].tobytes()
        at = (np.append(0, ends)[np.searchsorted(starts, bounds)] * 4).tolist()
        return [ids[a:b] for a, b in zip(at, at[1:])]

    def _ids_of(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of distinct pieces."""
        if len(self.known) > _REMEMBERED:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        found = list(map(known.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        unseen = []
        for i in missing:
            ids = found[i] = older.get(pieces[i])
            if ids is None:
                unseen.append(i)
        encoded = self.tokenizer.encode_batch_fast([pieces[i].decode() for i in unseen], add_special_tokens=False)
        for i, e in zip(unseen, encoded):
            found[i] = array("I", e.ids).tobytes()
        known.update((pieces[i], found[i]) for i in missing)
        return found


@lru_cache(maxsize=2)
def tokenizer_at(path: str) -> PieceTokenizer:
    """One tokenizer for each file and Python process."""
    return PieceTokenizer(path)

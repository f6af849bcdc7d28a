"""Range coder for token ids that predicts an id from the two before it, from the last one, and from how common it is.

Ids below 2**16 are cut into blocks.  Every block starts from an empty model
and has its own checksum, so it can be read alone.  An id is looked up among
those that followed the last two ids.  If it is new there, an escape is coded
and it is looked up after the last id, then among all ids seen, then among all
there are.  The block teaches how likely an escape is, by how many ids followed and
how many of them differed.  A shorter context is only asked for what is new in
the longer ones, so it counts in how many of those an id came, not how often.

A block is coded in rounds, and the model learns the ids of a round at its end.
Within a round, lanes code consecutive stretches, and one step codes the next
choice of every lane with array operations.  Everything is computed in integers,
so that any machine reads what another wrote.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2_000_000
"""Ids of a block; only the last one of a stretch is shorter.  With what fills up its lanes it stays below 2**21."""
LANES = 2048
LANE_IDS = 1400
"""Ids that a lane has at least, if the block has as many."""

_IDS = 1 << 16
_BITS = 21
_LOW = (1 << _BITS) - 1
_STEPS = 64
"""Steps that are prepared at a time."""
_FIRST_IDS = 8
"""Ids that a round has for each lane at least."""
_FEW = 1 << 16
"""Until so many ids are known, a round adds an eighth of them; later it doubles them."""
_UNIT = 4
"""Weight of an id seen once; the weight of an escape is finer."""
_CLASS = np.searchsorted([1, 2, 3, 4, 5, 7, 10, 15, 25, 50, 120], np.arange(256), "right").astype(np.int16)
"""Classes of how many ids followed a context; two of them and the sort of context are its kind."""
_KINDS = 5 * 144
_PRIOR = 1 + 20_000 // (np.arange(_IDS) + 50)
"""Weights of ids not seen yet.  Tokenizers number the pieces they learn by how common these are."""


def _sums(values: np.ndarray, kind: type = np.int32) -> np.ndarray:
    """The sum of the values before each, and of all."""
    out = np.zeros(len(values) + 1, kind)
    np.cumsum(values, dtype=kind, out=out[1:])
    return out


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and the number among them of each key."""
    ordered = keys << _BITS
    ordered |= np.arange(len(keys))
    ordered.sort()
    at = ordered & _LOW
    ordered >>= _BITS
    new = np.append(True, ordered[1:] != ordered[:-1])[:len(keys)]
    numbers = np.empty(len(keys), np.int32)
    numbers[at] = np.cumsum(new, dtype=np.int32) - 1
    return ordered[new], numbers


class _Contexts:
    """What followed what in a stretch of ids.

    Contexts are the distinct pairs of neighbours, then the single ids, then one for all ids seen and one for all there
    are.  An entry is an id that can follow one of them.  Entries are in the order of contexts and ids.
    """

    def __init__(self, ids: np.ndarray) -> None:
        keys = ids.astype(np.int64)
        keys[1:] |= keys[:-1] << 16
        pairs, self.pair = _numbered(keys)
        triples, self.triple = _numbered((self.pair[:-1].astype(np.int64) << _BITS) + self.pair[1:])
        self.pairs, self.triples = len(pairs), len(triples)
        self.seen = self.pairs + _IDS
        self.word = (pairs & (_IDS - 1)).astype(np.int32)
        every = np.arange(_IDS, dtype=np.int32)
        self.next = np.concatenate([(triples & _LOW).astype(np.int32), np.arange(self.pairs, dtype=np.int32),
                                    every + self.pairs, every + self.pairs])
        """The context after each entry."""
        self.shorter = np.concatenate([self.word + self.pairs, np.full(_IDS, self.seen), [self.seen + 1]]).astype(np.int32)
        sizes = np.concatenate([np.bincount(triples >> _BITS, minlength=self.pairs),
                                np.bincount(pairs >> 16, minlength=_IDS), [_IDS, _IDS]])
        self.edges = _sums(sizes)
        self.levels = _sums([self.triples, self.pairs, _IDS])
        """The first entries of pairs, of single ids, of all ids seen and of all there are."""


class _Model:
    """Frequencies of what followed each context in the first ``known`` ids of a stretch.

    An escape from context c leads to context ``escaped`` + c.  That has the entries of the next shorter one, without the
    ids that c knows.
    """

    def __init__(self, contexts: _Contexts, known: int, escapes: np.ndarray) -> None:
        _, at, _, end = contexts.levels
        triples = np.bincount(contexts.triple[:max(known - 1, 0)], minlength=contexts.triples)
        pairs = np.bincount(contexts.next[:at][triples > 0], minlength=contexts.pairs)
        words = np.bincount(contexts.word[pairs > 0], minlength=_IDS)
        self.count = np.concatenate([triples, pairs, words, _PRIOR], dtype=np.int32, casting="same_kind")
        self.ahead = _sums(self.count)
        some = self.count[:end] > 0
        self.barred = _sums(np.concatenate([pairs[contexts.next[:at]], words[contexts.word], _PRIOR]) * some, np.int64)
        """Weight in the next shorter context of all entries before each."""
        start, barred = self.ahead[contexts.edges], self.barred[contexts.edges[:-1]]
        total, different = np.diff(start), np.diff(_sums(some)[contexts.edges[:-1]])
        self.escaped = len(different)
        different = np.append(different, _IDS)
        self.total = np.append(total[:-1], total[contexts.shorter] - np.diff(barred)).astype(np.int32)
        self.start = np.append(start[:-2], start[contexts.shorter])
        different = np.append(different[:-1], different[contexts.shorter] - different[:-1])
        self.kind = _CLASS.take(self.total, mode="clip") * 12 + _CLASS.take(different, mode="clip")
        for first in (contexts.pairs, contexts.seen, self.escaped, self.escaped + contexts.pairs):
            self.kind[first:] += 144
        found, missed = escapes
        self.escape = np.clip(self.total * (missed * _UNIT * 256 // found)[self.kind] >> 8, 1, 1 << _BITS).astype(np.int32)
        self.escape[-1] = 0


def _no_escapes() -> np.ndarray:
    """How often a choice of each kind found its id, and how often it did not."""
    return np.ones((2, _KINDS), np.int64)


def _learn(escapes: np.ndarray, kind: np.ndarray, missed: np.ndarray) -> None:
    escapes += np.bincount((kind + missed * np.int16(_KINDS)).ravel(), minlength=2 * _KINDS).reshape(2, _KINDS)


class _Encoder:
    def __init__(self, lanes: int) -> None:
        self.low, self.width = np.zeros(lanes, np.int64), np.full(lanes, 1 << 48)
        self.out, self.used = np.zeros((64, lanes), np.int32), np.zeros(lanes, np.int64)

    def code(self, first: np.ndarray, size: np.ndarray, total: np.ndarray) -> None:
        """Code a choice for every lane: ``size`` parts of ``total``, after the ``first`` ones."""
        part = self.width // total
        self.low += first * part
        np.multiply(size, part, out=self.width)
        narrow = np.flatnonzero(self.width < 1 << 32)
        while len(narrow):
            self.shift_out(narrow)
            narrow = narrow[self.width[narrow] < 1 << 32]

    def shift_out(self, some: np.ndarray) -> None:
        used, low = self.used[some], self.low[some]
        if used.max() >= len(self.out):
            self.out = np.concatenate([self.out, np.zeros_like(self.out)])
        self.out[used, some] = low >> 32
        self.used[some] = used + 1
        self.low[some] = (low & 0xFFFFFFFF) << 16
        self.width[some] <<= 16

    def finish(self) -> bytes:
        """The words of every lane, after how many there are.  Zeros are to be read after the last word of a lane."""
        self.low += 0xFFFFFFFF
        self.shift_out(np.arange(len(self.low)))
        for row in range(int(self.used.max()) - 1, 0, -1):
            self.out[row - 1] += self.out[row] >> 16
        words = self.out.T[np.arange(len(self.out)) < self.used[:, None]]
        return self.used.astype("<u4").tobytes() + (words & 0xFFFF).astype("<u2").tobytes()


def _lane_starts(choices: np.ndarray, depth: np.ndarray, lanes: int, steps: int) -> list[int]:
    """Where lanes start that make ``steps`` choices each, and where the ids end that they finish.

    A lane starts without a context, so its first two ids take other numbers of choices than ``choices``.
    """
    before = _sums(choices)
    owner = np.repeat(np.arange(len(choices), dtype=np.int32), choices)
    starts = [0]
    for _ in range(lanes):
        at = starts[-1]
        first_two = 5 - min(depth[at], 1) - min(depth[at + 1], 2)
        starts.append(int(owner[before[at + 2] + steps - first_two]))
    return starts


def _encode(ids: np.ndarray, lanes: int) -> bytes:
    """Code a block."""
    count, known, rounds = len(ids), 0, []
    ids = np.resize(ids, count + 16 * lanes).astype(np.int32)  # what fills up the last steps
    escapes, coder, span = _no_escapes(), _Encoder(lanes), 0
    while known < count:
        end = known + max(_FIRST_IDS * lanes, known // 8 if known < _FEW else known)
        last = end + known // 4 >= count
        end = count if last else end
        own = slice(known, len(ids) if last else end)
        if own.stop > span:
            span = len(ids) if last else min(len(ids), 3 * end)
            contexts = _Contexts(ids[:span])
        model = _Model(contexts, known, escapes)
        # by level, from 0 for all ids there are to 3 for those after the last two
        entries = np.stack([ids[own], ids[own], contexts.pair[own], np.append(np.int32(0), contexts.triple)[own]])
        entries += contexts.levels[::-1, None]
        previous = np.append(np.int32(0), contexts.pair)[own]
        owners = np.stack([np.full_like(previous, contexts.seen + 1), np.full_like(previous, contexts.seen),
                           np.append(np.int32(0), ids)[own] + np.int32(contexts.pairs), previous])
        depth = (model.count[entries[1:]] > 0).sum(0)
        top = 2 + (model.count[contexts.triples + previous] > 0)
        choices = top - np.minimum(depth, top) + 1
        total = int(choices[:end - known].sum())
        steps = max(8, -(-total // lanes)) if last else total // lanes - 4
        starts = np.array(_lane_starts(choices, depth, lanes, steps))
        # a lane also begins the id that the next lane starts with
        at = np.sort(np.concatenate([np.arange(starts[-1] + 1), starts[1:-1]]))
        heads = starts[:-1] + np.arange(lanes)
        top = top[at]
        top[heads], top[heads + 1] = 1, 2
        depth = np.minimum(depth[at], top)
        choices = top - depth + 1
        before = _sums(choices)[:-1]
        which = np.repeat(np.arange(len(at), dtype=np.int32), choices)
        for step in range(0, steps, _STEPS):
            choice = before[heads] + np.arange(step, min(step + _STEPS, steps))[:, None]
            chosen = which.take(choice)
            level = top.take(chosen) + before.take(chosen) - choice
            missed, escaped = level > depth.take(chosen), level < top.take(chosen)
            index = level * entries.shape[1] + at.take(chosen)
            entry = entries.take(index)
            index += escaped * entries.shape[1]  # in the context that did not know the id
            context = owners.take(index)
            barred = escaped * (model.barred.take(entries.take(index), mode="clip")
                                - model.barred.take(contexts.edges.take(context), mode="clip"))
            context += escaped * model.escaped
            total, escape = model.total.take(context) * _UNIT, model.escape.take(context)
            first = np.where(missed, total, (model.ahead.take(entry) - model.start.take(context) - barred) * _UNIT)
            size = np.where(missed, escape, model.count.take(entry) * _UNIT)
            for parts in zip(first, size, total + escape):
                coder.code(*parts)
            _learn(escapes, model.kind.take(context), missed)
        known += int(starts[-1])
        rounds.append(steps)
    return np.array([len(rounds), *rounds], "<u4").tobytes() + coder.finish()


def _decode(coded: bytes, count: int, lanes: int) -> np.ndarray:
    """The ids of a block."""
    rounds = np.frombuffer(coded, "<u4", int.from_bytes(coded[:4], "little"), 4).tolist()
    at = 4 * (1 + len(rounds))
    sizes = np.frombuffer(coded, "<u4", lanes, at).astype(np.int64)
    used = np.cumsum(sizes + 2) - sizes - 2
    words = np.zeros(int(sizes.sum()) + 2 * lanes, np.int64)
    words[np.arange(len(words) - 2 * lanes) + np.repeat(2 * np.arange(lanes), sizes)] = \
        np.frombuffer(coded, "<u2", offset=at + 4 * lanes)
    value, width = (words[used] << 32) + (words[used + 1] << 16) + words[used + 2], np.full(lanes, 1 << 48)
    used += 3
    ids, escapes = np.empty(0, np.int64), _no_escapes()
    for steps in rounds:
        contexts = _Contexts(ids)
        model = _Model(contexts, len(ids), escapes)
        entries = np.repeat(np.arange(len(model.count), dtype=np.int32), model.count)
        items = np.stack([model.ahead[:-1], model.count, contexts.next, contexts.next], 1, dtype=np.int32, casting="same_kind")
        # where the ids that a longer context knows are left out of the next shorter one
        escaped, start = model.escaped, model.start.astype(np.int64)
        start[escaped:] -= model.barred[contexts.edges[:escaped]]
        _, pairs, singles, end = contexts.levels
        same = np.concatenate([contexts.next[:pairs] + pairs, contexts.word + singles, np.arange(end, end + _IDS)])
        gaps = np.repeat((np.arange(escaped) << 24) - start[escaped:], np.diff(contexts.edges[:-1]))
        gaps += model.ahead[same] - model.barred[:-1]
        del same
        after = np.append(np.arange(escaped), contexts.shorter) + escaped
        nodes = np.stack([model.total, model.escape, start, after], 1)
        visited, found = np.empty((2, steps, lanes), np.int32)
        context = np.full(lanes, contexts.seen)
        for step in range(steps):
            total, escape, start, after = nodes.take(context, 0).T
            part = width // (total * _UNIT + escape)
            first = value // part // _UNIT
            missed = first >= total
            place = first + start
            some = np.flatnonzero((context >= escaped) & ~missed)
            place[some] += model.barred.take(np.searchsorted(gaps, (context[some] - escaped << 24) + first[some], "right"))
            ahead, weight, following, _ = items.take(entries.take(place, mode="clip"), 0).T
            value -= np.where(missed, total, first - place + ahead) * _UNIT * part
            width = np.where(missed, escape, weight * _UNIT) * part
            narrow = np.flatnonzero(width < 1 << 32)
            while len(narrow):
                value[narrow] = (value[narrow] << 16) + words[used[narrow]]
                used[narrow] += 1
                width[narrow] <<= 16
                narrow = narrow[width[narrow] < 1 << 32]
            visited[step], found[step] = context, np.where(missed, -1, following)
            context = np.where(missed, after, following)
        missed = found < 0
        _learn(escapes, model.kind[visited], missed)
        ids = np.append(ids, np.append(contexts.word, np.arange(_IDS))[found.T[~missed.T]])
    return ids[:count]


def encode_ids(ids: np.ndarray) -> tuple[list[bytes], list[int]]:
    """The coded blocks of a stretch of ids and the crc32 of each."""
    blocks = []
    for start in range(0, len(ids), BLOCK_IDS):
        own = ids[start:start + BLOCK_IDS]
        blocks.append(_encode(own, min(LANES, 1 + len(own) // LANE_IDS)))
    return blocks, [zlib.crc32(block) for block in blocks]


def decode_ids(blocks: list[bytes], sums: list[int], count: int) -> np.ndarray:
    """The ``count`` ids of coded blocks.  Raises ValueError where a block does not match its checksum."""
    out = np.empty(count, "<u4")
    for i, (block, expected) in enumerate(zip(blocks, sums, strict=True)):
        if zlib.crc32(block) != expected:
            raise ValueError(f"block {i} of the token file is damaged")
        own = out[i * BLOCK_IDS:(i + 1) * BLOCK_IDS]
        own[:] = _decode(block, len(own), min(LANES, 1 + len(own) // LANE_IDS))
    return out

"""Adaptive context-mixing range coder for token ids.

Ids are cut into blocks of 1,024. Every block starts from a fresh model and is
coded on its own; all blocks of a frame advance together, one id at a time, as
numpy arrays, so encoder and decoder stay fast without compiled code.

An id is predicted from three orders. The last two ids name an order-2 guess,
the last id an order-1 guess; each guess gets a share of the probability that
follows its past success and how often the same guess held before. The rest
goes to an order-0 model of id magnitudes. A carry-less range coder turns the
shares into 16-bit words.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 1024
LANES = 4096
SLOTS_1, SLOTS_2 = 1 << 9, 1 << 10
SHARE = 1 << 16
TINY = np.uint64(1 << 44)
WORD = np.uint64(16)
TOP = np.uint64(48)


def _magnitudes() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order-0 classes: ids below 8 alone, larger ones by length and next two bits."""
    ids = np.arange(1 << 16)
    length = np.frexp(ids)[1].astype(np.int64) - 1
    wide = np.maximum(length - 2, 0)
    classes = np.where(ids < 8, ids, 8 + (length - 3) * 4 + ((ids >> wide) & 3))
    first = np.searchsorted(classes, np.arange(classes.max() + 1))
    size = np.diff(np.append(first, len(ids)))
    return classes, first, size


CLASS, FIRST, SIZE = _magnitudes()
BITS = np.log2(SIZE).astype(np.uint64)
# What one more id of a class adds to the running totals of the classes; totals stay below 2**16 in a block.
GAIN = (24 * np.triu(np.ones((len(SIZE), len(SIZE)), np.uint16))).astype(np.uint16)


class Lanes:
    """Coder registers of many blocks; the subclasses say how words leave or enter."""

    def __init__(self, n: int):
        self.low = np.zeros(n, np.uint64)
        self.range = np.full(n, np.iinfo(np.uint64).max)

    def narrow(self, live: int, start: np.ndarray, span: np.ndarray) -> None:
        """Move the first ``live`` blocks into part of their range, and shift settled words out."""
        low = self.low[:live] + start
        self.low[:live], self.range[:live] = low, span
        at = None
        while True:
            same = (low ^ (low + span)) >> TOP == 0
            move = np.flatnonzero(same | (span < TINY))
            if not len(move):
                return
            at = move if at is None else at[move]
            low, span = low[move], span[move]
            # A short range across a word boundary is cut at the boundary.
            span = np.where(same[move], span, (~low + np.uint64(1)) & (TINY - np.uint64(1)))
            self.shift(at, low >> TOP)
            low, span = low << WORD, span << WORD
            self.low[at], self.range[at] = low, span


class Encoder(Lanes):
    def __init__(self, ids: np.ndarray):
        super().__init__(len(ids))
        self.ids = np.ascontiguousarray(ids.T)
        self.width = 3 * ids.shape[1] + 8
        self.words = np.zeros(len(ids) * self.width, np.uint16)
        self.next = np.arange(len(ids)) * self.width

    def shift(self, at: np.ndarray, word: np.ndarray) -> None:
        to = self.next[at]
        self.words[to] = word
        self.next[at] = to + 1

    def choose(self, step: int, second: np.ndarray, first: np.ndarray, *_) -> np.ndarray:
        ids = self.ids[step, : len(first)]
        return np.where(ids == second, 0, 2 - (ids == first))

    def classify(self, step: int, at: np.ndarray, *_) -> np.ndarray:
        return CLASS[self.ids[step, at]]

    def offset(self, step: int, at: np.ndarray, kind: np.ndarray, *_) -> np.ndarray:
        return self.ids[step, at] - FIRST[kind]

    def finish(self) -> list[bytes]:
        every = np.arange(len(self.low))
        for _ in range(4):
            self.shift(every, self.low >> TOP)
            self.low <<= WORD
        return [self.words[k * self.width : end].tobytes() for k, end in enumerate(self.next)]


class Decoder(Lanes):
    def __init__(self, blocks: list[bytes]):
        super().__init__(len(blocks))
        sizes = np.array([len(b) // 2 for b in blocks], np.int64)
        self.words = np.append(np.frombuffer(b"".join(blocks), np.uint16), np.zeros(4, np.uint16)).astype(np.uint64)
        self.next = np.cumsum(sizes) - sizes
        self.code = np.zeros(len(blocks), np.uint64)
        for _ in range(4):
            self.shift(np.arange(len(blocks)), None)

    def shift(self, at: np.ndarray, _) -> None:
        to = self.next[at]
        self.code[at] = (self.code[at] << WORD) | self.words[to]
        self.next[at] = to + 1

    def choose(self, step: int, second: np.ndarray, first: np.ndarray, unit: np.ndarray, share2: np.ndarray, both: np.ndarray) -> np.ndarray:
        live = len(first)
        value = (self.code[:live] - self.low[:live]) // unit
        return (value >= share2).astype(np.int64) + (value >= both)

    def classify(self, step: int, at: np.ndarray, start: np.ndarray, unit: np.ndarray, upto: np.ndarray) -> np.ndarray:
        value = (self.code[at] - self.low[at] - start) // unit
        return np.count_nonzero(upto <= np.minimum(value, upto[:, -1] - np.uint16(1)).astype(np.uint16)[:, None], axis=1)

    def offset(self, step: int, at: np.ndarray, kind: np.ndarray, start: np.ndarray, unit: np.ndarray) -> np.ndarray:
        return np.minimum((self.code[at] - self.low[at] - start) // unit, (SIZE[kind] - 1).astype(np.uint64)).astype(np.int64)


def _run(coder: Encoder | Decoder, lengths: np.ndarray) -> np.ndarray:
    """Advance all blocks id by id; lengths fall from block to block."""
    n, steps = len(lengths), int(lengths.max(initial=0))
    out = np.zeros((steps, n), np.uint16)
    guess1, guess2 = np.zeros(n * SLOTS_1, np.uint16), np.zeros(n * SLOTS_2, np.uint16)
    trust2 = np.zeros(n * SLOTS_2, np.uint8)
    success1, success2 = np.full(n, SHARE // 4), np.full(n * 4, SHARE // 8)
    upto = np.tile(np.arange(1, len(SIZE) + 1, dtype=np.uint16), (n, 1))
    last, last2 = np.zeros(n, np.int64), np.zeros(n, np.int64)
    every = np.arange(n)
    for step in range(steps):
        live = int(np.searchsorted(-lengths, -step))
        at, last, last2 = every[:live], last[:live], last2[:live]
        hashed = last * 40503
        slot1 = (hashed >> 4 & (SLOTS_1 - 1)) + at * SLOTS_1
        slot2 = (hashed + last2 * 30011 >> 4 & (SLOTS_2 - 1)) + at * SLOTS_2
        first, second, trust = guess1.take(slot1), guess2.take(slot2), trust2.take(slot2)
        tried = at * 4 + trust
        chance2, chance1 = success2.take(tried), success1[:live]
        share2 = 32 + (chance2 * 60000 >> 16)
        both = share2 + 32 + (first != second) * (chance1 * (SHARE - 1024 - share2) >> 16)

        unit = coder.range[:live] >> WORD
        share2_, both_ = share2.astype(np.uint64), both.astype(np.uint64)
        which = coder.choose(step, second, first, unit, share2_, both_)
        held = which == 0
        start = unit * np.where(held, np.uint64(0), np.where(which == 1, share2_, both_))
        span = unit * np.where(held, share2_, np.where(which == 1, both_ - share2_, np.uint64(SHARE) - both_))
        ids = np.where(held, second, first)
        rest = np.flatnonzero(which == 2)
        if len(rest):
            own, begun = upto[rest], start[rest]
            unit = span[rest] // own[:, -1]
            kind = coder.classify(step, rest, begun, unit, own)
            flat = np.arange(len(rest)) * own.shape[1] + kind
            after, before = own.take(flat), own.take(flat - 1) * (kind > 0)
            begun = begun + unit * before
            unit = unit * (after - before) >> BITS[kind]
            offset = coder.offset(step, rest, kind, begun, unit)
            start[rest], span[rest] = begun + unit * offset.astype(np.uint64), unit
            ids[rest] = FIRST[kind] + offset
            upto[rest] = own + GAIN[kind]
        coder.narrow(live, start, span)

        success2[tried] = chance2 + (held * (SHARE - 1) - chance2 >> 4)
        success1[:live] += ~held * ((which == 1) * (SHARE - 1) - chance1 >> 4)
        trust2[slot2] = held * np.minimum(trust + 1, 3)
        guess2[slot2] = ids
        guess1[slot1] = ids
        out[step, :live] = ids
        last2, last = last, ids.astype(np.int64)
    return out.T


def _lengths(total: int) -> np.ndarray:
    full, rest = divmod(total, BLOCK_IDS)
    return np.array([BLOCK_IDS] * full + [rest] * (rest > 0), np.int64)


def encode_ids(ids: np.ndarray) -> list[bytes]:
    """Code 16-bit ids as independent blocks of up to 1,024 ids."""
    lengths, blocks = _lengths(len(ids)), []
    padded = np.zeros(len(lengths) * BLOCK_IDS, np.uint16)
    padded[: len(ids)] = ids
    padded = padded.reshape(-1, BLOCK_IDS).astype(np.int64)
    for at in range(0, len(lengths), LANES):
        coder = Encoder(padded[at : at + LANES])
        _run(coder, lengths[at : at + LANES])
        blocks += coder.finish()
    return blocks


def decode_ids(blocks: list[bytes], total: int) -> np.ndarray:
    """The ids that :func:`encode_ids` coded."""
    lengths = _lengths(total)
    parts = []
    for at in range(0, len(blocks), LANES):
        own = lengths[at : at + LANES]
        ids = _run(Decoder(blocks[at : at + LANES]), own)
        parts += [ids[:-1].ravel(), ids[-1, : own[-1]]]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint16)

"""Arithmetic coding of token ids with adaptive, mixed predictions.

A block's model learns from its own earlier ids only. Two tables guess the next id from the
last one (order 1) and the last two (order 2); order 0 gives every id a chance by how often its class
of neighbouring ids came so far. How often guesses of each standing came true sets their weights in the
mixture, and a range coder narrows its interval to the id's part of it. Thousands of blocks are coded in
step, one vector operation for all of them, so a block's state is kept small.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 2048
_SLOTS = 10                # bits of a guess table's size
_ONE = 1 << 12             # weights of a mixture add up to this
_LEAST = 64                # the smallest weight
_MASS = 1 << 18            # what all seen ids add to the counts, besides 1 for each id of the vocabulary
_RECOUNTS = {32, 128, 512, 1280}  # ids after which the counts are brought up to date
_CLASS_BITS = 5            # ids that agree in so many bits after their first one share a class
_LOW_WORD, _WORD = np.uint64(0xFFFFFFFF), np.uint64(32)


def _class_starts(vocabulary: int) -> np.ndarray:
    """First id of each class, then the vocabulary's size: single small ids, then ever wider ranges."""
    starts, width = list(range(1 << _CLASS_BITS)), 1
    while starts[-1] + width < vocabulary:
        starts += range(starts[-1] + width, 2 * (starts[-1] + width), width)
        width *= 2
    return np.array([x for x in starts if x < vocabulary] + [vocabulary])


class _Model:
    def __init__(self, blocks: int, vocabulary: int):
        self.starts = _class_starts(vocabulary)
        self.widths = np.diff(self.starts)
        self.classes = len(self.widths)
        self.class_of = np.repeat(np.arange(self.classes), self.widths)
        rows = np.arange(blocks)
        self.slot_rows, self.level_rows, self.class_rows = rows << _SLOTS, rows << 2, rows * (self.classes + 1)
        self.tables = np.zeros((2, blocks << _SLOTS), np.int32)  # a guess and, in two bits, its standing
        self.weights = np.full((2, blocks << 2), _ONE // 4, np.int32)
        self.last = self.before = np.zeros(blocks, np.int64)
        self.seen: list[np.ndarray] = []
        self.steps, self.counts = 0, np.zeros((blocks, self.classes), np.int64)
        self._recount()

    def _recount(self) -> None:
        """Share out the counts: ``each`` for an id of a class, and ``sums`` before each class."""
        if self.seen:
            at = self.class_of[np.array(self.seen)] + np.arange(len(self.counts)) * self.classes
            self.counts += np.bincount(at.ravel(), minlength=self.counts.size).reshape(self.counts.shape)
            self.seen = []
        each = 1 + self.counts * (_MASS // max(self.steps, 1)) // self.widths
        sums = np.zeros((len(each), self.classes + 1), np.int64)
        np.cumsum(each * self.widths, axis=1, out=sums[:, 1:])
        self.total = sums[:, -1].copy()
        self.share = (1 - 2.0 ** -50) / (_ONE * self.total)  # a bit less, so that rounding never exceeds the interval
        self.sums = sums.ravel().astype(np.int32)
        self.each = np.pad(each, ((0, 0), (0, 1))).ravel().astype(np.int32)

    def predict(self) -> tuple[np.ndarray, ...]:
        """Guesses of order 2 and 1 and their weights; the rest of ``_ONE`` is that of order 0."""
        code = self.last * 40503
        self.guessed = []
        for i, x in enumerate((code, code + self.before * 30011 + 7)):
            slots = ((x ^ (x >> 9)) & ((1 << _SLOTS) - 1)) + self.slot_rows
            entry = self.tables[i].take(slots)
            level = entry & 3
            kinds = self.level_rows + level
            self.guessed.append((slots, entry >> 2, level, kinds, self.weights[i].take(kinds)))
        (_, guess1, _, _, weight1), (_, guess2, _, _, weight2) = self.guessed
        return guess2, guess1, weight2, (_ONE - weight2) * weight1 >> 12

    def update(self, ids: np.ndarray) -> None:
        for i, (slots, guess, level, kinds, weight) in enumerate(self.guessed):
            right = guess == ids
            self.weights[i][kinds] = weight + ((right * np.int32(_ONE - 2 * _LEAST) + _LEAST - weight) >> 5)
            self.tables[i][slots] = (ids << 2) + np.minimum(level + 1, 3) * right
        self.before, self.last = self.last, ids
        self.seen.append(ids)
        self.steps += 1
        if self.steps in _RECOUNTS:
            self._recount()


def _quotient(value: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """``value // unit`` for quotients below 2**40, which floats find faster than integer division."""
    found = (value.astype(np.float64) / unit).astype(np.int64)  # off by one at most
    rest = (value - found.view(np.uint64) * unit).view(np.int64)
    return found + (rest >= unit.view(np.int64)) - (rest < 0)


def _renew(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Blocks whose interval got narrow, after keeping it within one upper word."""
    at = np.flatnonzero(span <= _LOW_WORD)
    if len(at):
        crossing = at[(low[at] ^ (low[at] + span[at] - np.uint64(1))) > _LOW_WORD]
        span[crossing] = -low[crossing] & _LOW_WORD
    return at


def encode_blocks(ids: np.ndarray, vocabulary: int) -> list[bytes]:
    """Code each row of a matrix of ids below ``vocabulary`` by itself."""
    blocks, length = ids.shape
    model = _Model(blocks, vocabulary)
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, np.iinfo(np.uint64).max)
    out, used = np.zeros((blocks, length + 2), "<u4"), np.zeros(blocks, np.int64)
    for now in np.ascontiguousarray(ids.T):
        now = now.astype(np.int64)
        guess2, guess1, weight2, weight1 = model.predict()
        kind, total, known = model.class_of.take(now), model.total, weight2 + weight1
        at = model.class_rows + kind
        each = model.each.take(at)
        begin = model.sums.take(at) + each * (now - model.starts.take(kind))
        start, size = known * total + (_ONE - known) * begin, (_ONE - known) * each.astype(np.int64)
        for right, first, weight in ((now == guess1, weight2, weight1), (now == guess2, 0, weight2)):
            start, size = np.where(right, first * total, start), np.where(right, weight * total, size)
        unit = (span * model.share).astype(np.uint64)
        low += unit * start.view(np.uint64)
        span = unit * size.view(np.uint64)
        at = _renew(low, span)
        if len(at):
            out[at, used[at]] = low[at] >> _WORD
            used[at] += 1
            low[at] <<= _WORD
            span[at] <<= _WORD
        model.update(now)
    rows = np.arange(blocks)
    out[rows, used], out[rows, used + 1] = low >> _WORD, low & _LOW_WORD
    return [row[:n + 2].tobytes() for row, n in zip(out, used)]


def decode_blocks(coded: list[bytes], length: int, vocabulary: int) -> np.ndarray:
    """The matrix of ids that :func:`encode_blocks` coded."""
    blocks = len(coded)
    words = np.zeros((blocks, max(map(len, coded)) // 4 + 1), np.uint64)
    for row, data in zip(words, coded):
        row[:len(data) // 4] = np.frombuffer(data, "<u4")
    model = _Model(blocks, vocabulary)
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, np.iinfo(np.uint64).max)
    code, used = words[:, 0] << _WORD | words[:, 1], np.full(blocks, 2)
    out = np.zeros((length, blocks), np.int32)
    for step in range(length):
        guess2, guess1, weight2, weight1 = model.predict()
        total, known = model.total, weight2 + weight1
        unit = (span * model.share).astype(np.uint64)
        value = np.minimum(_quotient(code - low, unit), _ONE * total - 1)
        rest = _ONE - known
        wanted = (np.maximum(value - known * total, 0) / rest).astype(np.int64)
        kind = np.zeros(blocks, np.int64)
        for bit in reversed(range(model.classes.bit_length())):
            trial = np.minimum(kind + (1 << bit), model.classes)
            kind = np.where(model.sums.take(model.class_rows + trial) <= wanted, trial, kind)
        at = model.class_rows + kind
        each, before = model.each.take(at).astype(np.int64), model.sums.take(at)
        place = ((wanted - before) / each).astype(np.int64)
        now = model.starts.take(kind) + place
        start, size = known * total + rest * (before + each * place), rest * each
        for guess, first, weight in ((guess1, weight2, weight1), (guess2, 0, weight2)):
            right = value < (first + weight) * total
            now, start, size = np.where(right, guess, now), np.where(right, first * total, start), np.where(right, weight * total, size)
        low += unit * start.view(np.uint64)
        span = unit * size.view(np.uint64)
        at = _renew(low, span)
        if len(at):
            code[at] = code[at] << _WORD | words[at, np.minimum(used[at], words.shape[1] - 1)]
            used[at] += 1
            low[at] <<= _WORD
            span[at] <<= _WORD
        out[step] = now
        model.update(now)
    return out.T

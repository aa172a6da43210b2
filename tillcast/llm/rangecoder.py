"""Compress token ids with an adaptive range coder, many blocks side by side.

Three models predict each id. Orders 2 and 1 remember which id last followed the
two ids or the one id before it, and how often in a row that proved right. How
sure both are, taken together, chooses an adaptive pair of chances that one of
them is right. Otherwise the id is coded by its overall frequency, order 0. These
chances split the coder's range.

All models but order 0 start anew in every block, and blocks share no state, so
numpy codes one id of every block at a time. Each block carries a checksum.
"""

from __future__ import annotations

import struct
from zlib import compress, crc32, decompress

import numpy as np

BLOCK_IDS = 1024
SLOTS = 8
FLAG_BITS = 12
ID_BITS = 20
U = np.uint64
LEAST = U(1 << 32)
MAGIC = b"IDS3"


class Predictor:
    """Orders 2 and 1 of all blocks.

    A slot holds an id and, in its last two bits, how sure it is. Two chances are
    16-bit fractions in the halves of one number: that order 2 is right, and
    that only order 1 is.
    """

    HALF = 32
    GAIN = 2040

    def __init__(self, blocks: int):
        self.slots = np.zeros(2 * blocks << SLOTS, np.int32)
        self.base = (np.arange(2 * blocks, dtype=np.int64) << SLOTS).reshape(2, blocks)
        self.right = np.full(blocks * 32, (1 << 14 << self.HALF) | 1 << 12, np.int64)
        self.row = np.arange(blocks) * 32
        self.before = np.zeros((2, blocks), np.int64)

    def guess(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the first n blocks: the ids that orders 2 and 1 predict, and where their shares of the range end."""
        self.at = self.base[:, :n] + (self.before[:, :n] >> 3 & (1 << SLOTS) - 1)
        self.held = self.slots.take(self.at)
        sure = self.held & 3
        self.ids = self.held >> 2
        self.state = self.row[:n] + (sure[0] * 8 + sure[1] * 2 + (self.ids[0] == self.ids[1]))
        self.chance = self.right.take(self.state)
        two = (self.chance >> self.HALF + 16 - FLAG_BITS) + 1
        return self.ids, two, two + (self.chance >> 16 - FLAG_BITS & (1 << FLAG_BITS) - 1) + 1

    def learn(self, ids: np.ndarray, by_two: np.ndarray, by_one: np.ndarray) -> None:
        n = len(ids)
        fade = self.chance >> 5 & (0x7FF << self.HALF | 0x7FF)
        self.right[self.state] = self.chance - fade + by_two * (self.GAIN << self.HALF) + by_one * self.GAIN
        fresh = ids.astype(np.int32) << 2
        self.slots[self.at] = np.where(self.ids == ids, np.minimum(self.held + 1, fresh + 3), fresh)
        one = ids * 40503
        self.before[0, :n] = one + self.before[1, :n] * 5
        self.before[1, :n] = one


class Frequencies:
    """Order 0: each id's share of 2^20, at least 1 if it occurs."""

    def __init__(self, ids: np.ndarray, share: np.ndarray):
        self.ids, self.share = ids, share
        self.begin = np.concatenate([[0], np.cumsum(share)])[:-1]

    @classmethod
    def count(cls, ids: np.ndarray) -> Frequencies:
        number = np.bincount(ids)
        some = np.flatnonzero(number)
        room = (1 << ID_BITS) - len(some)
        share = 1 + number[some] * room // max(1, len(ids))
        if len(share):
            share[np.argmax(share)] += (1 << ID_BITS) - share.sum()
        return cls(some, share)

    def pack(self) -> bytes:
        data = np.stack([np.diff(self.ids, prepend=0), self.share]).astype("<u4").tobytes()
        return compress(data, 6)

    @classmethod
    def unpack(cls, data: bytes) -> Frequencies:
        gaps, share = np.frombuffer(decompress(data), "<u4").reshape(2, -1).astype(np.int64)
        return cls(np.cumsum(gaps), share)


def _lengths(total: int) -> np.ndarray:
    """Ids in each block; only the last one may be shorter."""
    return np.diff(np.append(np.arange(0, total, BLOCK_IDS), total)) if total else np.zeros(0, np.int64)


def encode(ids: np.ndarray) -> bytes:
    """The ids as a header, their frequencies and independent blocks."""
    lengths = _lengths(len(ids))
    n = len(lengths)
    grid = np.zeros((n, BLOCK_IDS), np.uint32)
    grid.ravel()[:len(ids)] = ids
    order0 = Frequencies.count(ids.astype(np.int64))
    begin, share = np.zeros((2, int(ids.max(initial=0)) + 1), np.uint64)
    begin[order0.ids], share[order0.ids] = order0.begin, order0.share
    low, span = np.zeros(n, np.uint64), np.full(n, U(1 << 48))
    # A digit of 16 bits may carry one more, which is passed on at the end.
    digits, size = np.zeros((n, BLOCK_IDS * 2 + 8), np.uint32), np.zeros(n, np.int64)

    def put(rows: np.ndarray) -> None:
        digits[rows, size[rows]] = low[rows] >> U(32)
        low[rows] = (low[rows] & (LEAST - U(1))) << U(16)
        size[rows] += 1

    model = Predictor(n)
    columns = np.ascontiguousarray(grid.T)
    for k in range(int(lengths.max(initial=0))):
        live = n if k < lengths[-1] else n - 1
        now = columns[k, :live].astype(np.int64)
        guesses, two, one = model.guess(live)
        by_two = guesses[0] == now
        by_one = (guesses[1] == now) & ~by_two
        start = np.where(by_two, 0, np.where(by_one, two, one))
        end = np.where(by_two, two, np.where(by_one, one, 1 << FLAG_BITS))
        part = span[:live] >> U(FLAG_BITS)
        low[:live] += part * start.astype(np.uint64)
        span[:live] = part * (end - start).astype(np.uint64)
        rest = np.flatnonzero(~(by_two | by_one))
        part, seen = span[rest] >> U(ID_BITS), now[rest]
        low[rest] += part * begin[seen]
        span[rest] = part * share[seen]
        ready = np.flatnonzero(span[:live] < LEAST)
        while len(ready):
            put(ready)
            span[ready] <<= U(16)
            ready = ready[span[ready] < LEAST]
        model.learn(now, by_two, by_one)
    for _ in range(3):
        put(np.arange(n))
    for k in range(int(size.max(initial=0)) - 1, 0, -1):
        digits[:, k - 1] += digits[:, k] >> 16
    table = order0.pack()
    sums = [crc32(grid[k, :lengths[k]].astype("<u4").tobytes()) for k in range(n)]
    heads = np.stack([size, np.array(sums, np.int64)]).astype("<u4").tobytes() if n else b""
    body = b"".join(digits[k, :size[k]].astype("<u2").tobytes() for k in range(n))
    return MAGIC + struct.pack("<QI", len(ids), len(table)) + table + heads + body


def decode(data: bytes) -> np.ndarray:
    """The ids that were encoded; raises ValueError if the data are damaged."""
    if data[:4] != MAGIC:
        raise ValueError("not a block of token ids")
    total, table = struct.unpack_from("<QI", data, 4)
    order0 = Frequencies.unpack(data[16:16 + table])
    lengths = _lengths(total)
    n, at = len(lengths), 16 + table
    size, sums = np.frombuffer(data, "<u4", 2 * n, at).reshape(2, n).astype(np.int64)
    digits = np.append(np.frombuffer(data, "<u2", int(size.sum()), at + 8 * n), np.zeros(8, np.uint16)).astype(np.uint64)
    place = np.cumsum(size) - size
    which = np.repeat(np.arange(len(order0.ids), dtype=np.int32), order0.share)
    begin, share = order0.begin.astype(np.uint64), order0.share.astype(np.uint64)
    # How far the coded number lies above the low end of the range.
    above, span = np.zeros(n, np.uint64), np.full(n, U(1 << 48))
    for _ in range(3 if n else 0):
        above = above << U(16) | digits[place]
        place += 1

    model = Predictor(n)
    columns = np.zeros((BLOCK_IDS, n), np.uint32)
    for k in range(int(lengths.max(initial=0))):
        live = n if k < lengths[-1] else n - 1
        guesses, two, one = model.guess(live)
        part, value = span[:live] >> U(FLAG_BITS), above[:live]
        by_two = value < part * two.astype(np.uint64)
        by_one = (value < part * one.astype(np.uint64)) & ~by_two
        start = np.where(by_two, 0, np.where(by_one, two, one))
        end = np.where(by_two, two, np.where(by_one, one, 1 << FLAG_BITS))
        above[:live] -= part * start.astype(np.uint64)
        span[:live] = part * (end - start).astype(np.uint64)
        now = np.where(by_two, guesses[0], guesses[1]).astype(np.int64)
        rest = np.flatnonzero(~(by_two | by_one))
        part, value = span[rest] >> U(ID_BITS), above[rest]
        found = which[np.minimum(value // np.maximum(part, U(1)), U((1 << ID_BITS) - 1)).astype(np.int64)]
        above[rest] = value - part * begin[found]
        span[rest] = part * share[found]
        now[rest] = order0.ids[found]
        ready = np.flatnonzero(span[:live] < LEAST)
        for _ in range(4):
            if len(ready) == 0:
                break
            above[ready] = above[ready] << U(16) | digits[np.minimum(place[ready], len(digits) - 1)]
            place[ready] += 1
            span[ready] <<= U(16)
            ready = ready[span[ready] < LEAST]
        columns[k, :live] = now
        model.learn(now, by_two, by_one)
    grid = np.ascontiguousarray(columns.T)
    for k in range(n):
        if crc32(grid[k, :lengths[k]].astype("<u4").tobytes()) != sums[k]:
            raise ValueError(f"block {k} of token ids is damaged")
    return grid.ravel()[:total]

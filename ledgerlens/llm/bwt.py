"""Repeated strings of a fixed length, from a Burrows-Wheeler transform.

The transform of a block of texts is walked breadth first: the rows that start with some
string w are extended backwards to those that start with cw, for every preceding symbol c.
Each step fixes the common prefixes of one length, in increasing order, so the walk stops at
the wanted length; rows that are still unseparated then start with equal strings.
"""

from __future__ import annotations

import numpy as np

#: Bytes of text, terminators included, that one transform may hold: two ranks and a row
#: number then fit into one 64-bit sort key.
BLOCK_BYTES = 1 << 19
_BITS = np.int64(21)


def _sorted_rotations(symbols: np.ndarray, alphabet: int) -> np.ndarray:
    """Row order of all rotations, by prefix doubling over those not yet told apart."""
    n = len(symbols)
    key, depth = np.zeros(n, np.int64), 0
    room = 1 << (63 - int(_BITS))
    twice = np.concatenate((symbols, symbols[: min(n, 64)]))
    while (room := room // alphabet) and depth < min(n, 64):
        key = key * alphabet + twice[depth : depth + n]
        depth += 1
    mask = np.int64((1 << int(_BITS)) - 1)
    packed = np.sort((key << _BITS) | np.arange(n))
    order = packed & mask
    fresh = np.ones(n, bool)
    np.not_equal(packed[1:] >> _BITS, packed[:-1] >> _BITS, out=fresh[1:])
    rank_at = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[order] = rank_at
    tied = ~fresh
    tied[:-1] |= ~fresh[1:]
    open_rows = order[tied]
    while len(open_rows) and depth < 2 * n:
        follow = open_rows + depth
        follow %= n
        packed = np.sort((rank[open_rows] << 42) | (rank[follow] << _BITS) | open_rows)
        rows, old = packed & mask, packed >> 42
        at = np.arange(len(rows))
        first = np.ones(len(rows), bool)
        np.not_equal(old[1:], old[:-1], out=first[1:])
        place = old + at - np.maximum.accumulate(np.where(first, at, 0))
        np.not_equal(packed[1:] >> _BITS, packed[:-1] >> _BITS, out=first[1:])
        rank[rows] = np.maximum.accumulate(np.where(first, place, 0))
        order[place] = rows
        tied = ~first
        tied[:-1] |= ~first[1:]
        open_rows = rows[tied]
        depth *= 2
    return order


def _separated(order: np.ndarray, symbols: np.ndarray, alphabet: int, length: int) -> np.ndarray:
    """For each row, whether it differs from the row before within ``length`` symbols."""
    n = len(order)
    position = np.empty(n, np.int32)
    position[order] = np.arange(n, dtype=np.int32)
    before = order - 1
    before[before < 0] = n - 1
    last_to_first, symbol = position[before], symbols[before]
    change = np.ones(n, bool)
    np.not_equal(symbol[1:], symbol[:-1], out=change[1:])
    run = np.cumsum(change, dtype=np.int32) - 1
    run_start = np.append(np.flatnonzero(change), n)
    apart = np.zeros(n + 1, bool)
    apart[0] = apart[n] = True
    low, high = np.zeros(1, np.int64), np.full(1, n, np.int64)
    for _ in range(length):
        if not len(low):
            break
        first, last = run[low], run[high - 1]
        plain = first == last
        new_low, new_high = last_to_first[low[plain]], last_to_first[high[plain] - 1] + 1
        if not plain.all():
            mixed = ~plain
            low, high, first, last = low[mixed], high[mixed], first[mixed], last[mixed]
            count = last - first + 1
            owner = np.repeat(np.arange(len(low)), count)
            runs = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner]
            start = np.maximum(run_start[runs], low[owner])
            end = np.minimum(run_start[runs + 1], high[owner])
            kind = owner * alphabet + symbol[start]
            by_kind = np.argsort(kind, kind="stable")
            kind, start, end = kind[by_kind], start[by_kind], end[by_kind]
            edge = np.flatnonzero(kind[1:] != kind[:-1]) + 1
            heads, tails = np.append(0, edge), np.append(edge, len(kind)) - 1
            new_low = np.concatenate((new_low, last_to_first[start[heads]]))
            new_high = np.concatenate((new_high, last_to_first[end[tails] - 1] + 1))
        fresh = ~apart[new_high]
        low, high = new_low[fresh], new_high[fresh]
        apart[high] = True
    return apart[:n]


def repeated_starts(texts: list[bytes], copies: list[int], length: int) -> list[np.ndarray]:
    """For each text, whether the string of ``length`` bytes at each start occurs elsewhere.

    ``copies`` says how often each text stands in the data; the texts themselves differ. A
    text shorter than ``length`` has no starts. Together the texts, with one terminator each,
    hold at most ``BLOCK_BYTES``.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes + 1)
    raw = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 1
    raw[ends - 1] = 0
    present = np.zeros(257, bool)
    present[raw] = True
    symbols = (np.cumsum(present) - 1)[raw]
    alphabet = int(present.sum())
    order = _sorted_rotations(symbols, alphabet)
    group = np.cumsum(_separated(order, symbols, alphabet, length)) - 1
    times = np.repeat(np.array(copies, np.int64), sizes + 1)[order]
    repeated = np.empty(len(order), bool)
    repeated[order] = np.bincount(group, weights=times)[group] > 1
    begins = ends - sizes - 1
    return [repeated[b : b + max(0, s - length + 1)] for b, s in zip(begins.tolist(), sizes.tolist())]

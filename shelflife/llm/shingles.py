"""Sets of hashed word shingles, for whole batches of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WORDS = 5
# Bytes hashed at a time; a longer text is hashed on its own.
CHUNK = 1 << 21
_BASE = 0x9E3779B97F4A7C15 | 1


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ h >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ h >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(31)


# A value for each byte; capital ASCII letters share those of small ones.
_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_VALUES[65:91] = _VALUES[97:123]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    if n > CHUNK or CHUNK not in _powers:
        size = max(n, CHUNK)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size + 1, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        if n > CHUNK:
            return tables[0], tables[1]
        _powers[CHUNK] = tables[0], tables[1]
    return _powers[CHUNK]


def _chunk_sets(texts: Sequence[bytes], words: int) -> Iterator[np.ndarray]:
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    power, inverse = _power_tables(len(data))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * power[:len(data)])])
    edge = np.flatnonzero(np.diff(_SPACE[data], prepend=True))  # words start and end by turns
    starts, ends = edge[::2], edge[1::2]
    h = mixed((total[ends] - total[starts]) * inverse[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.concatenate([[0], np.searchsorted(starts, text_ends)]).tolist()
    step = [np.uint64(pow(_BASE, 3 * k + 1, 1 << 64)) for k in range(words)]
    rolled = np.zeros(max(len(h) - words + 1, 0), dtype=np.uint64)
    for k in range(words):
        rolled += h[k:k + len(rolled)] * step[k]
    rolled = mixed(rolled)
    for a, b in zip(bounds, bounds[1:], strict=False):
        if b - a >= words:
            yield np.unique(rolled[a:b - words + 1])
        else:
            short = sum((h[a + k] * step[k] for k in range(b - a)), np.uint64(0))
            yield mixed(np.array([short + np.uint64(b - a)] if b > a else [], dtype=np.uint64))


def shingle_sets(texts: Sequence[str], words: int = WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    Letters A-Z count as small ones. A text of fewer words is one shingle, and one without
    words has none.
    """
    group: list[bytes] = []
    size = 0
    with np.errstate(over="ignore"):
        for text in texts:
            data = text.encode()
            if group and size + len(data) >= CHUNK - len(group) - 2:
                yield from _chunk_sets(group, words)
                group, size = [], 0
            group.append(data)
            size += len(data)
        if group:
            yield from _chunk_sets(group, words)

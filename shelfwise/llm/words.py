"""Words of texts as 64-bit hashes, computed with NumPy over whole blocks.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BREAKS = np.zeros(256, dtype=bool)
BREAKS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Texts are hashed in blocks of about this many bytes, so that the work
# arrays stay small whatever the length of a text.
BLOCK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(name: str, base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        steps = np.full(max(size, BLOCK_BYTES + 4096), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[name] = np.multiply.accumulate(steps)
        if size > 4 * BLOCK_BYTES:  # a giant word: do not keep its table
            del _powers[name]
    return table


def _hash_buffer(buf: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words of one buffer."""
    inside = np.empty(len(buf) + 2, dtype=np.int8)
    inside[0] = inside[-1] = 0
    inside[1:-1] = ~BREAKS[buf]
    step = np.diff(inside)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    sums = np.zeros(len(buf) + 1, dtype=np.uint64)
    codes = (_LOWER_CODES if lower else _BYTE_CODES)[buf]
    np.cumsum(codes * _power_table("up", _BASE, len(buf))[:len(buf)], out=sums[1:])
    h = (sums[ends] - sums[starts]) * _power_table("down", _BASE_INVERSE, len(buf) + 1)[starts]
    return starts, mix(h + (ends - starts).astype(np.uint64))


def _pieces(text: bytes) -> Iterator[bytes]:
    """Cut a long text between words into pieces of about one block."""
    at = 0
    while len(text) - at > BLOCK_BYTES:
        cut = at + BLOCK_BYTES
        while cut < len(text) and not BREAKS[text[cut]]:
            cut += 1
        yield text[at:cut]
        at = cut
    yield text[at:]


def hashed_words(texts: Sequence[str | None], lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first, offsets, hashes)`` for runs of consecutive texts.

    Text ``first + i`` has the word hashes ``hashes[offsets[i]:offsets[i + 1]]``.
    ``lower`` treats A-Z as a-z. A null text has no words.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode()
        if len(data) > BLOCK_BYTES:
            if held:
                yield (first, *_joined(held, lower))
            parts = [_hash_buffer(np.frombuffer(p, dtype=np.uint8), lower)[1] for p in _pieces(data)]
            hashes = np.concatenate(parts)
            yield i, np.array([0, len(hashes)]), hashes
            first, held, size = i + 1, [], 0
            continue
        held.append(data)
        size += len(data) + 1
        if size >= BLOCK_BYTES:
            yield (first, *_joined(held, lower))
            first, held, size = i + 1, [], 0
    if held:
        yield (first, *_joined(held, lower))


def _joined(texts: list[bytes], lower: bool) -> tuple[np.ndarray, np.ndarray]:
    buf = np.frombuffer(b" ".join(texts), dtype=np.uint8)
    starts, hashes = _hash_buffer(buf, lower)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return np.searchsorted(starts, begins), hashes


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words (empty with fewer words)."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.full(count, n, dtype=np.uint64)
    for k in range(n):
        total = total * _BASE + words[k:k + count]
    return mix(total)

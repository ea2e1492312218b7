"""Runs of words that repeat with a fixed period, found and collapsed.

A run of period q is a stretch in which every word equals the one q places
before it, as long as it can be. To find all runs of a text, places i and i + q
are compared on a grid of the multiples of q, for every q: the places number
n + n/2 + n/3 + ..., and each run holds a neighbouring pair of its grid. How far
the words from two places on agree (their longest common extension) comes from
a sorted sample of the text's suffixes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow import map_rows
from shelfwise.llm.words import hashed_words, ngram_hashes

# Sampled places: those whose remainder modulo 31 is one of six. Every
# difference modulo 31 is the difference of two of them.
CYCLE = 31
COVER = np.array([0, 1, 3, 8, 12, 18])

# Pairs of places compared at a time, which bounds the work arrays.
PAIRS_AT_ONCE = 1 << 20


def _shifts() -> np.ndarray:
    """By two remainders: how far to move both places so that both are sampled."""
    table = np.full((CYCLE, CYCLE), CYCLE)
    for a in COVER:
        for b in COVER:
            for shift in range(CYCLE):
                i, j = (a - shift) % CYCLE, (b - shift) % CYCLE
                table[i, j] = min(table[i, j], shift)
    return table


SHIFTS = _shifts()


class CommonExtensions:
    """Longest common extensions of any two places of a sequence of integers."""

    def __init__(self, words: np.ndarray) -> None:
        n = len(words)
        self.words, self.n = words, n
        sampled = np.flatnonzero(np.isin(np.arange(n) % CYCLE, COVER))
        blocks = ngram_hashes(words, CYCLE)
        whole = sampled[sampled < len(blocks)]  # places with a whole block of words before the end
        self.place = np.full(n + CYCLE, -1)
        self.place[whole] = np.arange(len(whole))
        # Rank suffixes by their first 1, 2, 4, ... blocks. Blocks may be in any
        # order, as only the number of equal ones counts.
        ranks = [np.unique(blocks[whole], return_inverse=True)[1] + 1]
        width = 1
        while width * CYCLE < n and len(whole) and ranks[-1].max() < len(whole):
            after = np.minimum(whole + width * CYCLE, n + CYCLE - 1)
            following = np.where(self.place[after] >= 0, ranks[-1][self.place[after]], 0)
            ranks.append(np.unique(ranks[-1] * (len(whole) + 1) + following, return_inverse=True)[1] + 1)
            width *= 2
        order = np.argsort(ranks[-1], kind="stable")
        self.rank = np.empty(len(whole), dtype=np.int64)
        self.rank[order] = np.arange(len(whole))
        # Equal blocks of neighbours in that order, then minima over 2, 4, 8, ... neighbours.
        # Suffixes of equal rank may both end before the last of its blocks.
        equal = np.zeros(max(len(whole) - 1, 0), dtype=np.int64)
        one, other = order[:-1], order[1:]
        in_both = (len(blocks) - 1 - np.maximum(whole[one], whole[other])) // CYCLE + 1
        for level in range(len(ranks) - 1, -1, -1):
            at, to = (self.place[np.minimum(whole[x] + equal * CYCLE, n + CYCLE - 1)] for x in (one, other))
            same = (at >= 0) & (to >= 0) & (ranks[level][at] == ranks[level][to])
            equal = np.where(same, np.minimum(equal + (1 << level), in_both), equal)
        self.minima = [equal]
        while len(self.minima[-1]) > 1 << (len(self.minima) - 1):
            last, step = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def _agree(self, i: np.ndarray, j: np.ndarray, length: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compare up to ``most`` further words; returns the new lengths and where no word differed."""
        going = np.ones(len(i), dtype=bool)
        length = length.copy()
        for step in range(int(most.max(initial=0))):
            active = np.flatnonzero(going & (step < most))
            if not len(active):
                break
            a, b = i[active] + length[active], j[active] + length[active]
            same = b < self.n
            same[same] = self.words[a[same]] == self.words[b[same]]
            length[active[same]] += 1
            going[active[~same]] = False
        return length, going

    def of(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of equal words from the places ``i`` and ``j`` on, where each i < j."""
        length, going = self._agree(i, j, np.zeros(len(i), dtype=np.int64), SHIFTS[i % CYCLE, j % CYCLE])
        a, b = (self.place[np.minimum(x + length, self.n)] for x in (i, j))
        looked_up = np.flatnonzero(going & (a >= 0) & (b >= 0))
        if len(looked_up):
            low, high = np.sort([self.rank[a[looked_up]], self.rank[b[looked_up]]], axis=0)
            level = np.frexp((high - low).astype(float))[1] - 1
            blocks = np.empty(len(low), dtype=np.int64)
            for k in np.unique(level):
                now = level == k
                blocks[now] = np.minimum(self.minima[k][low[now]], self.minima[k][high[now] - (1 << k)])
            length[looked_up] += blocks * CYCLE
        return self._agree(i, j, length, np.where(going, CYCLE, 0))[0]


def grid_pairs(n: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places i and distances q up to ``longest``, i a multiple of q and i + q < n, a bounded number at a time."""
    first = 1
    while first <= longest:
        counts = (n - 1) // np.arange(first, min(longest, first + PAIRS_AT_ONCE) + 1)
        take = max(1, int(np.searchsorted(np.cumsum(counts), PAIRS_AT_ONCE)))
        periods = np.arange(first, first + len(counts[:take]))
        q = np.repeat(periods, counts[:take])
        starts = np.cumsum(counts[:take]) - counts[:take]
        yield (np.arange(len(q)) - np.repeat(starts, counts[:take])) * q, q
        first += take


_grids: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _pairs(n: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``grid_pairs``; those of short texts are computed once and cut to size."""
    size = 1 << n.bit_length()
    if size > 4096:
        yield from grid_pairs(n, longest)
        return
    if size not in _grids:
        _grids[size] = tuple(np.concatenate(x) for x in zip(*grid_pairs(size, size)))
    i, q = _grids[size]
    fits = (q <= longest) & (i + q < n)
    yield i[fits], q[fits]


def runs(words: np.ndarray, shortest: int = 24, repeats: int = 3) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a sequence of integers, by start and period.

    ``period`` is the smallest of the run, and ``length`` at least ``shortest``
    words and ``repeats`` (two or more) periods. No neighbouring word continues
    the run.
    """
    n = len(words)
    if n < max(shortest, repeats):
        return []
    # A run's first place on its grid lies less than a period from its start,
    # so that at least this many words agree from there on.
    sure = min(max(shortest, repeats * q) - 2 * q + 1 for q in range(1, shortest + 1))
    sure = max(1, min(sure, 8))
    grams = ngram_hashes(words, sure)
    extensions = None
    found: list[np.ndarray] = []
    longest: list[tuple[int, int, int]] = []
    for i, q in _pairs(n, n // repeats):
        inside = i + q < len(grams)
        i, q = i[inside], q[inside]
        alike = grams[i] == grams[i + q]
        for start, length, period in longest:  # pairs within a run lead to that run again
            alike &= (i < start) | (i + q >= start + length) | (q % period != 0)
        i, q = i[alike], q[alike]
        if not len(i):
            continue
        if extensions is None:
            extensions = CommonExtensions(words), CommonExtensions(words[::-1].copy())
        for at in range(0, len(i), PAIRS_AT_ONCE):
            a, p = i[at:at + PAIRS_AT_ONCE], q[at:at + PAIRS_AT_ONCE]
            ahead = extensions[0].of(a, a + p)
            back = extensions[1].of(n - a - p, n - a) if len(a) else a
            start, length = a - back, back + ahead + p
            long_enough = length >= np.maximum(shortest, repeats * p)
            found.append(np.unique(np.stack([start, length, p], axis=1)[long_enough], axis=0))
            if len(found[-1]):
                longest = sorted({*longest, max(map(tuple, found[-1].tolist()), key=lambda r: r[1])}, key=lambda r: -r[1])[:8]
    if not found:
        return []
    every = np.concatenate(found)
    every = every[np.lexsort((every[:, 2], every[:, 1], every[:, 0]))]
    # The same stretch is found again at multiples of its period.
    smallest = np.ones(len(every), dtype=bool)
    smallest[1:] = (every[1:, :2] != every[:-1, :2]).any(axis=1)
    every = every[smallest]
    return [tuple(r) for r in every[np.lexsort((every[:, 2], every[:, 0]))].tolist()]


def periodic_runs(docs: DataFrame, shortest: int = 24, repeats: int = 3) -> DataFrame:
    """Find the runs of every whole text and keep one period of each.

    Returns one row for each input row: ``doc_id``; ``starts``, ``lengths`` and
    ``periods`` of the runs, by start, then period; ``strongest``, the index of
    the run with the greatest length in periods (of equal ones the first), null
    without runs; and ``text``, the words that are left, with one space between
    them, when the words of each run after its first period are removed. Null
    and empty texts have no words. Further columns are ignored.
    """
    def rows(parts: Iterable[list[tuple]]) -> Iterator[tuple]:
        for part in parts:
            for first, offsets, hashes in hashed_words([row[1] for row in part]):
                for k, (low, high) in enumerate(zip(offsets[:-1], offsets[1:])):
                    doc_id, text = part[first + k]
                    found = runs(hashes[low:high], shortest, repeats)
                    words = (text or "").encode().split()
                    if not found:
                        yield doc_id, [], [], [], None, b" ".join(words).decode()
                        continue
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    for start, length, period in found:
                        edges[start + period] += 1
                        edges[start + length] -= 1
                    kept = [w for w, gone in zip(words, np.cumsum(edges[:-1]).tolist()) if not gone]
                    strongest = max(range(len(found)), key=lambda r: (Fraction(found[r][1], found[r][2]), -r))
                    yield doc_id, *map(list, zip(*found)), strongest, b" ".join(kept).decode()

    return map_rows(docs.select("doc_id", "text"), rows,
                    "doc_id long, starts array<long>, lengths array<long>, periods array<long>, strongest int, text string")


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """The number of runs of each document, its strongest run, and digests of all runs and of the text left."""
    def strongest(column: str):
        return F.try_element_at(column, F.col("strongest") + 1)

    lines = F.transform(F.arrays_zip("starts", "lengths", "periods"),
                        lambda r: F.concat(F.concat_ws(",", r.starts, r.lengths, r.periods), F.lit("\n")))
    return periodic_runs(docs).select(
        "doc_id", F.size("starts").cast("long").alias("n_runs"), strongest("starts").alias("start"),
        strongest("lengths").alias("length"), strongest("periods").alias("period"),
        F.expr("1000 * element_at(lengths, strongest + 1) div element_at(periods, strongest + 1)").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))

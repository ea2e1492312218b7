"""Benchmark passages in documents, exact or with a few edits.

Texts are compared in lower case without signs and line breaks. A passage that
lies in a text with few edits still shares many q-grams with it, all on nearby
diagonals: place in the text minus place in the passage. Shared q-grams are
counted in overlapping bands of diagonals; bands with enough of them for the
allowed edits are then aligned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.arrow import map_rows
from shelfwise.llm.storage import read, stored

Q = 8  # bytes of a q-gram, read as one 64-bit integer
PASSAGE = 200  # of longer items, any stretch of so many bytes is searched
SHORTEST = 24  # shorter items are no evidence: any text may hold them
BYTES_PER_EDIT = 16  # one edit is allowed for so many bytes of a passage
BAND = 16  # step between bands; each is twice as wide
FILTER_BITS = 22
# Items are searched in blocks of so many bytes, each with a pass over the
# documents, so that what tasks receive is bounded.
BLOCK_BYTES = 4 << 20

_NO_WORD = re.compile(r"[\W_]+")


def plain(text: str | None) -> bytes:
    """A text in lower case, its words separated by one space."""
    return _NO_WORD.sub(" ", (text or "").lower()).strip().encode()


def grams(data: bytes) -> np.ndarray:
    """All q-grams of a text, as integers."""
    return np.ndarray(max(len(data) - Q + 1, 0), dtype="<u8", buffer=data.ljust(Q), strides=(1,))


def cells(values: np.ndarray) -> np.ndarray:
    """Place of each q-gram in the filter that most texts are sorted out by."""
    return (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


def edits(passage: bytes, text: bytes) -> int:
    """The fewest edits that turn the passage into some part of the text."""
    if passage in text:
        return 0
    letters, columns = np.frombuffer(text, dtype=np.uint8), np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for letter in passage:
        after = row + 1
        np.minimum(after[1:], row[:-1] + (letters != letter), out=after[1:])
        row = np.minimum.accumulate(after - columns) + columns
    return int(row.min())


class Passages:
    """Benchmark items with an index of their q-grams.

    A passage is a whole item, or any stretch of PASSAGE bytes of a longer one.
    """

    def __init__(self, items: list[tuple[int, bytes]]):
        self.items, self.texts = [i for i, _ in items], [t for _, t in items]
        sizes = np.array([len(t) for t in self.texts])
        self.longest = int(sizes.max())
        self.length = np.minimum(sizes, PASSAGE)
        self.last_start = sizes - self.length
        self.allowed = self.length // BYTES_PER_EDIT
        self.needed = np.maximum(self.length - Q + 1 - Q * self.allowed, 1)
        found = np.concatenate([grams(t) for t in self.texts])
        order = np.argsort(found, kind="stable")
        self.values, self.first = np.unique(found[order], return_index=True)
        self.first = np.append(self.first, len(found))
        self.item = np.repeat(np.arange(len(sizes)), sizes - Q + 1)[order]
        self.place = np.concatenate([np.arange(s - Q + 1) for s in sizes])[order]
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[cells(self.values)] = True

    def found_in(self, text: bytes) -> dict[int, int]:
        """Fewest edits for each benchmark item that the text holds a passage of."""
        values = grams(text)
        at = np.flatnonzero(self.filter[cells(values)])
        known = np.minimum(np.searchsorted(self.values, values[at]), len(self.values) - 1)
        hit = self.values[known] == values[at]
        at, known = at[hit], known[hit]
        if len(at) < self.needed.min():
            return {}
        counts = self.first[known + 1] - self.first[known]
        entry = np.repeat(self.first[known] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        item, place = self.item[entry], self.place[entry]
        band = (np.repeat(at, counts) - place + self.longest) // BAND
        width = (len(text) + self.longest) // BAND + 2
        # Places in order within each band; those of different bands are more than a passage apart.
        step = self.longest + PASSAGE
        shared = np.sort(np.concatenate([(item * width + band + i) * step + place for i in (0, 1)]))
        number = shared // step // width
        end = np.arange(len(shared)) + self.needed[number] - 1
        begin = np.flatnonzero(end < len(shared))
        begin = begin[shared[end[begin]] - shared[begin] <= self.length[number[begin]] - Q]
        # Passages that start from low to high hold all q-grams from begin to end.
        number, low, high = number[begin], shared[end[begin]] % step, shared[begin] % step
        low = np.maximum(low - self.length[number] + Q, 0)
        high = np.minimum(high, self.last_start[number])
        starts: dict[tuple[int, int], set[int]] = {}
        for key, lo, hi in zip((shared[begin] // step).tolist(), low.tolist(), high.tolist()):
            for part in range(lo // PASSAGE, hi // PASSAGE + 1):
                starts.setdefault((key, part), set()).update(range(max(lo, part * PASSAGE), min(hi + 1, (part + 1) * PASSAGE)))
        best: dict[int, int] = {}
        for (key, _), some in starts.items():
            i = key // width
            n = self._fewest(i, sorted(some), text, (key % width - 1) * BAND - self.longest, best.get(self.items[i]))
            if n is not None:
                best[self.items[i]] = n
        return best

    def _fewest(self, i: int, starts: list[int], text: bytes, diagonal: int, best: int | None) -> int | None:
        """Fewest edits of the passages with these starts near a diagonal, or ``best`` if none has fewer."""
        length, allowed = int(self.length[i]), int(self.allowed[i])
        wanted = allowed if best is None else best - 1
        if wanted < 0:
            return best
        near = text[max(0, diagonal + starts[0] - allowed):max(0, diagonal + starts[-1] + 2 * BAND + length + allowed)]
        if any(self.texts[i][s:s + length] in near for s in starts):
            return 0
        following = 0
        for s in starts:
            if s >= following and wanted > 0:
                n = edits(self.texts[i][s:s + length], near)
                if n <= wanted:
                    best, wanted = n, n - 1
                # From one start to the next, the number changes by one at most.
                following = s + n - wanted
        return best


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    held, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        data = plain(text)
        if item_id is not None and len(data) >= SHORTEST:
            held.append((item_id, data))
            size += len(data)
        if size >= BLOCK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents hold passages of which benchmark items.

    Returns ``doc_id, item_id, edits`` for each document and item
    (``item_id, text``) found in it: the whole item, or any passage of 200 bytes
    of a longer one, with at most one edit for every 16 bytes. Null and empty
    texts hold nothing; items of fewer than 24 bytes are not searched.
    Repeated rows of documents are reported as often.
    """
    def search(passages: Passages) -> DataFrame:
        def rows(parts):
            for part in parts:
                for doc_id, text in part:
                    for item_id, n in passages.found_in(plain(text)).items():
                        yield doc_id, item_id, n

        return map_rows(docs.select("doc_id", "text"), rows, "doc_id long, item_id long, edits int")

    found = [stored(search(Passages(block)), "overlaps") for block in _blocks(benchmark)]
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, edits int")
    return reduce(DataFrame.unionByName, found)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items found."""
    return benchmark_overlaps(read(spark, data_dir, "documents", "doc_id", "text"),
                              read(spark, data_dir, "benchmark", "item_id", "text"))

"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text adds a value from its own lookup table, and so do a few
pairs of features. The tables are the sums of many shallow trees, boosted in
turns over the features, so the whole model can be read off its tables.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.arrow import map_rows
from shelfwise.llm.labelled import held_out, labelled_sample, sigmoid
from shelfwise.llm.storage import read

SAMPLE = 20_000  # labelled documents that the model is fitted on, at most
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 60
RATE = 0.3

FEATURES = ("words", "word_length", "distinct_words", "repeated_next", "top_word", "capitals", "digits", "signs",
            "odd_signs", "bars", "marks", "line_words", "distinct_lines", "wide", "sentences")


def features(text: str | None) -> list[float]:
    """Numbers that describe a text's form, whatever its language."""
    text = text or ""
    data = np.bincount(np.frombuffer(text.encode(), dtype=np.uint8), minlength=256)
    words, lines = text.split(), text.split("\n")
    n, size = max(len(words), 1), max(int(data.sum()), 1)
    letters = max(int(data[65:91].sum() + data[97:123].sum()), 1)
    counts = Counter(words)
    odd = data[[ord(c) for c in "#$%&*@^~<>{}\\="]].sum()
    return [np.log1p(len(words)), len(text) / n, len(counts) / n, sum(a == b for a, b in zip(words, words[1:])) / n,
            max(counts.values(), default=0) / n, data[65:91].sum() / letters, data[48:58].sum() / size,
            data[33:48].sum() / size, odd / size, data[124] / n, (data[33] + data[63]) / n, np.log1p(n / len(lines)),
            len(set(lines)) / len(lines), data[128:].sum() / size, data[46] / n]


def _tree(gradient: np.ndarray, curve: np.ndarray, depth: int) -> np.ndarray:
    """Leaf value of each bin, for a tree over ordered bins."""
    total_g, total_c = gradient.sum(), curve.sum()
    value = np.full(len(gradient), total_g / (total_c + 1))
    if depth == 0 or len(gradient) < 2:
        return value
    g, c = np.cumsum(gradient)[:-1], np.cumsum(curve)[:-1]
    gain = g ** 2 / (c + 1) + (total_g - g) ** 2 / (total_c - c + 1)
    best = int(gain.argmax()) + 1
    if gain[best - 1] <= total_g ** 2 / (total_c + 1) + 1e-9:
        return value
    return np.concatenate([_tree(gradient[:best], curve[:best], depth - 1), _tree(gradient[best:], curve[best:], depth - 1)])


def _pair_tree(gradient: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """Leaf value of each cell of a table, cut once by row and within each part by column."""
    best, table = -1.0, np.zeros_like(gradient)
    for cut in range(1, len(gradient)):
        parts = [(gradient[a:b].sum(axis=0), curve[a:b].sum(axis=0), b - a) for a, b in ((0, cut), (cut, len(gradient)))]
        leaves = [_tree(g, c, 1) for g, c, _ in parts]
        gain = sum((2 * v * g - v ** 2 * (c + 1 / PAIR_BINS)).sum() for v, (g, c, _) in zip(leaves, parts))
        if gain > best:
            best, table = gain, np.concatenate([np.tile(v, (rows, 1)) for v, (_, _, rows) in zip(leaves, parts)])
    return table


class AdditiveModel:
    """Lookup tables over binned features and pairs of them."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        inner = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, inner)) for column in x.T]
        self.intercept = float(np.log((y.sum() + 1) / ((1 - y).sum() + 1)))
        self.tables = [np.zeros(BINS) for _ in x.T]
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables: list[np.ndarray] = []
        bins = self.bins(x)
        total = np.full(len(y), self.intercept)
        for _ in range(ROUNDS):
            for column, table in zip(bins.T, self.tables):
                step = RATE * _tree(*self._sums(column, total, y, BINS), depth=2)
                table += step
                total += step[column]
        # The pairs that explain most of what single features leave over.
        coarse = bins * PAIR_BINS // BINS
        cells = {(i, j): coarse[:, i] * PAIR_BINS + coarse[:, j] for i, j in combinations(range(x.shape[1]), 2)}
        sums = {p: self._sums(c, total, y, PAIR_BINS ** 2) for p, c in cells.items()}
        self.pairs = sorted(cells, key=lambda p: -(sums[p][0] ** 2 / (sums[p][1] + 1)).sum())[:PAIRS]
        self.pair_tables = [np.zeros(PAIR_BINS ** 2) for _ in self.pairs]
        for _ in range(ROUNDS // 2):
            for pair, table in zip(self.pairs, self.pair_tables):
                gradient, curve = self._sums(cells[pair], total, y, PAIR_BINS ** 2)
                step = RATE * _pair_tree(gradient.reshape(PAIR_BINS, -1), curve.reshape(PAIR_BINS, -1)).ravel()
                table += step
                total += step[cells[pair]]

    @staticmethod
    def _sums(cells: np.ndarray, total: np.ndarray, y: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = sigmoid(total)
        return np.bincount(cells, y - p, size), np.bincount(cells, p * (1 - p), size)

    def bins(self, x: np.ndarray) -> np.ndarray:
        """The bin of every value."""
        return np.column_stack([np.searchsorted(e, column, side="right") for e, column in zip(self.edges, x.T)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality: the sum of one table entry per feature and pair."""
        bins = self.bins(x)
        total = self.intercept + sum(table[column] for table, column in zip(self.tables, bins.T))
        coarse = bins * PAIR_BINS // BINS
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total = total + table[coarse[:, i] * PAIR_BINS + coarse[:, j]]
        return sigmoid(total)


def fit(docs: DataFrame, labels: DataFrame) -> AdditiveModel | None:
    """Fit the model on a bounded sample of labelled documents; None without labels."""
    def rows(parts):
        for part in parts:
            yield from ((label, [float(v) for v in features(text)]) for text, label in part)

    sample = labelled_sample(docs, labels, "quality", SAMPLE).select("text", F.col("label").cast("int"))
    found = map_rows(sample, rows, "label int, x array<double>").collect()
    if not found:
        return None
    return AdditiveModel(np.array([r["x"] for r in found]), np.array([r["label"] for r in found], dtype=float))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text: ``doc_id, held_out, score``, 1 being surely good.

    Null and empty texts are scored like any text, by their features. Without
    any labels every score is 0.5. Repeated rows stay repeated.
    """
    model = fit(docs, labels)

    def rows(parts):
        for part in parts:
            scores = [0.5] * len(part) if model is None else model.score(np.array([features(t) for _, t, _ in part])).tolist()
            yield from ((doc_id, out, score) for (doc_id, _, out), score in zip(part, scores))

    return map_rows(docs.select("doc_id", "text", held_out().alias("held_out")), rows,
                    "doc_id long, held_out boolean, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; good from 0.7 on."""
    scores = quality_scores(read(spark, data_dir, "documents", "doc_id", "text"),
                            read(spark, data_dir, "labels", "doc_id", "quality"))
    return scores.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))

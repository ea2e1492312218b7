"""Languages told apart by a string kernel.

The kernel of two texts counts the character n-grams of one to four bytes that
both hold, whatever their number, and divides by the geometric mean of what
each holds. A few hundred sampled texts serve as landmarks: the kernel between
a text and these stands for the kernel with all texts, and a ridge regression
for each language against the others gives the scores.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.arrow import map_rows
from shelfwise.llm.labelled import held_out, labelled_sample
from shelfwise.llm.storage import read

SAMPLE = 4_000  # documents that the regression is fitted on, at most
LANDMARKS = 256
CELLS = 1 << 13  # n-grams are told apart by a hash with so many values
LONGEST = 4
RIDGE = 1e-2


def gram_cells(text: str | None) -> np.ndarray:
    """Hash cells of all n-grams of a text in lower case."""
    data = np.frombuffer((text or "").lower().encode(), dtype=np.uint8).astype(np.uint32)
    held = np.zeros(CELLS, dtype=bool)
    grams = np.zeros(len(data) + LONGEST, dtype=np.uint32)
    for n in range(1, LONGEST + 1):
        if len(data) < n:
            break
        grams = (grams[:len(data) - n + 1] << np.uint32(8)) | data[n - 1:]
        held[(grams * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(32 - 13)] = True
    return held


def presence(texts: list[str | None]) -> np.ndarray:
    """One row for each text, of length one: which cells it holds."""
    held = np.array([gram_cells(t) for t in texts], dtype=np.float32).reshape(len(texts), CELLS)
    return held / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))


def fit(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray] | None:
    """Languages, landmarks and weights; None if no document names its language."""
    sample = labelled_sample(docs, docs, "lang", SAMPLE).where("text is not null")

    def rows(parts):
        for part in parts:
            for doc_id, text, label in part:
                yield doc_id, label, np.packbits(gram_cells(text)).tobytes()

    found = sorted(map_rows(sample, rows, "doc_id long, label string, held binary").collect())
    if not found:
        return None
    x = np.array([np.unpackbits(np.frombuffer(r["held"], dtype=np.uint8)) for r in found], dtype=np.float32)
    x /= np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
    languages = sorted({r["label"] for r in found})
    target = np.array([[1.0 if r["label"] == language else -1.0 for language in languages] for r in found])
    landmarks = x[np.random.default_rng(0).permutation(len(x))[:LANDMARKS]]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    use = values > 1e-6 * values.max()
    to_features = vectors[:, use] / np.sqrt(values[use])
    z = np.column_stack([(x @ landmarks.T) @ to_features, np.ones(len(x))])
    w = np.linalg.solve(z.T @ z + RIDGE * np.eye(z.shape[1]), z.T @ target)
    return languages, landmarks, np.vstack([to_features @ w[:-1], w[-1:]])


def languages_of(docs: DataFrame) -> DataFrame:
    """Predict the language of every whole text: ``doc_id, held_out, lang_pred, score``.

    Learns from the ``lang`` column of a sample, which is not used for the
    predictions. Texts that are null or have no letter are ``und`` with score
    0, and so are all texts if no document names its language. Repeated rows
    stay repeated.
    """
    model = fit(docs)

    def rows(parts):
        for part in parts:
            if model is not None:
                languages, landmarks, weights = model
                near = presence([t for _, t, _ in part]) @ landmarks.T
                scores = near @ weights[:-1] + weights[-1]
                best = scores.argmax(axis=1)
            for i, (doc_id, text, out) in enumerate(part):
                if model is None or not any(map(str.isalpha, text or "")):
                    yield doc_id, out, "und", 0.0
                else:
                    yield doc_id, out, languages[best[i]], float(np.clip((scores[i, best[i]] + 1) / 2, 0, 1))

    return map_rows(docs.select("doc_id", "text", held_out().alias("held_out")), rows,
                    "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return languages_of(read(spark, data_dir, "documents", "doc_id", "text", "lang"))

"""Passages that occur earlier in the corpus, removed word by word.

A window of consecutive words is repeated when the same words start earlier:
in a document with a smaller id, or further up in the same document. To find
repeated windows without moving all of them, every window is represented by
one short n-gram inside it, chosen by its content alone, so equal windows
choose the same one. Only windows whose n-gram occurs in two documents are
compared with one another.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.arrow import map_arrays, map_rows
from shelfwise.llm.selection import maybe_among
from shelfwise.llm.storage import read, stored
from shelfwise.llm.words import hashed_words, ngram_hashes

# Words in the n-gram that represents a window. With windows of 20 words, about
# one n-gram in nine represents any.
MARK_WORDS = 4


def marks(words: np.ndarray, window: int) -> np.ndarray:
    """For each window, the smallest hash of the n-grams in it."""
    low = ngram_hashes(words, MARK_WORDS)
    span, width = window - MARK_WORDS + 1, 1
    if len(low) < span:
        return low[:0]
    while 2 * width <= span:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    return np.minimum(low[:len(low) - (span - width)], low[span - width:])


def _texts_with_hashes(part):
    """The rows of a part, each with the word hashes of its second field."""
    for first, offsets, words in hashed_words([row[1] for row in part]):
        for i, (lo, hi) in enumerate(zip(offsets[:-1], offsets[1:])):
            yield part[first + i], words[lo:hi]


def without_repeats(docs: DataFrame, window: int = 20, keep_layout: bool = False,
                    others: Sequence[str] = ()) -> DataFrame:
    """Remove every word covered by a window that also starts earlier.

    Windows are judged on the texts as given, not on what is left of them.
    Returns ``doc_id, n_words, n_removed, text``, where ``text`` holds the kept
    words with one space between them; with ``keep_layout``, a text that loses
    nothing stays as it is, null included. Null and empty texts have no words.
    The string columns named in ``others`` are returned as well.
    Of rows that repeat a ``doc_id``, neither counts as earlier than the other.
    Rows without a ``doc_id`` are left out.
    """
    # The other columns go by number in here, whatever they are called.
    whole = docs.select("doc_id", "text", *(F.col(c).alias(f"other_{i}") for i, c in enumerate(others))).where("doc_id is not null")
    docs = whole.select("doc_id", "text")

    def marked(parts):
        for part in parts:
            for (doc_id, _), words in _texts_with_hashes(part):
                items = np.unique(marks(words, window)).view(np.int64)
                yield items, np.full(len(items), doc_id)

    found = map_arrays(docs, marked, "item long, doc_id long").withColumn("n", F.count("*").over(Window.partitionBy("item")))
    shared = stored(found.where("n > 1").groupBy("doc_id").agg(F.collect_set("item").alias("items")), "marks")
    # Texts without a shared mark repeat no other text. They stay where they are;
    # the others move once, for both joins below.
    sharing = maybe_among(whole, shared, "sharing")
    alone, met = (sharing.where(c).drop("sharing") for c in ("not sharing", "sharing"))

    def windows(parts):
        for part in parts:
            for (doc_id, *_, items), words in _texts_with_hashes(part):
                shown = np.isin(marks(words, window).view(np.int64), items)
                hashes = np.unique(ngram_hashes(words, window)[shown]).view(np.int64)
                yield hashes, np.full(len(hashes), doc_id)

    # One row for each different window of a document; repeats within a
    # document are found from its text alone.
    compared = map_arrays(met.join(shared, "doc_id"), windows, "item long, doc_id long")
    repeated = (compared.withColumn("first_id", F.min("doc_id").over(Window.partitionBy("item"))).where("doc_id > first_id")
                .groupBy("doc_id").agg(F.collect_set("item").alias("items")))

    def cut(parts):
        for part in parts:
            for (doc_id, text, *rest, items), words in _texts_with_hashes(part):
                hashes = ngram_hashes(words, window).view(np.int64)
                again = np.ones(len(hashes), dtype=bool)
                again[np.unique(hashes, return_index=True)[1]] = False
                if items:
                    again |= np.isin(hashes, items)
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                starts = np.flatnonzero(again)
                edges[starts] += 1
                edges[starts + window] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                n_removed = int(gone.sum())
                if keep_layout and not n_removed:
                    yield doc_id, len(words), 0, text, *rest
                else:
                    kept = [w for w, out in zip((text or "").encode().split(), gone.tolist()) if not out]
                    yield doc_id, len(words), n_removed, b" ".join(kept).decode(), *rest

    schema = ", ".join(["doc_id long, n_words long, n_removed long, text string", *(f"{c} string" for c in others)])
    none = alone.withColumn("items", F.lit(None).cast("array<long>"))
    return map_rows(met.join(repeated, "doc_id", "left").unionByName(none), cut, schema)


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated windows of 20 words."""
    kept = without_repeats(read(spark, data_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))

"""Toxicity by weak supervision.

Many weak voters look at a text: each fires when the text holds one word of a
lexicon, or words that begin in a certain way. A generative label model
estimates how reliable each voter is and how far voters repeat one another,
and gives every sampled document a probability. A linear classifier is then
trained on these probabilities and scores the whole corpus.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.arrow import filter_rows, map_rows
from shelfwise.llm.labelled import held_out, labelled_sample, logistic_regression, sigmoid
from shelfwise.llm.storage import read

# Insults that serve as voters even where too few labelled texts hold them.
LEXICON = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

SAMPLE = 12_000  # labelled documents that the models are fitted on, at most
# Voters besides the lexicon, at most. Beyond a hundred or so their number makes
# no difference: with 161, 300 and 333 voters, 111, 111 and 110 of 120 toxic
# held-out documents were found, each time with two false alarms.
VOTERS = 300
PASSAGE = 1500  # words that are judged at a time
LEAST_DOCUMENTS = 3  # toxic documents that must hold a word before it can vote
LEAST_SHARE = 0.7  # share of toxic documents among those that hold it
BEGINNINGS = (4, 5, 7)  # letters of a word's beginning
SAME_VOTE = 0.5  # correlation from which voters count as repeating one another
SIGNS = ".,;:!?\"'()[]*#$%&|-_/"


def signs_of(text: str | None) -> set[str]:
    """What voters look for in a text: its words (``idiot``), how words begin
    (``idio*``), and beginnings that several different words share (``idio**``)."""
    words = {w.strip(SIGNS) for w in set((text or "").lower().split())}
    begins = Counter(w[:n] for w in words for n in BEGINNINGS if len(w) > n)
    return words | {b + "*" for b in begins} | {b + "**" for b, count in begins.items() if count > 1}


def passages(text: str | None) -> list[str]:
    """A text in equal parts of about ``PASSAGE`` words."""
    words = (text or "").split()
    count = round(len(words) / PASSAGE)
    if count < 2:
        return [text or ""]
    cuts = [len(words) * i // count for i in range(count + 1)]
    return [" ".join(words[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def toxic_share(text: str | None, weights: dict[str, float], intercept: float) -> float:
    """The mean probability of a text's passages to be toxic.

    Some voter fires by chance in any long text, so the votes of a whole book
    must not add up.
    """
    totals = [sum(weights[s] for s in signs_of(p) & weights.keys()) for p in passages(text)]
    return float(sigmoid(np.array(totals, dtype=float) + intercept).mean())


def choose_voters(sample: DataFrame, most: int = VOTERS) -> list[str]:
    """Words and word beginnings that occur mostly in documents labelled toxic, the ``most`` frequent ones."""
    def rows(parts):
        seen: Counter = Counter()
        for part in parts:
            for text, label in part:
                seen.update((sign, label) for sign in signs_of(text))
            if len(seen) > 100_000:
                yield from ((sign, label, n) for (sign, label), n in seen.items())
                seen.clear()
        yield from ((sign, label, n) for (sign, label), n in seen.items())

    counts = (map_rows(sample.select("text", F.col("label").cast("int")), rows, "sign string, label int, n long")
              .groupBy("sign").agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"), F.sum("n").alias("n")))
    best = (counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") >= LEAST_SHARE * F.col("n")))
            .orderBy(F.desc("toxic"), "sign").limit(most).select("sign"))
    return sorted({r["sign"] for r in best.collect()} | set(LEXICON))


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The probability of each document to be toxic, given all votes.

    Expectation maximisation over how often each voter fires on toxic and on
    other documents. The given labels are one more voter, taken to be right 49
    times in 50. A voter that does not fire abstains. Voters that mostly fire together within a class repeat one
    another, so each counts by one over the number it repeats. Weaker links,
    such as a common language, are no repetition.
    """
    told = np.where(labels == 1, np.log(49.0), -np.log(49.0))
    posterior = sigmoid(told)
    for _ in range(rounds):
        rates, together = [], np.zeros((votes.shape[1],) * 2)
        for weight in (posterior, 1 - posterior):
            rate = (weight @ votes + 0.1) / (weight.sum() + 1)
            centred = (votes - rate) * np.sqrt(weight)[:, None]
            spread = centred.T @ centred
            deviation = np.sqrt(np.diag(spread)) + 1e-9
            together = np.maximum(together, np.abs(spread / np.outer(deviation, deviation)))
            rates.append(rate)
        share = 1 / np.maximum(np.where(together >= SAME_VOTE, together, 0).sum(axis=0), 1)
        fires = np.log(rates[0] / rates[1])
        prior = np.log((posterior.sum() + 1) / ((1 - posterior).sum() + 1))
        before, posterior = posterior, sigmoid(prior + told + votes @ (share * fires))
        if np.abs(posterior - before).max() < 1e-4:
            break
    return posterior


def fit(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """A weight for each voter, and the intercept, of the linear classifier."""
    sample = labelled_sample(docs, labels, "toxic", SAMPLE)
    voters = choose_voters(sample)
    place = {v: i for i, v in enumerate(voters)}

    def rows(parts):
        for part in parts:
            for text, label in part:
                yield label, [place[s] for s in signs_of(text) if s in place]

    found = map_rows(sample.select("text", F.col("label").cast("int")), rows, "label int, fired array<int>").collect()
    votes = np.zeros((len(found), len(voters)))
    for vote, row in zip(votes, found):
        vote[row["fired"]] = 1
    if not len(votes):
        return {v: 1.0 for v in LEXICON}, -1.5
    posterior = label_model(votes, np.array([r["label"] for r in found]))
    weights, intercept = logistic_regression(votes, posterior, penalty=0.1)
    return dict(zip(voters, weights.tolist())), intercept


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text: ``doc_id, held_out, score``, 1 being surely toxic.

    The score of a long text is the mean over its passages.
    Null and empty texts get the score of a text on which no voter fires.
    Without any labels the lexicon alone decides. Repeated rows stay repeated.
    """
    weights, intercept = fit(docs, labels)

    def rows(parts):
        for part in parts:
            yield from ((doc_id, out, toxic_share(text, weights, intercept)) for doc_id, text, out in part)

    return map_rows(docs.select("doc_id", "text", held_out().alias("held_out")), rows,
                    "doc_id long, held_out boolean, score double")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    weights, intercept = fit(docs, labels)

    def keep(part: list[tuple]) -> list[bool]:
        return [toxic_share(text, weights, intercept) < threshold for (text,) in part]

    return filter_rows(docs, keep, "text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; toxic from 0.3 on."""
    scores = toxicity_scores(read(spark, data_dir, "documents", "doc_id", "text"),
                             read(spark, data_dir, "labels", "doc_id", "toxic"))
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))

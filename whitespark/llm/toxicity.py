"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Unlabelled text is mostly harmless but holds toxic texts too.  The risk of
calling harmless text toxic is therefore estimated as the risk over unlabelled
text less the share that its toxic part causes, and kept from falling below
zero (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whitespark.llm.common import annotated, read_documents
from whitespark.llm.words import mix, word_windows

# Texts of each kind that the classifier is fitted on; all texts are scored.
FIT_TEXTS = 5_000
THRESHOLD = 0.7


# Bytes of the word beginnings that count beside whole words, since insults are inflected and compounded.
BEGINNINGS = (5, 7)
_HASH_BITS = np.uint64(44)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words and word beginnings of a column as numbers, and the row of each.

    A beginning that many harmless words share says little alone, but several such words in
    one text say more: the second, fourth, eighth occurrence and so on are features of their
    own.  No feature repeats within a row.
    """
    found, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for words in word_windows(column):
        found.append(words.hash | np.uint64(1 << 63))
        rows.append(words.row)
        begun = np.zeros(len(words.start), np.uint64)
        for i in range(max(BEGINNINGS)):
            inside = words.start + i < words.end
            letter = words.data[np.minimum(words.start + i, len(words.data) - 1)].astype(np.uint64)
            begun = begun << np.uint64(8) | np.where(inside, letter, np.uint64(0))
            if i + 1 in BEGINNINGS:
                found.append(begun[inside] | np.uint64((i + 1) << 56))
                rows.append(words.row[inside])
    # One number in the order of row and hash sorts much faster than two; a batch has fewer than 2**20 rows.
    key = np.sort(np.concatenate(rows).astype(np.uint64) << _HASH_BITS | mix(np.concatenate(found)) >> np.uint64(20))
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    count = np.arange(len(key)) - np.repeat(first, np.diff(np.append(first, len(key)))) + 1
    counts = count & (count - 1) == 0
    level = np.log2(count[counts]).astype(np.uint64)
    hashed = key[counts] & np.uint64((1 << 44) - 1)
    return hashed | level << _HASH_BITS, (key[counts] >> _HASH_BITS).astype(np.int64)


class Classifier(NamedTuple):
    """Weights of features, sorted by number, and the score without any of them."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> pa.Array:
        """Probability that each text is toxic; each feature counts once."""
        total = np.full(len(column), self.bias)
        if len(self.words):
            words, row = features(column)
            place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            known = np.flatnonzero(self.words[place] == words)
            total += np.bincount(row[known], self.weights[place[known]], len(column))
        return pa.array(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def _distinct_words(column: pa.Array) -> pa.Array:
    words, row = features(column)
    ends = np.cumsum(np.bincount(row, minlength=len(column)))
    return pa.array([part.tobytes() for part in np.split(words, ends[:-1])], pa.binary())


def _some(rows: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` rows, chosen by a hash of ``doc_id``."""
    share = limit / max(rows.count(), limit)
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 20)) < share * (1 << 20))


def _word_sets(docs: DataFrame) -> list[np.ndarray]:
    """Distinct words of texts; equal texts count once."""
    rows = annotated(docs.select("text"), "words", "binary", _distinct_words).select("words").distinct().collect()
    return sorted((np.frombuffer(r["words"], np.uint64) for r in rows), key=lambda w: w.tobytes())


def _telling_words(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> np.ndarray:
    """Words that make a text likelier toxic than not, and are commoner in toxic texts by five standard deviations.

    Most words of a text say nothing about it; a weight for each would fit chance.  A word in
    no more than two toxic texts and one in fifty may stem from copies of a single text.
    """
    least_texts = 2 + len(toxic) / 50
    words, counts = np.unique(np.concatenate(toxic), return_counts=True)
    words, counts = words[counts >= least_texts], counts[counts >= least_texts]
    known, others = np.unique(np.concatenate(unlabelled), return_counts=True)
    place = np.minimum(np.searchsorted(known, words), len(known) - 1) if len(known) else np.zeros(len(words), np.int64)
    others = np.where(known[place] == words, others[place], 0) if len(known) else np.zeros(len(words))
    usual, own = (others + 1) / (len(unlabelled) + 1), counts / len(toxic)
    return words[(prior * own >= 0.5 * usual) & (own - usual >= 5 * np.sqrt(usual / len(toxic)))]


def toxic_share(toxic: list[np.ndarray], unlabelled: list[np.ndarray]) -> float:
    """Share of toxic texts among the unlabelled ones, estimated from words that only toxic texts use.

    If a word stands in half of all toxic texts, and in no harmless one, it stands in half that
    share of the unlabelled texts.  Harmless texts only add to it, so the word with the
    smallest ratio tells most; chance is allowed for with two standard deviations.
    """
    if not toxic or not unlabelled:
        return 0.0
    words, counts = np.unique(np.concatenate(toxic), return_counts=True)
    words, own = words[counts > 2 + len(toxic) / 50], counts[counts > 2 + len(toxic) / 50] / len(toxic)
    known, others = np.unique(np.concatenate([*unlabelled, words]), return_counts=True)  # each word is there at least once
    usual = (others[np.searchsorted(known, words)] - 1) / len(unlabelled)
    ratios = (usual + 2 * np.sqrt((usual + 1 / len(unlabelled)) / len(unlabelled))) / own
    return float(min(ratios.min(initial=1.0), 1.0))


class Risk(NamedTuple):
    """Expected loss over toxic and over harmless texts, and the slope of each (weights, then bias)."""

    toxic: float
    harmless: float
    toxic_slope: np.ndarray
    harmless_slope: np.ndarray


def risk(sets: tuple, weights: np.ndarray, bias: float, prior: float) -> Risk:
    """Logistic risk from toxic and from unlabelled texts, a share ``prior`` of which is toxic.

    Each of ``sets`` is (feature, text, number of texts).  The loss over harmless texts is that
    of calling unlabelled texts toxic, less the part that their toxic ones cause.
    """
    margins = [bias + np.bincount(text, weights[word], n) for word, text, n in sets]
    as_toxic = [1 / (1 + np.exp(-m)) for m in margins]

    def slope(kind: int, error: np.ndarray) -> np.ndarray:
        word, text, n = sets[kind]
        return np.append(np.bincount(word, error[text], len(weights)), error.sum()) / n

    harmless = np.logaddexp(0, margins[1]).mean() - prior * np.logaddexp(0, margins[0]).mean()
    return Risk(prior * np.logaddexp(0, -margins[0]).mean(), harmless, prior * slope(0, as_toxic[0] - 1),
                slope(1, as_toxic[1]) - prior * slope(0, as_toxic[0]))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 800, rate: float = 0.05,
        sparsity: float = 1e-5, slack: float = 0.05) -> Classifier:
    """Fit a sparse linear classifier to the distinct features of texts.

    ``prior`` is the share of toxic texts among the unlabelled.  Only words that are
    clearly commoner in toxic texts get a weight.  The risk over harmless texts may fall
    ``slack`` below zero, as its estimate from few texts does by chance, before steps turn
    back.  Without texts of either kind every score is ``prior``.
    """
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    base = float(np.log(prior / (1 - prior)))
    if not toxic or not unlabelled:
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), base)
    vocabulary = _telling_words(toxic, unlabelled, prior)
    if not len(vocabulary):
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), base)

    def table(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
        own = [np.flatnonzero(np.isin(vocabulary, t, assume_unique=True)) for t in texts]
        return np.concatenate(own), np.repeat(np.arange(len(own)), [len(o) for o in own]), len(own)

    sets = table(toxic), table(unlabelled)
    weights, bias = np.zeros(len(vocabulary)), base
    mean, spread = np.zeros(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)
    for step in range(1, steps + 1):
        found = risk(sets, weights, bias, prior)
        gradient = found.toxic_slope + found.harmless_slope if found.harmless >= -slack else -found.harmless_slope
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        scale = rate / (np.sqrt(spread / (1 - 0.99**step)) + 1e-4)
        move = scale * mean / (1 - 0.9**step)
        weights, bias = weights - move[:-1], bias - move[-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - scale[:-1] * sparsity, 0)
    used = weights != 0
    return Classifier(vocabulary[used], weights[used], float(bias))


def held_out(doc_id: Column) -> Column:
    """One document in three, by its id, whose label is never looked at."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn_toxicity(docs: DataFrame, labels: DataFrame, limit: int = FIT_TEXTS, share: float | None = None) -> Classifier:
    """Fit on texts of ``docs`` that are not held out; ``labels`` (doc_id, toxic) names the toxic ones.

    ``share`` is that of toxic texts in the corpus.  If it is not given, it comes from the labels
    if they name harmless texts too, else from the words of the texts (``toxic_share``).  Rows
    with null ids or labels, and labels of unknown documents, teach nothing.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    labels = labels.select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    known = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    # The chosen ids are few, whatever the size of the corpus, so the texts stay where they are.
    toxic = docs.join(F.broadcast(_some(labels.where("toxic = 1").select("doc_id").distinct(), limit)), "doc_id", "left_semi")
    sets = _word_sets(toxic), _word_sets(_some(docs, limit))
    if share is None:
        share = known if known < 1 else toxic_share(*sets)
    return fit(*sets, share)


def with_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """All columns of ``docs`` plus ``toxicity`` from 0 to 1; null and empty texts get the score of no words."""
    return annotated(docs, "toxicity", "double", classifier.score)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents, from a classifier that never saw the labels of held-out ones."""
    docs = read_documents(spark, data_dir)
    scored = with_toxicity(docs, learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))

"""Toxicity scores from a classifier chain.

Categories are predicted one after another. Each has a linear model over the words that a
text contains and over the probabilities of the categories before it. The later models are
trained with out-of-fold probabilities, so they learn how reliable the earlier ones are on
texts that those have not seen.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimslake.llm.texts import map_rows

#: Labelled documents to learn from: all of them up to this many, else those with the
#: smallest hashed ids.
TRAINING_ROWS = 10_000
#: Words that the models use: those that tell the classes apart best.
FEATURES = 300
#: A word is considered if at least this many training documents contain it.
MIN_DOCUMENTS = 5
FOLDS = 3
STEPS = 200
PENALTY = 1e-5

_words = re.compile(r"[^\W\d_]+").findall


def word_set(text: str | None) -> set[str]:
    """The distinct words of a whole text, lower-cased."""
    return set(_words((text or "").lower()))


@dataclass
class Rows:
    """Sparse rows of 0/1 word features with a few dense columns."""

    row: np.ndarray
    word: np.ndarray
    dense: np.ndarray

    def take(self, chosen: np.ndarray) -> Rows:
        place = np.full(len(self.dense), -1)
        place[chosen] = np.arange(len(chosen))
        kept = place[self.row] >= 0
        return Rows(place[self.row[kept]], self.word[kept], self.dense[chosen])

    def times(self, weights: np.ndarray) -> np.ndarray:
        words = np.bincount(self.row, weights[self.word], len(self.dense))
        return words + self.dense @ weights[len(weights) - self.dense.shape[1]:]

    def sums(self, values: np.ndarray, words: int) -> np.ndarray:
        return np.concatenate([np.bincount(self.word, values[self.row], words), self.dense.T @ values])


def sigmoid(values):
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def fit_logistic(rows: Rows, target: np.ndarray, words: int) -> np.ndarray:
    """Weights of a penalized logistic regression: the words', then the dense columns'."""
    count = max(1, len(target))
    # The curvature of the loss is at most a quarter of the squared feature sums.
    active = np.bincount(rows.row, minlength=len(target)) + rows.dense.shape[1]
    step = 1 / (rows.sums(active / 4, words) / count + PENALTY)
    weights = momentum = np.zeros(words + rows.dense.shape[1])
    for turn in range(STEPS):
        gradient = rows.sums(sigmoid(rows.times(momentum)) - target, words) / count
        moved = momentum - step * (gradient + PENALTY * momentum)
        momentum = moved + turn / (turn + 3) * (moved - weights)
        weights = moved
    return weights


@dataclass
class ToxicityChain:
    """Word weights and links to earlier categories, per category in order."""

    categories: list[str]
    words: dict[str, int]
    weights: np.ndarray

    def predict(self, text: str | None) -> list[float]:
        """One probability per category, each fed to the later ones."""
        places = [self.words[word] for word in word_set(text) if word in self.words]
        probabilities: list[float] = []
        for weights in self.weights:
            dense = weights[len(self.words):]
            total = weights[places].sum() + dense[0] + np.dot(
                dense[1:1 + len(probabilities)], probabilities)
            probabilities.append(float(sigmoid(total)))
        return probabilities


def sample_labels(labels: DataFrame, categories: list[str], rows: int) -> DataFrame:
    """At most ``rows`` labelled ids, chosen by hash, with a 0/1 column per category."""
    return (labels.dropna(subset=["doc_id", *categories]).select("doc_id", *categories)
            .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str],
              training_rows: int = TRAINING_ROWS, features: int = FEATURES) -> ToxicityChain:
    """Learn the chain from labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column per category, in the chain's order; rows with
    a NULL there teach nothing. Word statistics are gathered on the executors; the driver
    fits the models on at most ``training_rows`` rows of at most ``features`` words. Without
    labelled documents every probability is one half.
    """
    chosen = F.broadcast(sample_labels(labels, categories, training_rows))

    def words():
        return lambda text: (sorted(word_set(text)),)

    texts = docs.select("doc_id", "text").join(chosen.select("doc_id"), "doc_id", "left_semi")
    bags = map_rows(texts, ["text"], "words array<string>", words)
    labelled = bags.join(chosen, "doc_id")
    # The squared gap between a word's shares among positive and other documents, in units of
    # its variance: large for words that tell the classes apart, however rare they are.
    classes = [F.sum(name).alias(name) for name in categories]
    totals = labelled.agg(F.count("*").alias("n"), *classes).first()
    share = F.count("*") / max(1, totals.n)
    gaps = [F.pow(F.sum(name) / max(1, totals[name] or 0)
                  - F.sum(1 - F.col(name)) / max(1, totals.n - (totals[name] or 0)), F.lit(2))
            / (share * (1.0001 - share)) for name in categories]
    per_word = (labelled.select(F.explode("words").alias("word"), *categories).groupBy("word")
                .agg(F.count("*").alias("n"), F.greatest(*gaps, F.lit(0.0)).alias("gap"))
                .filter(F.col("n") >= MIN_DOCUMENTS)
                .orderBy(F.desc("gap"), "word").limit(features))
    vocabulary = {row.word: place for place, row in enumerate(per_word.collect())}

    def known_words():
        return lambda text: ([vocabulary[word] for word in sorted(word_set(text))
                              if word in vocabulary],)

    rows = (map_rows(texts, ["text"], "places array<int>", known_words)
            .join(chosen, "doc_id").orderBy("doc_id").toArrow().to_pydict())
    count = len(rows["doc_id"])
    lengths = [len(places) for places in rows["places"]]
    data = Rows(np.repeat(np.arange(count), lengths),
                np.array([place for places in rows["places"] for place in places], np.int64),
                np.ones((count, 1)))
    folds = np.arange(count) % FOLDS
    weights = np.zeros((len(categories), len(vocabulary) + len(categories)))
    for place, name in enumerate(categories):
        target = np.array(rows[name], float)
        found = fit_logistic(data, target, len(vocabulary))
        weights[place, :len(found)] = found
        unseen = np.full(count, 0.5)
        for fold in range(FOLDS):
            model = fit_logistic(data.take(np.flatnonzero(folds != fold)), target[folds != fold],
                                 len(vocabulary))
            unseen[folds == fold] = sigmoid(data.take(np.flatnonzero(folds == fold)).times(model))
        data = Rows(data.row, data.word, np.column_stack([data.dense, unseen]))
    return ToxicityChain(categories, vocabulary, weights)


def score_documents(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """``doc_id`` and ``probabilities`` (one per category) for every whole text.

    NULL and empty texts are scored as texts without known words; repeated rows get a row
    each. Only ``doc_id`` and ``text`` are read.
    """
    return map_rows(docs, ["text"], "probabilities array<double>",
                    lambda: lambda text: (chain.predict(text),))

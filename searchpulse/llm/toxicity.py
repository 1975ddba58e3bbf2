"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Few toxic texts are confirmed, and the rest are not known to be harmless. The
classifiers therefore learn from positives and unlabelled texts only. The risk
of calling a harmless text toxic is estimated as the risk on unlabelled texts
less the part that toxic ones among them add, given their share (the class
prior). That estimate is kept from falling below zero, which would be
overfitting (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchpulse.llm.labels import held_out, sampled, training_labels
from searchpulse.llm.texts import WordHasher, bytes_and_bounds, documents, map_texts
from searchpulse.session import materialize

#: Bounds of the training sample and of what it yields.
MOST_TOXIC, MOST_UNLABELLED, MOST_WORDS = 3000, 9000, 4096
#: A word is learnt from if this many confirmed toxic texts hold it, and their
#: share exceeds that of all texts by this many standard errors.
LEAST_TEXTS, LEAST_ERRORS = 4, 3.0
#: Besides whole words, their first bytes are learnt from, so inflected forms count together.
HEADS = (5, 7)
#: How often a text must hold a word for each of its features.
OFTEN = (1, 2, 4)
#: Everything in ASCII but letters and digits splits words.
SEPARATORS = bytes(b for b in range(128) if chr(b) not in string.ascii_letters + string.digits)


@dataclass
class WordClassifiers:
    """Linear classifiers over the words of a text, whose scores are averaged.

    ``words`` holds the sorted hashes of words and heads of words. Each has a
    weight for every count in ``OFTEN`` that a text reaches.
    """

    words: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        """Scores of ``n`` texts, from pairs of a text and a feature that it has."""
        logits = np.stack([np.bincount(text, w[feature], n) for w in self.weights]) + self.bias[:, None]
        return (1 / (1 + np.exp(-np.clip(logits, -30, 30)))).mean(0)


def features(hasher: WordHasher, words: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a text and a feature that it has, for the sorted ``words``."""
    hashes, _, _, bounds = hasher(*bytes_and_bounds(texts))
    if not len(words) or not hashes.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = []
    for row in hashes:
        number = np.searchsorted(words, row).clip(max=len(words) - 1)
        held = np.flatnonzero(words[number] == row)
        found.append((np.searchsorted(bounds, held, "right") - 1) * len(words) + number[held])
    pairs, times = np.unique(np.concatenate(found), return_counts=True)
    text, number = np.divmod(pairs, len(words))
    some = [(text[times >= n], number[times >= n] * len(OFTEN) + k) for k, n in enumerate(OFTEN)]
    text, feature = (np.concatenate(x) for x in zip(*some))
    order = np.argsort(text, kind="stable")
    return text[order], feature[order]


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], words: np.ndarray, prior: float, classifiers: int = 3, steps: int = 300, rate: float = 0.05, decay: float = 2e-3) -> WordClassifiers:
    """Minimise the non-negative risk with Adam; each classifier sees its own draw of the unlabelled texts."""
    random, n_words = np.random.default_rng(7), len(words) * len(OFTEN)
    weights, biases = np.zeros((classifiers, n_words)), np.full(classifiers, np.log(prior / (1 - prior)))
    for k in range(classifiers if toxic and unlabelled else 0):
        drawn = [unlabelled[i] for i in random.choice(len(unlabelled), max(1, len(unlabelled) * 4 // 5), replace=False)]
        held = toxic + drawn
        text, word = np.repeat(np.arange(len(held)), [len(x) for x in held]), np.concatenate([*held, np.zeros(0, np.int64)]).astype(np.int64)
        p, u = np.arange(len(held)) < len(toxic), np.arange(len(held)) >= len(toxic)
        w, m, v = np.append(weights[k], biases[k]), np.zeros(n_words + 1), np.zeros(n_words + 1)
        for step in range(1, steps + 1):
            s = 1 / (1 + np.exp(-np.clip(np.bincount(text, w[word], len(held)) + w[-1], -30, 30)))
            loss = -np.log(np.clip(1 - s, 1e-9, 1))  # of calling a text harmless that is toxic with s
            harmless = loss[u].mean() - prior * loss[p].mean()
            slope = s * (u / max(u.sum(), 1) - prior * p / max(p.sum(), 1))
            slope = slope + prior * p * (s - 1) / max(p.sum(), 1) if harmless >= 0 else -slope
            g = np.append(np.bincount(word, slope[text], n_words), slope.sum()) + decay * np.append(w[:-1], 0)
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        weights[k], biases[k] = w[:-1], w[-1]
    return WordClassifiers(words, weights, biases)


def train(docs: DataFrame, labels: DataFrame) -> WordClassifiers:
    """Learn from at most ``MOST_TOXIC`` confirmed toxic texts and
    ``MOST_UNLABELLED`` texts whose labels are not read.

    The class prior is the toxic share of the labels learnt from. Words are
    chosen, at most ``MOST_WORDS``, by how much more often toxic texts hold them.
    Without toxic texts the score is the prior for every text.
    """
    known = training_labels(labels, "toxic")
    share = known.agg(F.avg("label")).first()[0]
    prior = min(max(share or 0.0, 1e-3), 0.5)
    ids = docs.select("doc_id").where(~held_out(F.col("doc_id")))
    toxic = sampled(docs, ids.join(known.where("label = 1"), "doc_id", "left_semi"), MOST_TOXIC)
    rows = materialize(toxic.withColumn("toxic", F.lit(1)).unionByName(sampled(docs, ids, MOST_UNLABELLED).withColumn("toxic", F.lit(0))))

    def all_words():
        hasher = WordHasher(SEPARATORS, HEADS)

        def each(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
            hashes, _, _, bounds = hasher(*bytes_and_bounds(texts))
            own = [np.setdiff1d(hashes[:, a:b], [0]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
            return pa.RecordBatch.from_arrays([ids, pa.array(own, pa.list_(pa.int64()))], ["doc_id", "words"])

        return each

    held = [map_texts(rows.where(F.col("toxic") == k), "words array<long>", all_words).select(F.explode("words").alias("word"), F.lit(k).alias("toxic")) for k in (0, 1)]
    n = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    chosen = held[0].union(held[1]).groupBy("word").agg(F.sum("toxic").alias("p"), F.sum(1 - F.col("toxic")).alias("u"))
    n_toxic, n_all = max(n.get(1, 0), 1), max(n.get(0, 0), 1)
    pooled = (F.col("p") + F.col("u")) / (n_toxic + n_all)
    errors = (F.col("p") / n_toxic - F.col("u") / n_all) / F.sqrt(pooled * (1.0001 - pooled) * (1 / n_toxic + 1 / n_all))
    chosen = chosen.where((F.col("p") >= LEAST_TEXTS) & (errors >= LEAST_ERRORS)).orderBy(errors.desc(), "word").limit(MOST_WORDS)
    words = np.sort(np.array([r["word"] for r in chosen.collect()], np.int64).view(np.uint64))

    def numbers():
        hasher = WordHasher(SEPARATORS, HEADS)

        def each(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
            text, word = features(hasher, words, texts)
            cuts = np.searchsorted(text, np.arange(len(texts) + 1))
            return pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(word, pa.int32()))], ["doc_id", "words"])

        return each

    sides = [[np.array(r["words"], np.int64) for r in map_texts(rows.where(F.col("toxic") == k), "words array<int>", numbers).orderBy("doc_id").collect()] for k in (1, 0)]
    return fit(*sides, words, prior)


def score_toxicity(docs: DataFrame, model: WordClassifiers) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) of every whole
    text. Empty and NULL texts get the score of a text with none of the words."""

    def start():
        hasher = WordHasher(SEPARATORS, HEADS)

        def each(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([ids, pa.array(model.score(*features(hasher, model.words, texts), len(texts)), pa.float64())], ["doc_id", "score"])

        return each

    return map_texts(docs, "score double", start)


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict (from 0.5) of every document, learnt from its labels outside the held-out fold."""
    docs = documents(spark, folder)
    scores = score_toxicity(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

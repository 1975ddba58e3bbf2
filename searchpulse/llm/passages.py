"""Quality scores from attention over the passages of a text.

Labels say whether a whole document is good, not which part of it is bad. Each
document is therefore a bag of passages (multiple-instance learning). Every
passage is encoded, gated attention learns how much each counts, and the
weighted mean of the encodings is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchpulse.llm.labels import held_out, sampled, training_labels
from searchpulse.llm.texts import WHITE, PIECE_BYTES, WordHasher, bytes_and_bounds, documents, map_texts
from searchpulse.session import materialize

PASSAGE_WORDS = 64
#: Labelled documents to learn from, at most. All of their passages are learnt from.
MOST_DOCUMENTS = 4000

#: Signs that have a class of their own; all other bytes share one by kind.
SIGNS = b"\n.,;:!?'\"()[]{}<>|#$%&*+-=/\\_@~^`"
KINDS = len(SIGNS) + 7
WIDTH = KINDS * KINDS + 6


def byte_kinds() -> np.ndarray:
    """The class of each byte: white space, lower case, upper case, digit, byte of a
    longer character (first or later), control, or one of ``SIGNS``."""
    kinds = np.full(256, 6, np.int32)
    kinds[list(WHITE)] = 0
    kinds[97:123], kinds[65:91], kinds[48:58] = 1, 2, 3
    kinds[192:], kinds[128:192] = 4, 5
    kinds[list(SIGNS)] = np.arange(7, KINDS)
    return kinds


def describe_passages(hasher: WordHasher, kinds: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage of ``PASSAGE_WORDS`` words, and the n + 1
    bounds between texts.

    Features are the shares of pairs of neighbouring byte classes, then word
    length, distinct words, the most frequent word, words seen in the passage
    before, and size. A text without words has one passage of zeros.
    """
    data, bounds = bytes_and_bounds(texts)
    hashes, first, end, words = hasher(data, bounds)
    counts = np.maximum(1, -(-np.diff(words) // PASSAGE_WORDS))
    cuts = np.concatenate([[0], np.cumsum(counts)])
    n = int(cuts[-1])
    rows = np.zeros((n, WIDTH), np.float32)
    if len(first):
        text = np.searchsorted(words, np.arange(len(first)), "right") - 1
        passage = cuts[text] + (np.arange(len(first)) - words[text]) // PASSAGE_WORDS
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        held, size = passage[starts], np.diff(np.append(starts, len(first)))
        pairs = np.zeros(n * KINDS * KINDS, np.int32)
        edge = first[starts]
        for at in range(0, len(data) - 1, PIECE_BYTES):
            x = kinds[data[at : at + PIECE_BYTES + 1]]
            own = np.searchsorted(edge, [at, at + len(x) - 1], "right") - 1
            lengths = np.diff(np.clip(np.append(edge[max(own[0], 0) : own[1] + 1], at + len(x) - 1), at, None))
            of = np.repeat(held[max(own[0], 0) : own[1] + 1], lengths)
            codes = (x[:-1] * KINDS + x[1:])[len(x) - 1 - len(of) :] + of * (KINDS * KINDS)
            low = int(of[0]) * KINDS * KINDS if len(of) else 0
            seen = np.bincount(codes - low)
            pairs[low : low + len(seen)] += seen.astype(np.int32)
        share = pairs.reshape(n, -1).astype(np.float32)
        rows[:, : KINDS * KINDS] = np.sqrt(share / np.maximum(share.sum(1, keepdims=True), 1))
        order = np.lexsort((hashes, passage))
        new = np.diff(hashes[order], prepend=hashes[order[0]] + np.uint64(1)) != 0
        new[starts] = True
        runs = np.flatnonzero(new)
        often = np.diff(np.append(runs, len(first)))
        distinct = np.bincount(passage[order][runs], minlength=n)[held]
        most = np.maximum.reduceat(often, np.searchsorted(runs, starts))
        letters = np.add.reduceat((end - first).astype(np.float64), starts)
        rows[held, -6:] = np.stack([letters / size / 10, distinct / size, most / size, np.log2(1 + most) / 4, np.log2(1 + letters / size) / 4, size / PASSAGE_WORDS], 1)
    return rows, cuts


class Bags:
    """The passages of the documents to learn from, without the zeros.

    Of the features of a passage about one in twenty is not zero, so whole texts fit
    where a few dense passages of each would. A bag is dense only while it is learnt from.
    """

    def __init__(self, places: list[bytes], values: list[bytes], sizes: list[int]):
        self.places, self.values, self.sizes = places, values, np.array(sizes, np.int64)

    def rows(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The passages of some documents, and the n + 1 bounds between documents."""
        cuts = np.concatenate([[0], np.cumsum(self.sizes[own])]).astype(np.int64)
        rows = np.zeros((int(cuts[-1]), WIDTH), np.float32)
        for i, a, b in zip(own, cuts[:-1], cuts[1:]):
            rows[a:b].reshape(-1)[np.frombuffer(self.places[i], np.uint32)] = np.frombuffer(self.values[i], np.float16)
        return rows, cuts

    def spread(self) -> tuple[np.ndarray, np.ndarray]:
        """Mean and standard deviation of each feature over all passages."""
        total, squares = np.zeros(WIDTH), np.zeros(WIDTH)
        for places, values in zip(self.places, self.values):
            feature, value = np.frombuffer(places, np.uint32) % WIDTH, np.frombuffer(values, np.float16).astype(float)
            total += np.bincount(feature, value, WIDTH)
            squares += np.bincount(feature, value**2, WIDTH)
        n = max(1, int(self.sizes.sum()))
        return total / n, np.sqrt(np.maximum(squares / n - (total / n) ** 2, 0))


@dataclass
class AttentionModel:
    """Encoder, gated attention and scorer."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def encode(self, rows: np.ndarray) -> np.ndarray:
        return np.tanh((rows - self.mean) * self.scale @ self.weights["encode"] + self.weights["encode_bias"])

    def score(self, rows: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        return forward(self.weights, self.encode(rows), cuts)["score"]


def forward(w: dict[str, np.ndarray], encoded: np.ndarray, cuts: np.ndarray) -> dict[str, np.ndarray]:
    """Scores of bags of encoded passages, with what training needs of the way there."""
    starts, sizes = cuts[:-1], np.diff(cuts)
    content, gate = np.tanh(encoded @ w["content"]), 1 / (1 + np.exp(-encoded @ w["gate"]))
    raw = (content * gate) @ w["attention"]
    share = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
    share = share / np.repeat(np.add.reduceat(share, starts), sizes)
    bag = np.add.reduceat(share[:, None] * encoded, starts)
    return {"content": content, "gate": gate, "share": share, "bag": bag, "score": 1 / (1 + np.exp(-np.clip(bag @ w["score"] + w["bias"], -30, 30)))}


def fit(bags: Bags, labels: np.ndarray, width: int = 24, epochs: int = 40, at_once: int = 64, rate: float = 3e-3, decay: float = 1e-3) -> AttentionModel:
    """Minimise cross-entropy over bags with Adam. Without bags the model gives 0.5."""
    random = np.random.default_rng(11)
    mean, spread = bags.spread()
    scale = np.where(spread > 1e-4, 1 / np.maximum(spread, 0.01), 0).astype(np.float32)
    shapes = {"encode": (WIDTH, width), "encode_bias": (width,), "content": (width, 12), "gate": (width, 12), "attention": (12,), "score": (width,), "bias": ()}
    w = {k: (random.normal(0, (WIDTH if k == "encode" else 12) ** -0.5, s) if "bias" not in k else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}
    model, m, v, step = AttentionModel(mean.astype(np.float32), scale, w), {k: 0 * x for k, x in w.items()}, {k: 0 * x for k, x in w.items()}, 0
    for epoch in range(epochs if len(labels) else 0):
        order = random.permutation(len(labels))
        for at in range(0, len(order), at_once):
            own = order[at : at + at_once]
            x, edge = bags.rows(own)
            x -= model.mean
            x *= scale
            of = np.repeat(np.arange(len(own)), np.diff(edge))
            h = np.tanh(x @ w["encode"] + w["encode_bias"])
            f = forward(w, h, edge)
            error = (f["score"] - labels[own]) / len(own)
            to_bag = (error[:, None] * w["score"])[of]
            pull = (to_bag * h).sum(1) * f["share"]
            to_raw = pull - f["share"] * np.add.reduceat(pull, edge[:-1])[of]
            to_product = to_raw[:, None] * w["attention"]
            to_content, to_gate = to_product * f["gate"] * (1 - f["content"] ** 2), to_product * f["content"] * f["gate"] * (1 - f["gate"])
            to_h = (to_bag * f["share"][:, None] + to_content @ w["content"].T + to_gate @ w["gate"].T) * (1 - h**2)
            slopes = {"encode": x.T @ to_h, "encode_bias": to_h.sum(0), "content": h.T @ to_content, "gate": h.T @ to_gate, "attention": (f["content"] * f["gate"]).T @ to_raw, "score": f["bag"].T @ error, "bias": error.sum()}
            step += 1
            for k, g in slopes.items():
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
                w[k] = (w[k] - rate * (m[k] / (1 - 0.9**step) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8) + decay * w[k] * ("bias" not in k))).astype(np.float32)
    return model


def train(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Learn from every passage of at most ``MOST_DOCUMENTS`` labelled documents outside the held-out fold."""
    known = materialize(sampled(docs, docs.select("doc_id").join(training_labels(labels, "quality"), "doc_id"), MOST_DOCUMENTS))

    def start():
        hasher, kinds = WordHasher(WHITE), byte_kinds()

        def each(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
            rows, cuts = describe_passages(hasher, kinds, texts)
            bags = [rows[a:b].reshape(-1) for a, b in zip(cuts[:-1], cuts[1:])]
            places = [np.flatnonzero(x) for x in bags]
            columns = [[p.astype(np.uint32).tobytes() for p in places], [x[p].astype(np.float16).tobytes() for x, p in zip(bags, places)]]
            return pa.RecordBatch.from_arrays([ids, *(pa.array(x, pa.binary()) for x in columns), pa.array(np.diff(cuts))], ["doc_id", "places", "values", "size"])

        return each

    found = map_texts(known, "places binary, values binary, size long", start).join(known.select("doc_id", "label"), "doc_id").orderBy("doc_id").toArrow()
    bags = Bags(found["places"].to_pylist(), found["values"].to_pylist(), found["size"].to_pylist())
    return fit(bags, found["label"].to_numpy().astype(np.float32))


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is likelier good) and ``n_passages`` of
    every whole text. Empty and NULL texts are scored as one passage without words."""

    def start():
        hasher, kinds = WordHasher(WHITE), byte_kinds()

        def each(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
            scores, sizes = [], []
            bounds = bytes_and_bounds(texts)[1]
            at = 0
            while at < len(texts):  # a few texts at a time, so that the rows of features stay small
                to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + PIECE_BYTES, "right")) - 1)
                rows, cuts = describe_passages(hasher, kinds, texts.slice(at, to - at))
                scores.append(model.score(rows, cuts))
                sizes.append(np.diff(cuts))
                at = to
            return pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate(scores).astype(float)), pa.array(np.concatenate(sizes).astype(np.int64))], ["doc_id", "score", "n_passages"])

        return each

    return map_texts(docs, "score double, n_passages long", start)


def quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict (from 0.3) of every document, learnt from its labels outside the held-out fold."""
    docs = documents(spark, folder)
    scores = score_quality(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "n_passages")

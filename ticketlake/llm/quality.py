"""Quality classifier: supervised subword embeddings.

Every word, every pair of neighbouring words and every run of three bytes of a
text is hashed to a learned vector; a document is the mean of its vectors, and a softmax layer turns the
mean into class probabilities. Vectors and layer are trained together by
stochastic gradient descent. Once trained, vector and layer collapse into one
logit per hashed feature, so that scoring is a table lookup and a mean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.texts import held_out, read_table, slices, text_function
from ticketlake.llm.training import labelled_sample
from ticketlake.llm.words import text_bytes, words

BUCKETS = 1 << 16  # for words and pairs, and as many again for byte runs
DIMENSIONS = 8
STEPS = 1000
BATCH = 32
LEARNING_RATE = 2.0
TEXTS_PER_CLASS = 2000
KEEP_FROM = 0.7


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words and byte runs of a batch: (word buckets, their offsets, run buckets, offsets).

    The words are followed by their pairs. A pair is hashed by the difference
    of its words' hashes, so a word that follows itself always gives the same
    feature, whichever word it is. The last two runs that start in a text would reach into the next one; they
    get bucket 0 of the runs, which is never trained.
    """
    found = words(column, lower=False)
    data, offsets = text_bytes(column)
    code = np.zeros(len(data), np.uint32)
    if len(data) > 2:
        wide = data.astype(np.uint32)
        code[:-2] = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
    runs = (code * np.uint32(0x9E3779B1)) >> np.uint32(16)
    runs = np.maximum(runs, np.uint32(1)) + np.uint32(BUCKETS)
    for back in (1, 2):
        cut = offsets[1:] - back
        runs[cut[cut >= offsets[:-1]]] = BUCKETS
    pairs = np.zeros(len(found.hash), np.uint64)
    pairs[:-1] = found.hash[1:] - found.hash[:-1]
    last = found.first[1:][np.diff(found.first) > 0] - 1
    pairs[last] = found.hash[last]  # the last word stands for itself again
    both = np.stack([found.hash, pairs], 1).ravel()
    return (both >> np.uint64(48)).astype(np.uint32), 2 * found.first, runs, offsets


@dataclass
class SubwordClassifier:
    """Logit of every hashed feature for the second class against the first."""

    logits: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of the second class for every text; a text without features gets that of the bias alone."""
        word, first, run, offsets = features(column)
        total = np.zeros(len(first) - 1)
        count = np.zeros(len(first) - 1)
        for bucket, at in ((word, first), (run, offsets)):
            sums = np.concatenate([[0.0], np.cumsum(self.logits[bucket], dtype=np.float64)])
            total += sums[at[1:]] - sums[at[:-1]]
            count += np.diff(at)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))


def train(texts: pa.Array, second: np.ndarray, seed: int = 7) -> SubwordClassifier:
    """Fit the vectors and the softmax layer; ``second`` marks the texts of the second class.

    With labels of one class only, or none, the score is the same for every
    text: the smoothed share of the second class.
    """
    second = np.asarray(second, bool)
    prior = float(np.log((second.sum() + 1) / ((~second).sum() + 1)))
    if not second.any() or second.all():
        return SubwordClassifier(np.zeros(2 * BUCKETS, np.float32), prior)
    index, weight, sizes = [], [], []
    for part in slices(texts):
        word, first, run, offsets = features(part)
        for i in range(len(first) - 1):
            both = np.concatenate([word[first[i] : first[i + 1]], run[offsets[i] : offsets[i + 1]]])
            ids, n = np.unique(both, return_counts=True)
            index.append(ids)
            weight.append((n / max(len(both), 1)).astype(np.float32))
            sizes.append(len(ids))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 1 / DIMENSIONS, (2 * BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, 2), np.float32)
    bias = np.array([0.0, prior], np.float32)
    target = np.stack([~second, second], 1).astype(np.float32)
    step = 0
    while step < STEPS:
        order = rng.permutation(len(second))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            ids = np.concatenate([index[r] for r in rows])
            share = np.concatenate([weight[r] for r in rows])[:, None]
            length = np.array([sizes[r] for r in rows])
            owner = np.repeat(np.arange(len(rows)), length)
            full = length > 0  # a text without features has the zero vector
            mean = np.zeros((len(rows), DIMENSIONS), np.float32)
            if full.any():
                mean[full] = np.add.reduceat(vectors[ids] * share, (np.cumsum(length) - length)[full])
            scores = mean @ layer + bias
            chance = np.exp(scores - scores.max(1, keepdims=True))
            error = chance / chance.sum(1, keepdims=True) - target[rows]
            rate = LEARNING_RATE * (1 - min(step / STEPS, 1))
            back = error @ layer.T
            layer -= rate * mean.T @ error / len(rows)
            bias -= 0.1 * rate * error.mean(0)
            np.add.at(vectors, ids, -rate * back[owner] * share)
            step += 1
    logits = vectors @ (layer[:, 1] - layer[:, 0])
    logits[BUCKETS] = 0
    return SubwordClassifier(logits.astype(np.float32), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = TEXTS_PER_CLASS) -> SubwordClassifier:
    """Fit on at most ``per_class`` labelled, not held-out texts of either quality."""
    sample = labelled_sample(docs, labels, "quality", per_class)
    return train(sample["text"], np.asarray(sample["label"].to_pylist()) == 1)


def score_quality(docs: DataFrame, model: SubwordClassifier, text: str = "text", score: str = "quality_score") -> DataFrame:
    """Add the probability that a text is good; null and empty texts get the model's prior.

    Every row is scored on its own text alone, so repeated rows score alike.
    An existing column named ``score`` is replaced; others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # half a megabyte

    def batch(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(column), pa.float64())

    return docs.withColumn(score, text_function(docs.sparkSession, batch, "double")(F.col(text).cast("string")))


def keep_good_documents(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents whose quality score reaches ``keep_from``, with their own columns only."""
    whole = docs.select(F.struct("*").alias("document"), "text")  # so that no column of docs can clash
    scored = score_quality(whole, fit_quality(docs, labels))
    return scored.filter(F.col("quality_score") >= keep_from).select("document.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels), score="score")
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"),
    )

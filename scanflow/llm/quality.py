"""Text quality by random-indexing word vectors and a small neural network.

Every word has a fixed sparse vector of a few +1 and -1 entries, drawn from its
hash. A word's context vector is the sum of its neighbours' sparse vectors over
the whole corpus, so words used alike get similar ones. A document is the mean of its
words' context vectors. A network with one hidden layer learns from labelled
documents, and a temperature fitted on others sets how sure it may be.

Words are hashed into a fixed number of rows, so the table of vectors that goes to every task has the
same size on any corpus. Punctuation marks count as words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanflow.llm.bloom import join_few
from scanflow.llm.words import PLAIN, STEPS, mix, slices, word_hashes

ROW_BITS, SIZE, ENTRIES = 15, 64, 4


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table row of each word and the number of words before each text (and all)."""
    words, offsets, _ = word_hashes(texts, PLAIN, marks_apart=True)
    return (words >> np.uint64(64 - ROW_BITS)).astype(np.int64), offsets


def _entries() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the sparse vectors' entries, by table row."""
    h = mix(np.arange(1 << ROW_BITS, dtype=np.uint64)[:, None] * STEPS[:ENTRIES] + STEPS[ENTRIES])
    return (h % np.uint64(SIZE)).astype(np.int64), np.where(h >> np.uint64(63), 1.0, -1.0)


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Context vectors of all words in ``docs``, scaled to length 1 and weighted down for common words."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, sign = _entries()
        sums, seen = np.zeros((1 << ROW_BITS) * SIZE), np.zeros(1 << ROW_BITS, dtype=np.int64)
        for batch in batches:
            for begin, length in slices(batch["text"]):
                word, offsets = _words(batch["text"].slice(begin, length))
                text = np.repeat(np.arange(length), np.diff(offsets))
                left, right = word[:-1][text[:-1] == text[1:]], word[1:][text[:-1] == text[1:]]
                for a, b in ((left, right), (right, left)):
                    for k in range(ENTRIES):
                        sums += np.bincount(a * SIZE + place[b, k], weights=sign[b, k], minlength=len(sums))
                seen += np.bincount(word, minlength=len(seen))
        some = np.flatnonzero(seen)
        for part in np.array_split(some, 8):
            rows = pa.FixedSizeListArray.from_arrays(pa.array(sums.reshape(-1, SIZE)[part].ravel().astype(np.float32)), SIZE).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(seen[part]), rows], names=["word", "seen", "vector"])

    parts = docs.select("text").mapInArrow(add, "word long, seen long, vector array<float>")
    total = parts.groupBy("word").agg(F.sum("seen").alias("seen"), F.array(*[F.sum(F.get("vector", F.lit(i))) for i in range(SIZE)]).alias("vector")).toPandas()
    out = np.zeros((1 << ROW_BITS, SIZE), dtype=np.float32)
    if len(total):
        vectors = np.stack(total["vector"].to_numpy())
        rarity = 1e-3 / (1e-3 + total["seen"].to_numpy() / total["seen"].sum())
        out[total["word"]] = vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None] * np.sqrt(rarity)[:, None]
    return out


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text and its length; zeros for a text without words."""
    out = np.zeros((len(texts), SIZE + 1), dtype=np.float32)
    for begin, length in slices(texts, 1_000_000):
        word, offsets = _words(texts.slice(begin, length))
        some = np.flatnonzero(np.diff(offsets))
        if len(some):
            out[begin + some, :SIZE] = np.add.reduceat(vectors[word], offsets[some]) / np.diff(offsets)[some, None]
    out[:, SIZE] = np.linalg.norm(out[:, :SIZE], axis=1)
    return out


class Network:
    """Two layers: ``hidden`` rectified units, then one logit, divided by a temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 64, epochs: int = 60, seed: int = 7):
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(x))
        held, used = order[:len(x) // 5], order[len(x) // 5:]
        self.center, self.spread = x[used].mean(axis=0), x[used].std(axis=0) + 1e-4
        self.temperature = 1.0
        self.weights = [rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(1)]
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        step = 0
        for _ in range(max(epochs, 3000 * 64 // max(1, len(used)) if len(used) < 3200 else 0)):
            for part in np.array_split(rng.permutation(used), max(1, len(used) // 64)):
                step += 1
                for w, g, m, v in zip(self.weights, self._gradients(x[part], y[part]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.002 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        if len(held):
            logits, truth = self.logits(x[held]), y[held]
            losses = {t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in np.geomspace(0.5, 10, 60)}
            self.temperature = float(min(losses, key=losses.get))

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        a, b, c, d = self.weights
        x = (x - self.center) / self.spread
        h = np.maximum(x @ a + b, 0)
        error = (1 / (1 + np.exp(-np.clip(h @ c + d, -30, 30))) - y) / len(y)
        back = np.outer(error, c) * (h > 0)
        return [x.T @ back + 1e-4 * a, back.sum(axis=0), h.T @ error + 1e-4 * c, error.sum(keepdims=True)]

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.maximum((x - self.center) / self.spread @ a + b, 0) @ c + d

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def score_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Add ``score``, the probability that a text is of good quality, to every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; others are left out). The network learns from at most
    ``max_labelled`` of them, the word vectors from all of ``docs``. Null and empty texts are scored
    as texts without words. Without any labels all scores are 0.5. A column named
    ``score`` is replaced.
    """
    labels = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    vectors = context_vectors(docs)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pooled(batch["text"], vectors).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(list(x), pa.list_(pa.float64())), batch["quality"]], names=["doc_id", "x", "quality"])

    rows: pd.DataFrame = (join_few(docs.select(F.col("doc_id").cast("long"), "text"), chosen, "doc_id").select("doc_id", "text", "quality")
                          .mapInArrow(pool, "doc_id long, x array<double>, quality double").toPandas().sort_values("doc_id"))
    network = Network(np.stack(rows["x"].to_numpy()), rows["quality"].to_numpy()) if len(rows) else None

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.probability(pooled(texts, vectors).astype(np.float64)) if network else np.full(len(texts), 0.5))

    return docs.withColumn("score", score(F.coalesce("text", F.lit(""))))

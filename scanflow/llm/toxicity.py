"""Toxicity scores from two Kneser-Ney language models.

One model learns from texts labelled toxic and one from ordinary ones. Their
expressions are runs of six bytes, so that a rare form of a toxic word still shares
most of its expressions with the common ones. Counts are discounted, and the mass set free goes
to all expressions by a distribution that both models share: in how many
documents of the whole corpus each one stands. What neither class has seen often
thus gets nearly the same probability from both.

A text's score is the difference of the two log-likelihoods for each byte.
Only expressions that are clearly likelier in toxic texts add to it, because
small differences in thousands of ordinary words tell language or topic, not tone.

Expressions are hashed into a fixed number of slots, so the model that goes to
every task has the same size on any corpus, while all texts are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanflow.llm.bloom import join_few
from scanflow.llm.words import LETTERS, give_back_memory, mix, slices, text_bytes

LENGTH = 6  # bytes in an expression
SLOT_BITS = 22
DISCOUNT = 0.75
MARGIN = 1.5  # log-likelihood ratio that an expression must exceed to count


def expressions(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slot and text of every run of ``LENGTH`` bytes, letters folded and other ASCII characters taken as one space."""
    data, offsets = text_bytes(texts)
    data = LETTERS[data]
    keep = data != 0
    keep[1:] |= keep[:-1].copy()
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))[keep]
    data = np.where(data == 0, 32, data)[keep].astype(np.uint64)
    n = max(0, len(data) - LENGTH + 1)
    two = data[:-1] << np.uint64(8) | data[1:]
    runs = two[:n] << np.uint64(32) | two[2:n + 2] << np.uint64(16) | two[4:n + 4]
    within = text[:n] == text[len(text) - n:]
    return (mix(runs[within]) >> np.uint64(64 - SLOT_BITS)).astype(np.int64), text[:n][within]


def _count(docs: DataFrame) -> DataFrame:
    """By slot: occurrences in texts of class 0 and 1 (``toxic``) and the number of texts. Each task adds up its own."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((3, 1 << SLOT_BITS), dtype=np.int32)
        for batch in batches:
            for begin, length in slices(batch["text"], 1_000_000):
                slot, text = expressions(batch["text"].slice(begin, length))
                label = batch["toxic"].slice(begin, length).fill_null(-1).to_numpy()
                for k in np.intersect1d(label, [0, 1]):
                    seen[k] += np.bincount(slot[label[text] == k], minlength=1 << SLOT_BITS).astype(np.int32)
                standing = np.sort(text.astype(np.int64) << SLOT_BITS | slot)
                standing = standing[np.append(True, standing[1:] != standing[:-1])[:len(standing)]] & ((1 << SLOT_BITS) - 1)
                seen[2] += np.bincount(standing, minlength=1 << SLOT_BITS).astype(np.int32)
        some = np.flatnonzero(seen.any(axis=0))
        for part in np.array_split(some, len(some) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *(pa.array(x[part].astype(np.int64)) for x in seen)],
                                             names=["slot", "ordinary", "toxic", "texts"])
        del seen
        give_back_memory()

    schema = "slot int, ordinary long, toxic long, texts long"
    return docs.mapInArrow(count, schema).groupBy("slot").agg(*[F.sum(c).alias(c) for c in ("ordinary", "toxic", "texts")])


def fit_leads(docs: DataFrame, labelled: DataFrame) -> np.ndarray:
    """By how much each slot's log-likelihood ratio, toxic to ordinary, exceeds ``MARGIN``; 0 where it doesn't.

    ``docs`` has all texts, ``labelled`` those with a class in ``toxic``.
    """
    classes = _count(labelled.select("text", F.col("toxic").cast("int"))).select("slot", "ordinary", "toxic", F.lit(0).cast("long").alias("texts"))
    corpus = _count(docs.select("text", F.lit(None).cast("int").alias("toxic")))
    names = ("ordinary", "toxic", "texts")
    counts = classes.union(corpus).groupBy("slot").agg(*[F.sum(c).alias(c) for c in names]).checkpoint()
    total = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names],
                       *[F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"free_{c}") for c in names[:2]]).first()
    if not total["ordinary"] or not total["toxic"]:
        return np.zeros(1 << SLOT_BITS, dtype=np.float32)

    def likelihood(name: str) -> Column:
        shared = (F.col("texts") + 1) / (total["texts"] + (1 << SLOT_BITS))
        return (F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) + total[f"free_{name}"] * shared) / total[name]

    # What neither class has seen gets this ratio, the higher the smaller the toxic sample. It tells nothing.
    unseen = np.log(total["free_toxic"] / total["toxic"] / (total["free_ordinary"] / total["ordinary"]))
    lead = F.log(likelihood("toxic") / likelihood("ordinary")) - float(max(unseen + 0.25, MARGIN))
    telling = counts.select("slot", lead.cast("float").alias("lead")).where("lead > 0").toPandas()
    out = np.zeros(1 << SLOT_BITS, dtype=np.float32)
    out[telling["slot"]] = telling["lead"]
    return out


def _evidence(texts: pa.Array, leads: np.ndarray) -> np.ndarray:
    """How far the toxic model is ahead of the ordinary one for each expression of a text, as a logarithm."""
    out = np.zeros(len(texts))
    for begin, length in slices(texts, 1_000_000):
        slot, text = expressions(texts.slice(begin, length))
        ahead = np.bincount(text, weights=leads[slot], minlength=length)
        out[begin:begin + length] = ahead / np.maximum(np.bincount(text, minlength=length), 1)
    return np.log(out + 1e-3)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Slope (0 or more) and intercept that turn ``x`` into the probability of ``y``."""
    design, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (y - p) - ridge * beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    if beta[0] > 0:
        return float(beta[0]), float(beta[1])
    share = (y.sum() + 0.5) / (len(y) + 1)  # nothing to go by but how common the class is
    return 0.0, float(np.log(share / (1 - share)))


def score_toxicity(docs: DataFrame, labels: DataFrame, max_calibration: int = 20_000) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are left out) and may name some
    of the documents. Three quarters of them feed the class models; the rest, at
    most ``max_calibration`` rows, turns differences into probabilities. Null and empty texts are
    scored like texts without any toxic expression. Without labels of both
    classes all rows get the same score. A column named ``score`` is replaced.
    """
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    labelled = join_few(lowered, labels, "doc_id")
    held_back = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    leads = fit_leads(lowered, labelled.where(~held_back))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_evidence(batch["text"], leads)), batch["toxic"]], names=["x", "toxic"])

    sample = labelled.where(held_back).select("text", "toxic").mapInArrow(measure, "x double, toxic int").limit(max_calibration).toPandas()
    slope, intercept = fit_logistic(sample["x"].to_numpy(dtype=float), sample["toxic"].to_numpy(dtype=float))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(slope * _evidence(texts, leads) + intercept, -30, 30))))

    return docs.withColumn("score", score(F.lower(F.coalesce("text", F.lit("")))))

"""Finding benchmark items in training documents, edited copies included.

Word n-grams of the benchmark are looked up in all documents. One that few documents
hold is a seed: it pairs a document with the item. One that many hold, like "one of the",
says little, so it only counts together with another one nearby. Where the words around
a seed include enough of the item's, they are aligned with the item (Smith-Waterman): a
paraphrased or edited copy still scores high, a shared phrase does not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanflow.llm import bloom
from scanflow.llm.words import LETTERS, give_back_memory, ngrams, slices, word_hashes

PLACE = 32  # seeds whose alignments begin within so many words are looked at together
REACH = 12  # a common n-gram needs another one within so many words


def local_alignment(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of two word sequences and the number of ``words`` up to its end.

    An equal word counts 1; another word, or one too many on either side, -1.
    """
    step = np.arange(len(words))
    row, best, end = np.zeros(len(words) + 1, dtype=np.int64), 0, 0
    for word in item:
        now = np.maximum(row[:-1] + np.where(words == word, 1, -1), row[1:] - 1)
        now = np.maximum.accumulate(np.maximum(now, 0) + step) - step  # a gap may follow any cell of the row
        row[1:] = now
        if len(now) and now.max() > best:
            best, end = int(now.max()), int(now.argmax()) + 1
    return best, end


def _grams(rows: DataFrame, key: str, n: int, known: np.ndarray | None = None) -> DataFrame:
    """``key``, ``gram`` and ``at`` (its first word) for all n-grams, or those that a Bloom filter lets pass."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, length in slices(batch["text"]):
                words, offsets, _ = word_hashes(batch["text"].slice(begin, length), LETTERS)
                gram, text, at = ngrams(words, offsets, n)
                if known is not None:
                    on = bloom.may_hold(known, gram.view(np.int64))
                    gram, text, at = gram[on], text[on], at[on]
                yield pa.RecordBatch.from_arrays(
                    [batch[key].slice(begin, length).take(pa.array(text)), pa.array(gram.view(np.int64)), pa.array(at - offsets[text])],
                    names=[key, "gram", "at"])
        give_back_memory()

    return rows.select(F.col(key).cast("long"), "text").mapInArrow(find, f"{key} long, gram long, at long")


def candidate_places(hits: DataFrame, places: DataFrame, common_from: float, n: int, threshold: float) -> DataFrame:
    """``doc_id``, ``item_id`` and ``place``: where in a document an item may begin, in steps of ``PLACE`` words.

    ``hits`` has the n-grams (``doc_id``, ``gram``, ``at``) that documents share with items, ``places`` those of
    the items (``item_id``, ``gram``, ``at``). N-grams with more than ``common_from`` hits are common.
    They count in items so short that one n-gram makes a copy. In longer ones the document's next
    common n-gram must be the item's too, within ``REACH`` words; in items long enough to hold both apart, they don't overlap.
    """
    common = hits.groupBy("gram").count().where(F.col("count") > common_from).select("gram", F.lit(True).alias("common"))
    hits = hits.join(common, "gram", "left").select("doc_id", "gram", "at", F.coalesce("common", F.lit(False)).alias("common"))
    sizes = places.groupBy("item_id").agg((F.max("at") + n).alias("n_words"))
    seeds = places.select("item_id", "gram", F.col("at").alias("item_at")).join(sizes, "item_id")
    single = hits.join(seeds, "gram").where(~F.col("common") | (F.col("n_words") * threshold <= n))

    order = Window.partitionBy("doc_id").orderBy("at")
    following = [F.first("gram").over(order.rangeBetween(begin, REACH)) for begin in (1, n)]
    both = (hits.where("common").select("doc_id", "at", "gram", F.array_distinct(F.array_compact(F.array(*following))).alias("following"))
            .select("doc_id", "at", "gram", F.explode("following").alias("next_gram")))
    second = places.select("item_id", F.col("gram").alias("next_gram"), F.col("at").alias("next_at"))
    apart = F.when(F.col("n_words") * threshold <= 2 * n, 1).otherwise(n)
    pairs = (seeds.join(common, "gram", "left_semi").join(second.join(common.withColumnRenamed("gram", "next_gram"), "next_gram", "left_semi"), "item_id")
             .where((F.col("next_at") - F.col("item_at")).between(apart, REACH))
             .select("item_id", "item_at", "gram", "next_gram").distinct())
    place = F.floor((F.col("at") - F.col("item_at")) / PLACE).cast("long").alias("place")
    return single.select("doc_id", "item_id", place).union(both.join(pairs, ["gram", "next_gram"]).select("doc_id", "item_id", place)).distinct()


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, n: int = 3, threshold: float = 0.4, common_share: float = 1e-4
) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity`` and ``end_word`` for every document that holds a benchmark item.

    ``similarity`` is the best alignment's score divided by the item's words, 1 for a
    copy; from ``threshold`` on it counts. Unrelated texts rarely reach 0.25, copies with every
    fourth word changed stay above 0.4. Case and ASCII punctuation don't matter. A copy
    is only found if ``n`` words of the item still follow each other in it, and an item of fewer
    words only in a text that has just its words. If more than one document and a share of ``common_share``
    hold these ``n`` words, two such runs must be left near each other. Null and empty texts, null ids and
    items without words match nothing. Repeated rows give one result.
    """
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), F.lower("text").alias("text"))
    places = _grams(items, "item_id", n).distinct().checkpoint()
    known = bloom.build(places.select("gram").distinct())
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    hits = _grams(docs, "doc_id", n, known).join(places.select("gram").distinct(), "gram", "left_semi").distinct().checkpoint()
    candidates = (candidate_places(hits, places, 1 + common_share * docs.count(), n, threshold)
                  .groupBy("doc_id", "item_id").agg(F.collect_list("place").alias("places"))
                  .join(items.dropDuplicates(["item_id"]).withColumnRenamed("text", "item"), "item_id")
                  .groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "item", "places")).alias("items")).checkpoint())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(len(batch)):
                words = word_hashes(batch["text"].slice(i, 1), LETTERS)[0]
                held = batch["items"][i].values
                item_words, offsets, _ = word_hashes(held.field("item"), LETTERS)
                for j, (item_id, places) in enumerate(zip(held.field("item_id").to_pylist(), held.field("places").to_pylist())):
                    item, best = item_words[offsets[j]:offsets[j + 1]], (0, 0)
                    for place in places:
                        begin = max(0, place * PLACE - len(item) // 2)
                        near = words[begin:(place + 1) * PLACE + len(item) + len(item) // 2]
                        if np.isin(item, near).sum() / len(item) < threshold:
                            continue  # the score can't exceed the number of the item's words that are there
                        score, end = local_alignment(item, near)
                        best = max(best, (score, begin + end))
                    found.append((batch["doc_id"][i].as_py(), item_id, best[0] / max(1, len(item)), best[1]))
            columns = list(zip(*found)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                names=["doc_id", "item_id", "similarity", "end_word"])
        give_back_memory()

    wanted = candidates.select("doc_id")
    return (bloom.join_few(docs, wanted, "doc_id").join(candidates, "doc_id")
            .mapInArrow(align, "doc_id long, item_id long, similarity double, end_word long")
            .where(F.col("similarity") >= threshold)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", "end_word")).alias("best"))
            .select("doc_id", "item_id", "best.*"))

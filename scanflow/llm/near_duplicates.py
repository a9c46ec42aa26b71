"""Near-duplicate documents by weighted MinHash of their word 5-grams.

Signatures are made by throwing darts. Every element owns a region as wide as its
weight, and hashed darts land in it one after the other at growing ranks, the
same darts in every document that has the element. Each dart belongs to one of
the signature's coordinates, which keeps the earliest. Long documents need few
darts for each element and short ones many, so a signature costs about the same
for both, and two signatures agree in as many coordinates as the documents'
weighted Jaccard similarity says.

Documents whose signatures agree in a whole band meet in a group. Comparing every two of
them would take the square of its size, so each group is compared with its centres: the
members whose other bands are shared by most documents. Among edited copies of
one text that is the text itself, since copies are more like it than like each
other. Members without a link to a centre are compared with new centres, a fixed number of
rounds. Similarities are exact, and connected components join what belongs together.

Groups that are still in several components may hide links between them. Their documents' n-grams
are put in order, rare ones first. Two documents can only be similar if their first
common n-gram stands early enough in both to leave room for all that they must share, so only
such pairs are compared. This loses no link, and edited copies that are too far from each other never meet.

Without ``exhaustive`` the search ends after the rounds with centres, which is cheaper in large
groups but may miss links there. Equal texts are one document throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanflow.llm import bloom
from scanflow.llm.components import connected_components
from scanflow.llm.words import PLAIN, STEPS, give_back_memory, mix, ngrams, slices, word_hashes

BANDS, ROWS = 25, 5  # finds a pair of similarity 0.8 in all but 1 of 20,000 cases
ROUNDS = 3  # in which groups are compared with centres
CENTRES = 2  # of a group in each round
STEP = 1 / 32  # between the logarithms of sizes that are looked up together


def dart_signatures(elements: np.ndarray, owner: np.ndarray, n_sets: int, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Signatures (sets, size) of weighted sets given as hashed ``elements`` with the set that owns each.

    An element stands once in a set. Weights default to 1. The value of a
    coordinate is the rank of its earliest dart, infinite where none fell.
    """
    weights = np.ones(len(elements)) if weights is None else weights
    # Regions are made of cells of width 1; the last one may be covered in part.
    cells = np.ceil(weights).astype(np.int64)
    cell = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
    covered = np.minimum(np.repeat(weights, cells) - cell, 1.0)
    owner = np.repeat(owner, cells)
    state = mix(np.repeat(elements, cells) + cell.astype(np.uint64) * STEPS[0])
    total = np.bincount(owner, weights=covered, minlength=n_sets)
    last = size * (np.log(size) + 2) / np.maximum(total, 1e-9)  # enough darts to reach every coordinate
    out = np.full(n_sets * size, np.inf)
    rank = np.zeros(len(state))
    while len(state):
        state = mix(state + STEPS[1])
        rank = rank - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53))
        on = rank < last[owner]
        state, rank, owner, covered = state[on], rank[on], owner[on], covered[on]
        aim = mix(state ^ STEPS[2])
        hit = (aim >> np.uint64(32)).astype(np.float64) / (1 << 32) < covered
        np.minimum.at(out, owner[hit] * size + (aim[hit] & np.uint64(0xFFFFFFFF)).astype(np.int64) % size, rank[hit])
    return out.reshape(n_sets, size)


def _shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text as 40-bit numbers, sorted, and the text of each."""
    words, offsets, _ = word_hashes(texts, PLAIN)
    grams, text, _ = ngrams(words, offsets, n)
    keys = np.unique(text.astype(np.uint64) << np.uint64(40) | grams >> np.uint64(24))
    return keys & np.uint64((1 << 40) - 1), (keys >> np.uint64(40)).astype(np.int64)


def _signed(docs: DataFrame, n: int) -> DataFrame:
    """``id``, ``text_key`` (a digest of the text) and ``bands`` (hashes, none for a text without words)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, length in slices(batch["text"], 1_000_000):
                part = batch.slice(begin, length)
                grams, text = _shingles(part["text"], n)
                ranks = dart_signatures(grams, text, length, BANDS * ROWS).view(np.uint64).reshape(length, BANDS, ROWS)
                bands = mix((ranks * STEPS[:ROWS]).sum(axis=2, dtype=np.uint64) + STEPS[ROWS:ROWS + BANDS]).view(np.int64)
                filled = np.bincount(text, minlength=length) > 0
                offsets = np.concatenate([[0], np.cumsum(filled * BANDS)])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(bands[filled].ravel()))
                yield pa.RecordBatch.from_arrays([part["id"], part["text_key"], lists], names=["id", "text_key", "bands"])
        give_back_memory()

    return (docs.select("id", F.md5(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
            .mapInArrow(sign, "id long, text_key string, bands array<long>"))


def _ranked(texts: DataFrame) -> DataFrame:
    """``id``, ``band``, ``hash`` and ``rank`` of all members of groups. ``rank`` counts the documents in all groups of a member."""
    members = texts.select("id", F.posexplode("bands").alias("band", "hash"))
    groups = members.groupBy("band", "hash").agg(F.count("*").alias("n")).where("n > 1")
    grouped = members.join(groups, ["band", "hash"])
    return grouped.join(grouped.groupBy("id").agg(F.sum("n").alias("rank")), "id").select("id", "band", "hash", "rank")


def _centres(members: DataFrame) -> DataFrame:
    """``band``, ``hash`` and ``centre``: the members of the highest ranks, one for each share of a group."""
    share = F.pmod(F.xxhash64("id"), F.lit(CENTRES))
    best = F.max(F.struct("rank", F.col("id").alias("centre"))).alias("best")
    return members.groupBy("band", "hash", share.alias("share")).agg(best).select("band", "hash", "best.centre")


def _unsettled(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``id`` and ``component`` of the members of groups in several components."""
    placed = (members.join(classes.withColumnRenamed("node", "id"), "id", "left")
              .select("id", "band", "hash", F.coalesce("component", "id").alias("component")))
    parted = placed.groupBy("band", "hash").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(parted, ["band", "hash"], "left_semi").select("id", "component").distinct()


def _first_grams(sets: DataFrame, threshold: float) -> DataFrame:
    """The n-grams of each set (``id``, ``component``, ``grams``) of which a similar set must have one, with their ``position``, rare ones first."""
    def flat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, length in slices(batch["grams"]):
                part = batch.slice(begin, length)
                grams = [np.frombuffer(g.as_buffer(), np.int32) for g in part["grams"]]
                sizes = np.array([len(g) for g in grams])
                row = np.repeat(np.arange(length), sizes)
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(row)), part["component"].take(pa.array(row)), pa.array(sizes[row], pa.int32()), pa.array(np.concatenate(grams))],
                    names=["id", "component", "size", "gram"])

    grams = sets.mapInArrow(flat, "id long, component long, size int, gram int")
    counted = grams.join(grams.groupBy("gram").agg(F.count("*").alias("n")), "gram")
    position = F.row_number().over(Window.partitionBy("id").orderBy("n", "gram")) - 1
    return counted.withColumn("position", position).where((F.col("position") <= (1 - threshold) * F.col("size") + 1e-6) & (F.col("n") > 1))


def _more_candidates(docs: DataFrame, members: DataFrame, n: int, threshold: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of ``members`` (``id``, ``component``) in different components, with all that reach ``threshold``."""
    sets = members.join(_gram_sets(docs, members, n), "id").dropDuplicates(["id"]).checkpoint()
    # The largest size of a set that can be similar if this is the first common n-gram.
    largest = (F.col("size") - F.col("position")) * (1 + 1 / threshold) - F.col("size") + 1e-6
    firsts = _first_grams(sets, threshold).select("id", "component", "size", "gram", largest.alias("largest")).checkpoint()
    # Members of a gram's main component needn't be compared with each other.
    main = (firsts.groupBy("gram", "component").count()
            .groupBy("gram").agg(F.max(F.struct("count", "component"))["component"].alias("main"), F.count("*").alias("parts")).where("parts > 1"))

    def step(size: Column) -> Column:
        return F.floor(F.log(size) / STEP)

    outside = (firsts.join(main, "gram").where("component <> main")
               .select("gram", F.col("id").alias("other"), F.col("component").alias("apart"), F.col("size").alias("other_size"), F.col("largest").alias("other_largest"),
                       F.explode(F.sequence(step(F.least(F.col("size") * threshold, "largest")), step(F.col("largest")))).alias("step")))
    return (firsts.withColumn("step", step(F.col("size"))).join(outside, ["gram", "step"])
            .where("component <> apart AND size <= other_largest AND other_size <= largest")
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())


def _gram_sets(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """``id`` and ``grams``, the hashed n-grams as packed 32-bit numbers, of the ``wanted`` (``id``) documents and perhaps a few others."""
    known = bloom.build(wanted.select(F.xxhash64("id")))

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(bloom.may_hold(known, batch["h"].to_numpy())))
            for begin, length in slices(batch["text"]):
                part = batch.slice(begin, length)
                grams, text = _shingles(part["text"], n)
                grams = (grams & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                sets = [np.unique(g).tobytes() for g in np.split(grams, np.searchsorted(text, np.arange(1, length)))]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(sets, pa.binary())], names=["id", "grams"])
        give_back_memory()

    return docs.select("id", F.xxhash64("id").alias("h"), "text").mapInArrow(shingled, "id long, grams binary")


def _similar(docs: DataFrame, pairs: DataFrame, n: int, threshold: float) -> DataFrame:
    """The pairs whose exact Jaccard similarity reaches ``threshold``."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
                both = len(x) + len(y) - len(np.union1d(x, y))
                same.append(both >= threshold * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    sets = _gram_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), n)
    return (pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
            .mapInArrow(compared, "a long, b long"))


def _components(classes: DataFrame | None, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` after adding ``links`` to those that there are."""
    if classes is None:
        return connected_components(links)
    return classes if links.isEmpty() else connected_components(classes.toDF("a", "b").union(links))


def _classes(docs: DataFrame, texts: DataFrame, n: int, threshold: float, exhaustive: bool) -> DataFrame:
    """``node`` and ``component`` of all ``texts`` (``id``, ``bands``) that have a near duplicate."""
    everyone = members = _ranked(texts).checkpoint()
    compared = classes = None
    for _ in range(ROUNDS):
        centres = _centres(members).checkpoint()
        pairs = (members.join(centres, ["band", "hash"]).where("id <> centre")
                 .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct())
        pairs = (pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti")).checkpoint()
        compared = pairs if compared is None else compared.union(pairs)
        classes = _components(classes, _similar(docs, pairs, n, threshold).checkpoint())
        # Whoever is in one component with a centre of the group is done there.
        placed = members.join(classes.toDF("id", "component"), "id", "left").withColumn("component", F.coalesce("component", "id"))
        reached = (centres.join(classes.toDF("centre", "component"), "centre", "left")
                   .select("band", "hash", F.coalesce("component", "centre").alias("component")).distinct())
        members = placed.join(reached, ["band", "hash", "component"], "left_anti").select("id", "band", "hash", "rank").checkpoint()
        if members.isEmpty():
            break
    rest = _unsettled(everyone, classes).checkpoint() if exhaustive else None
    if rest is None or rest.isEmpty():
        return classes
    pairs = _more_candidates(docs, rest, n, threshold).join(compared, ["a", "b"], "left_anti").checkpoint()
    return _components(classes, _similar(docs, pairs, n, threshold).checkpoint())


def near_duplicate_classes(docs: DataFrame, n: int = 5, threshold: float = 0.8, exhaustive: bool = True) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row: the smallest ``doc_id`` among its near duplicates.

    Documents are linked when their sets of word n-grams have a Jaccard similarity
    of ``threshold`` or more. A text of fewer than ``n`` words counts as one n-gram. Null
    and empty texts are equal texts. Rows that share a ``doc_id`` should share their
    text; a null ``doc_id`` gets a null class and takes no part. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    known = rows.where("id IS NOT NULL")
    signed = _signed(known, n).checkpoint()
    firsts = signed.groupBy("text_key").agg(F.min("id").alias("id"))
    texts = signed.join(firsts, ["text_key", "id"], "left_semi").dropDuplicates(["id"]).select("id", "bands")
    classes = _classes(known, texts, n, threshold, exhaustive)
    named = (firsts.join(classes, firsts["id"] == classes["node"], "left")
             .select("text_key", F.coalesce("component", "id").alias("class_id")))
    joined = signed.select("id", "text_key").join(named, "text_key").select(F.col("id").alias("doc_id"), "class_id")
    return joined.union(rows.where("id IS NULL").select("id", F.lit(None).cast("long")))

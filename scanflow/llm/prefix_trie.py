"""The trie of conversation beginnings: what many conversations share, and what storing it once would save.

A node stands for a sequence of first turns that at least one conversation begins
with; the root for no turn at all. Conversations are cut into numbered turns, and
a running XOR of hashed turns names each beginning, so equal ones meet by
grouping and no conversation is ever gathered in one place.

Totals over subtrees climb in bands of fixed height. Every node adds its own value
to its ancestors within its band only. The band roots then hold what lies in their
bands, and form a trie of their own with a fraction of the height, which is
summed the same way. Their finished totals climb through the band above. Rows
therefore multiply by the height of a band at most, and the number of rounds
grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanflow.operators.batching import ordered_positions

BAND = 8  # height of a band
RUN = 1024  # turns of one conversation that are hashed in one place
MANY = 1000  # a parent of more than one in so many nodes is sent to all tasks; there can be no more of these
KEY = ["a", "b"]  # the name of a node: 128 bits


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (from 1), ``role`` and ``text`` of every row, in order of ``turn`` within its conversation.

    A null turn comes first, and equal ones are in order of role and text. Null
    roles and texts become empty. Rows without a ``conv_id`` are left out.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").isNotNull().alias("named"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    numbered = ordered_positions(rows, ["named", "turn", "role", "text"], ["conv_id"])
    return numbered.select("conv_id", (F.col("position") + 1).alias("depth"), "role", "text")


def _beginnings(numbered: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every conversation and depth from 0: the node there, its parent and the length of its last text."""
    turns = numbered.select(
        "conv_id", "depth", F.floor((F.col("depth") - 1) / RUN).alias("run"), F.length("text").cast("long").alias("size"),
        F.xxhash64("depth", "role", "text").alias("x"), F.xxhash64(F.lit(1), "depth", "text", "role").alias("y"))
    runs = turns.groupBy("conv_id", "run").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    before = runs.select("conv_id", "run", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}0") for c in "xy"])
    upto = Window.partitionBy("conv_id", "run").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    named = turns.join(before, ["conv_id", "run"]).select(
        "conv_id", "depth", "size", "x", "y",
        F.bit_xor("x").over(upto).bitwiseXOR(F.col("x0")).alias("a"), F.bit_xor("y").over(upto).bitwiseXOR(F.col("y0")).alias("b"))
    zero = F.lit(0).cast("long")
    roots = conversations.select(F.col("conv_id").cast("long")).distinct().select("conv_id", zero, zero, zero, zero, zero, zero)
    return (named.select("conv_id", "depth", "size", "a", "b", F.col("a").bitwiseXOR(F.col("x")), F.col("b").bitwiseXOR(F.col("y")))
            .union(roots).toDF("conv_id", "depth", "size", "a", "b", "up_a", "up_b"))


def _climb(values: DataFrame, places: DataFrame, first: str, last: str, step: int) -> DataFrame:
    """Add ``n_leaves`` and ``saved`` of nodes to their ancestors at depths from ``first`` to ``last``: one row per ancestor."""
    rows = values.select("conv_id", F.explode(F.expr(f"sequence({first}, {last}, {step}L)")).alias("depth"), "n_leaves", "saved")
    sums = [F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")]
    along = rows.groupBy("conv_id", "depth").agg(*sums)  # first along each conversation, then over all that share the ancestor
    return (along.join(places, ["conv_id", "depth"]).groupBy(*KEY)
            .agg(F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums))


def _subtree_totals(nodes: DataFrame, places: DataFrame, deepest: int, band: int, step: int = 1) -> DataFrame:
    """Totals over the subtree of every node, where all depths are multiples of ``step``."""
    height = band * step
    inside = _climb(nodes, places, f"depth - depth % {height}", "depth", step).checkpoint()
    if deepest < height:
        return inside
    roots = _subtree_totals(inside.where(f"depth % {height} = 0"), places, deepest, band, height)
    # Roots have their totals; the other nodes of a band lack what hangs below it.
    below = _climb(roots.where("depth > 0"), places, f"depth - {height - step}", f"depth - {step}", step)
    others = inside.where(f"depth % {height} > 0").unionByName(below)
    rest = others.groupBy(*KEY).agg(F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                    F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    return roots.unionByName(rest).checkpoint()


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ``conv_id`` of every node's conversations, comma-joined.

    Ids are first joined in many places, however many a node has, then the pieces pass through the hash in turn.
    """
    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 10_000):
                rows = pa.Table.from_batches([batch.slice(begin, 10_000)])
                rows = rows.append_column("id", pc.cast(rows["conv_id"], pa.string()))
                lists = rows.group_by(KEY, use_threads=False).aggregate([("conv_id", "min"), ("id", "list")])
                ids = pc.binary_join(lists["id_list"].combine_chunks(), ",")
                yield from pa.table({"a": lists["a"], "b": lists["b"], "first": lists["conv_id_min"], "ids": ids}).to_batches()

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, digest = None, None
        for frame in frames:
            done = []
            for a, b, ids in zip(frame["a"], frame["b"], frame["ids"]):
                if key == (a, b):
                    digest.update(b"," + ids.encode())
                    continue
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if key:
            yield pd.DataFrame([(*key, digest.hexdigest())], columns=["a", "b", "ends_sha256"])

    pieces = (ends.select(*KEY, "conv_id").repartitionByRange(parts, *KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id")
              .mapInArrow(joined, "a long, b long, first long, ids string"))
    return (pieces.repartition(parts, *KEY).sortWithinPartitions(*KEY, "first")
            .mapInPandas(hashed, "a long, b long, ends_sha256 string"))


def _with_parents(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``. A few parents can have very many children, so these parents go to the children."""
    parents = nodes.join(children, KEY).select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    limit = nodes.count() // MANY
    crowded = F.broadcast(parents.where(F.col("n_children") > limit).select("up_a", "up_b", F.col("parent_conv_id").alias("known")))
    marked = nodes.join(crowded, ["up_a", "up_b"], "left")
    rest = marked.where("known IS NULL").join(parents.where(F.col("n_children") <= limit).drop("n_children"), ["up_a", "up_b"], "left")
    found = marked.where("known IS NOT NULL").withColumn("parent_conv_id", F.col("known")).unionByName(rest)
    return found.withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id"))).drop("known")


def prefix_trie(numbered: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row for every node of the trie of ``numbered`` turns (as ``number_turns`` gives them).

    A node is named by ``conv_id``, the smallest conversation that begins with it, and ``depth``, so its last turn
    is the row with these two in ``numbered``. ``parent_conv_id`` names its parent, null for the root. ``n_convs``
    counts the conversations that begin with it, ``n_children`` its children and
    ``n_leaves`` the childless nodes of its subtree, itself included. ``saved_tokens`` is the
    length of all texts in the subtree that storing every node once would save.
    ``ends_sha256`` is the SHA-256 of the ids, ascending and comma-joined, of the conversations that end there.

    ``conversations`` (``conv_id``) may name ones without turns too; they count for the root. Equal conversations share all nodes.
    Without any conversation there is no node.
    """
    conversations = numbered if conversations is None else conversations.where("conv_id IS NOT NULL").select("conv_id").union(numbered.select("conv_id"))
    places = _beginnings(numbered, conversations).checkpoint()
    nodes = places.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.first(c).alias(c) for c in ("depth", "size", "up_a", "up_b")]).checkpoint()
    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children")).checkpoint()
    own = nodes.join(children, KEY, "left").select(
        "conv_id", "depth", F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _subtree_totals(own, places.select("conv_id", "depth", *KEY), deepest, band)
    last = places.groupBy("conv_id").agg(F.max(F.struct("depth", *KEY)).alias("last")).select("conv_id", "last.a", "last.b")
    nothing = hashlib.sha256(b"").hexdigest()
    return (_with_parents(nodes, children).join(children, KEY, "left").join(totals.select(*KEY, "n_leaves", "saved"), KEY).join(_digests(last), KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                    "n_leaves", F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))

"""Removing long strings that a corpus holds more than once.

A byte goes if it lies in any string of ``length`` bytes that also starts somewhere
else. Such strings are found exactly, without comparing all texts with all:

1. Every string of ``length`` bytes has an anchor: the 32 bytes in it with the
   smallest hash. Neighbouring strings mostly share theirs, so a text falls into
   pieces, one for each anchor, and equal strings lie in pieces of equal anchors.
2. Pieces that stand in the corpus more than once as a whole are repeated as a whole.
3. Different pieces with the same anchor are compared by sorting: the strings of
   ``length`` bytes that begin in them are sorted, and those equal to a neighbour are
   repeated. Longer repeats are not put together; their strings overlap, so the spans
   to cut do as well.
4. The pieces at the edge of a very common passage are all different and may be
   any number. Their strings are not sorted in one place but counted by hashes, in
   blocks that are cut smaller only where a passage begins or ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanflow.llm import bloom
from scanflow.llm.words import STEPS, mix, slices, text_bytes
from scanflow.sources.store import new_run_dir

ANCHOR = 32
CROWDED = 150  # pieces of one anchor that are sorted together at most
TOGETHER = 400  # pieces in one suffix array, on average
POSITION = np.uint64((1 << 24) - 1)
_BASE = STEPS[40]
_BYTES = mix(np.arange(256, dtype=np.uint64) + STEPS[41])


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and factors from which ``(sums[b] - sums[a]) * factors[a]`` hashes the bytes from a to b, wherever they stand."""
    powers = np.cumprod(np.full(len(data), _BASE, dtype=np.uint64))
    factors = np.cumprod(np.full(len(data), pow(int(_BASE), -1, 1 << 64), dtype=np.uint64))
    return np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTES[data] * powers, dtype=np.uint64)]), factors


def rolling(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` bytes."""
    if len(data) < length:
        return np.zeros(0, dtype=np.uint64)
    sums, factors = _sums(data)
    return mix((sums[length:] - sums[:-length]) * factors[:len(data) - length + 1])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values, from the minima of blocks up to and from each place."""
    n = len(values) - width + 1
    blocks = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, dtype=np.uint64)).reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(since[:n], upto[width - 1:width - 1 + n])


def pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Of each piece: its anchor, a hash of its text, its text's number and where in it the piece begins, and how many strings begin in it."""
    if len(data) < length:
        return dict.fromkeys(("anchor", "key", "text", "at", "n"), np.zeros(0, dtype=np.int64))
    sums, factors = _sums(data)
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * factors[:len(data) - ANCHOR + 1])
    place = np.arange(len(hashes), dtype=np.uint64) & POSITION
    anchor = _smallest((hashes & ~POSITION) | place, length - ANCHOR + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    inside = np.arange(len(anchor)) + length <= offsets[1:][text]
    change = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1]))
    at = np.flatnonzero(change)
    n = np.diff(np.append(at, len(anchor)))
    at, n = at[inside[at]], n[inside[at]]
    key = mix((sums[at + n + length - 1] - sums[at]) * factors[at] + n.astype(np.uint64))
    return {"anchor": (anchor[at] >> np.uint64(24)).astype(np.int64), "key": key.view(np.int64), "text": text[at], "at": at - offsets[text[at]], "n": n}


def repeated_suffixes(strings: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each string, which of its suffixes of ``length`` bytes or more start with bytes that stand elsewhere too.

    ``copies`` says how often each string occurs.
    """
    data = np.frombuffer(b"".join(strings), dtype=np.uint8)
    sizes = np.fromiter(map(len, strings), dtype=np.int64, count=len(strings))
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(strings)), counts)
    begins = np.arange(len(owner)) + np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts), counts)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[begins]
    order = np.argsort(suffixes.view(f"S{length}").ravel(), kind="stable")
    ranked = suffixes[order]
    shared = np.append(False, (ranked[1:] == ranked[:-1]).all(axis=1))  # whether the common prefix spans ``length``
    interval = np.cumsum(~shared) - 1
    occurrences = np.bincount(interval, weights=copies[owner[order]])
    repeated = np.empty(len(owner), dtype=bool)
    repeated[order] = occurrences[interval] > 1
    return np.split(repeated, np.cumsum(counts)[:-1])


def _runs(marked: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    return [{"begin": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]


RUNS = "array<struct<begin:int,end:int>>"


def _count_blocks(crowd: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``key`` and ``runs`` of repeated strings in pieces of which many share an anchor.

    Strings that begin side by side are counted in blocks, laid out from the anchor
    so that equal strings lie in equal places. A block whose whole text stands elsewhere is
    repeated; one in which even the bytes that all its strings share stand nowhere else is not.
    Only the others are cut into smaller blocks, which leaves a few at the edges of passages.
    """
    def blocks_of(width: int):
        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for i, (piece, spans) in enumerate(zip(batch["piece"], batch["spans"].to_pylist())):
                    data = np.frombuffer(piece.as_buffer(), dtype=np.uint8)
                    sums, factors = _sums(data)
                    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * factors[:len(data) - ANCHOR + 1]) & ~POSITION
                    shift = int(hashes[:length - ANCHOR + 1].argmin()) % width
                    n = len(data) - length + 1
                    for span in spans or [{"begin": 0, "end": n}]:
                        cuts = np.arange(span["begin"] + (shift - span["begin"]) % width, span["end"], width)
                        cuts = np.unique(np.concatenate([[span["begin"]], cuts, [span["end"]]]))
                        begin, end = cuts[:-1], cuts[1:]
                        size = (end - begin).astype(np.uint64)
                        whole = mix((sums[end + length - 1] - sums[begin]) * factors[begin] + size)
                        last = begin - (begin - shift) % width + width - 1  # of the full block, also where the piece cuts it short
                        core = mix((sums[last - width + 1 + length] - sums[last]) * factors[last] + STEPS[42])
                        found.append((np.full(len(begin), i), begin, end, whole.view(np.int64), core.view(np.int64)))
                owner, begin, end, whole, core = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 5
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].take(pa.array(owner)) for c in ("anchor", "key", "copies")), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(whole), pa.array(core)],
                    names=["anchor", "key", "copies", "begin", "end", "whole", "core"])
        return blocks

    done, spans = None, None
    for width in (16, 4, 1):
        rows = crowd.withColumn("spans", F.lit(None).cast(RUNS)) if spans is None else crowd.join(spans, ["anchor", "key"])
        counted = rows.mapInArrow(blocks_of(width), "anchor long, key long, copies long, begin int, end int, whole long, core long").checkpoint()
        twice = {c: counted.groupBy(c).agg(F.sum("copies").alias("total")).where("total > 1").select(c) for c in ("whole", "core")}
        repeated = counted.join(twice["whole"], "whole", "left_semi").select("anchor", "key", "begin", "end")
        done = repeated if done is None else done.union(repeated)
        edges = counted.join(twice["whole"], "whole", "left_anti").join(twice["core"], "core", "left_semi")
        # Repeated blocks may hold strings of an edge, so one of each kind stays to compare with.
        partners = (counted.join(twice["whole"], "whole", "left_semi").join(edges.select("core").distinct(), "core", "left_semi")
                    .dropDuplicates(["whole"]))
        spans = (edges.unionByName(partners).groupBy("anchor", "key").agg(F.collect_list(F.struct("begin", "end")).alias("spans")))
    return done.groupBy("anchor", "key").agg(F.collect_list(F.struct("begin", "end")).alias("runs"))


def find_repeats(texts: DataFrame, length: int) -> DataFrame:
    """``row``, ``begin`` and ``end`` of spans of strings that start elsewhere too, for ``texts`` (``row``, ``text``)."""
    spark = texts.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, size in slices(batch["text"], 1_000_000):
                found = pieces(*text_bytes(batch["text"].slice(begin, size)), length)
                row = batch["row"].slice(begin, size).take(pa.array(found.pop("text")))
                yield pa.RecordBatch.from_arrays([row, *map(pa.array, found.values())], names=["row", *found])

    path = new_run_dir(spark, "repeats")
    texts.mapInArrow(cut, "row long, anchor long, key long, at long, n long").write.parquet(path)
    stored = spark.read.parquet(path)
    kinds = (stored.groupBy("anchor", "key").agg(F.count("*").alias("copies"), F.min(F.struct("row", "at")).alias("first")))
    contested = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_pieces = kinds.join(contested, "anchor").select("anchor", "key", "copies", "kinds", "first.*").checkpoint()

    # One text of each contested piece, read again from where it first stands.
    place = F.col("row").bitwiseXOR(F.shiftleft("at", 40)).bitwiseXOR(F.col("at"))
    known = bloom.build(open_pieces.select(place))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, size in slices(batch["text"], 1_000_000):
                data, offsets = text_bytes(batch["text"].slice(begin, size))
                found = pieces(data, offsets, length)
                row = batch["row"].slice(begin, size).to_numpy()[found["text"]]
                on = np.flatnonzero(bloom.may_hold(known, row ^ (found["at"] << 40) ^ found["at"]))
                begins = (offsets[found["text"]] + found["at"])[on]
                held = data.tobytes()
                strings = [held[a:b] for a, b in zip(begins.tolist(), (begins + found["n"][on] + length - 1).tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(row[on]), pa.array(found["at"][on]), pa.array(strings, pa.binary())], names=["row", "at", "piece"])

    distinct = (texts.mapInArrow(read, "row long, at long, piece binary").join(open_pieces, ["row", "at"])
                .dropDuplicates(["anchor", "key"]).select("anchor", "key", "copies", "kinds", "piece").checkpoint())
    arrays = max(int(spark.conf.get("spark.sql.shuffle.partitions")), distinct.count() // TOGETHER)

    def compare(rows: pa.Table) -> pa.Table:
        marks = repeated_suffixes(rows["piece"].to_pylist(), rows["copies"].to_numpy(), length)
        return pa.table({"anchor": rows["anchor"], "key": rows["key"],
                         "runs": pa.array([_runs(m) for m in marks], pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))})

    sorted_runs = (distinct.where(F.col("kinds") <= CROWDED).select("anchor", "key", "copies", "piece")
                   .withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(arrays)))
                   .groupBy("part").applyInArrow(compare, f"anchor long, key long, runs {RUNS}"))

    spread_runs = _count_blocks(distinct.where(F.col("kinds") > CROWDED).select("anchor", "key", "copies", "piece"), length)

    # Pieces that stand in the corpus more than once are repeated as a whole, whatever else is like them.
    several = kinds.where("copies > 1").select("anchor", "key")
    partly = sorted_runs.unionByName(spread_runs).join(several, ["anchor", "key"], "left_anti")
    runs = partly.unionByName(several.withColumn("runs", F.lit(None).cast(RUNS)))
    everything = F.array(F.struct(F.lit(0).alias("begin"), F.col("n").cast("int").alias("end")))
    return (stored.join(runs, ["anchor", "key"]).select("row", "at", F.inline(F.coalesce("runs", everything)))
            .select("row", (F.col("at") + F.col("begin")).alias("begin"), (F.col("at") + F.col("end") + length - 1).alias("end")))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept`` (the other bytes) of every row.

    Texts are taken as UTF-8 and null as empty. Strings are judged on the input,
    so all copies of a repeated one go, and they never cross documents. Repeated
    rows are copies of each other. ``kept`` may cut a character in two.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    spans = find_repeats(texts.select("row", "text"), length)
    removed = spans.groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("spans")).checkpoint()
    known = bloom.build(removed.select("row"))

    @F.arrow_udf("boolean")
    def may_repeat(rows: pa.Array) -> pa.Array:
        return pa.array(bloom.may_hold(known, rows.to_numpy()))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for t, found in zip(text, spans):
            data = t.encode()
            gone = np.zeros(len(data) + 1, dtype=np.int64)
            for s in found if found is not None else ():
                gone[s["begin"]] += 1
                gone[s["end"]] -= 1
            gone = np.cumsum(gone[:-1]) > 0
            out.append((int(gone.sum()), len(_runs(gone)), np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    marked = texts.withColumn("may", may_repeat("row"))
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    hit = (marked.where("may").join(removed, "row", "left").withColumn("cut", cut("text", "spans"))
           .select("doc_id", n_bytes, "cut.*"))
    clean = marked.where("NOT may").select("doc_id", n_bytes, F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), F.col("text").cast("binary").alias("kept"))
    return hit.union(clean)

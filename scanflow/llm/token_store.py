"""Token ids on disk: one compressed frame per document and an index to find it.

A store is a folder with two tables. ``dictionary`` has one row: the shared
zstandard dictionary, its SHA-256, the id width in bytes and the end id.
``shards`` has one row for each run of documents in ascending ``doc_id`` order, numbered
by ``shard`` and, where one grew too large for a row, ``part``:

* ``frames``: the documents' frames, one after the other; each holds the ids of
  one document, little-endian, compressed on its own with the dictionary;
* ``doc_ids``, ``n_tokens`` and ``offsets``: the index; document ``i`` of the shard
  lies at ``offsets[i]`` up to ``offsets[i + 1]``;
* ``dictionary_sha256``: which dictionary reads the frames;
* ``start``: how many ids lie before the shard (in the small ``starts`` table).

A short document is read by decompressing its frame alone. Spark's committer
writes all tables, so a lost executor costs only its tasks.
"""

from __future__ import annotations

import hashlib
import marshal
import os
import sys
import types
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanflow.llm.words import give_back_memory, slices

SHARD_SCHEMA = ("shard int, part int, dictionary_sha256 string, doc_ids array<long>, n_tokens array<long>, "
                "offsets array<long>, frames binary")
#: White space on both sides of a space, where a text can't be cut before that space.
WHITE = r"[\s\pZ\x0b\x1c-\x1f\x{85}]"
UNSAFE_SPACE = f"{WHITE} (?:{WHITE}|$)"


class WordEncoder:
    """Encodes texts word by word, remembering the ids of common words.

    A byte-level tokenizer never merges across the space in front of a word, so
    the ids of a text are those of its words with their leading space, in turn.
    Texts where that could fail (white space in a row, or a special token's text) are encoded whole.
    """

    def __init__(self, tokenizer_json: str, dtype: str, max_words: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives a task one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype, self.max_words = np.dtype(dtype), max_words
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.begins = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # ids that begin with a space
        self.begins[[i for t, i in vocabulary.items() if t.startswith("\u0120")]] = True
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.content]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Add words to ``known``, a few thousand to each call where they can stand side by side."""
        plain = [w for w in words if len(w) > 1 and w[0] == " " and not w[1].isspace()]
        parts = [plain[i:i + 2000] for i in range(0, len(plain), 2000)]
        for part, ids in zip(parts, self._encode(["".join(part) for part in parts])):
            starts = np.flatnonzero(self.begins[ids])
            if len(starts) == len(part):
                held, at = ids.tobytes(), [*(starts * self.dtype.itemsize).tolist(), None]
                self.known.update(zip(part, [held[a:b] for a, b in zip(at, at[1:])]))
        rest = [w for w in words if w not in self.known]
        self.known.update((w, ids.tobytes()) for w, ids in zip(rest, self._encode(rest)))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null is an empty text."""
        texts = pc.fill_null(texts, "")
        whole = pc.or_(pc.match_substring(texts, "\0"), pc.match_substring_regex(texts, UNSAFE_SPACE))
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        words = pc.split_pattern(pc.replace_substring(pc.if_else(whole, "", texts), " ", "\0 "), "\0")
        coded = words.flatten().dictionary_encode()
        vocabulary = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        pieces = list(map(self.known.get, vocabulary))
        new = [i for i, ids in enumerate(pieces) if ids is None]
        met_again = {w: ids for w, ids in zip(vocabulary, pieces) if ids is not None} if len(self.known) + len(new) > self.max_words else None
        self._learn([vocabulary[i] for i in new])
        for i in new:
            pieces[i] = self.known[vocabulary[i]]
        if met_again is not None:  # words met again are common ones; the others make room
            self.known = met_again
        index = coded.indices.to_numpy()
        sizes = np.fromiter(map(len, pieces), dtype=np.int32, count=len(pieces))
        ends = np.concatenate([[0], np.cumsum(sizes[index], dtype=np.int64)]) // self.dtype.itemsize
        ids = np.frombuffer(b"".join(map(pieces.__getitem__, index.tolist())), dtype=self.dtype)
        found = np.split(ids, ends[words.offsets.to_numpy() - words.offsets[0].as_py()][1:-1])
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            found[i] = self._encode([texts[i].as_py()])[0]
        return found


@contextmanager
def word_encoder(tokenizer_json: str, dtype: str) -> Iterator[WordEncoder]:
    """An encoder that knows the words which earlier tasks of this Python process learned.

    Between tasks they are kept packed, in about a tenth of the memory.
    """
    kept = sys.modules.setdefault("_kept_word_encoders", types.ModuleType("_kept_word_encoders")).__dict__
    key = hashlib.sha256(f"{dtype}{tokenizer_json}".encode()).hexdigest()
    encoder, packed = kept.pop(key, None) or (WordEncoder(tokenizer_json, dtype), marshal.dumps({}))
    encoder.known = marshal.loads(packed)
    try:
        yield encoder
    finally:
        kept[key] = encoder, marshal.dumps(encoder.known)
        encoder.known = {}
        give_back_memory()


def train_dictionary(docs: DataFrame, tokenizer_json: str, dtype: str, sample_docs: int = 1000,
                     sample_bytes: int = 16_384, size: int = 65_536) -> bytes:
    """A zstandard dictionary from the ids of at most ``sample_docs`` documents.

    The documents with the smallest hashes of their ids are taken, and of each at
    most ``sample_bytes`` of ids: the dictionary only holds common beginnings, and
    frames are whole whatever it holds. Too small a sample gives an empty one.
    """
    import zstandard

    chosen = docs.select("doc_id").where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    ids = [r[0] for r in chosen.collect()]
    rows = docs.where(F.col("doc_id").isin(ids)).select(F.substring("text", 1, sample_bytes).alias("t")).limit(sample_docs).collect() if ids else []
    with word_encoder(tokenizer_json, dtype) as encoder:
        samples = [b.tobytes()[:sample_bytes] for b in encoder.encode(pa.array([r[0] for r in rows], pa.string())) if len(b)]
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, samples)) // 8), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2,
                      docs_per_shard: int = 4096, level: int = 3, row_bytes: int = 1 << 28) -> None:
    """Encode ``doc_id`` and ``text`` of every row and write the store to the new folder ``path``.

    A null text is an empty one and holds just the end id. Rows without a
    ``doc_id`` come first, and rows that share one stay beside each other, in no
    fixed order. A special token's text in a document gives that token's id. Other columns are left out.
    """
    import zstandard
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    top = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True), end_id + 1)
    dtype = "<u2" if top <= 1 << 16 else "<u4"
    dictionary = train_dictionary(docs, tokenizer_json, dtype)
    sha = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(bytearray(dictionary), sha, int(dtype[-1]), end_id)],
                          "dictionary binary, sha256 string, width int, end_id long").coalesce(1).write.parquet(f"{path}/dictionary")

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(1, parts, docs.select("doc_id").count() // docs_per_shard)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / n_shards for i in range(1, n_shards)] or [0.5], 100 * n_shards)).first()[0]
    cuts = np.unique(np.array(cuts or [], dtype=np.int64))
    end = np.array([end_id], dtype=dtype)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        with word_encoder(tokenizer_json, dtype) as encoder:
            for batch in batches:
                for begin, length in slices(batch["text"], 8_000_000):
                    keys = batch["doc_id"].slice(begin, length)
                    ids = [np.append(x, end) for x in encoder.encode(batch["text"].slice(begin, length))]
                    shard = np.searchsorted(cuts, pc.fill_null(keys, -(1 << 63)).to_numpy(), side="left")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shard, pa.int32()), keys, pa.array(map(len, ids), pa.int64()), pa.array(map(packer.compress, ids), pa.binary())],
                        names=["shard", "doc_id", "n", "frame"])

    def pack(pdf: pd.DataFrame, part: int) -> dict:
        offsets = np.concatenate([[0], np.cumsum(pdf["frame"].map(len))])
        keys = [None if pd.isna(k) else int(k) for k in pdf["doc_id"]]
        return {"shard": int(pdf["shard"].iloc[0]), "part": part, "dictionary_sha256": sha, "doc_ids": keys, "n_tokens": pdf["n"].tolist(),
                "offsets": offsets.tolist(), "frames": b"".join(pdf["frame"])}

    def shards(batches):
        held: list[pd.DataFrame] = []
        part = size = 0
        for pdf in batches:
            for shard, rows in pdf.groupby("shard", sort=True):
                ended = held and held[-1]["shard"].iloc[0] != shard
                if ended or size > row_bytes:
                    yield pd.DataFrame([pack(pd.concat(held), part)])
                    held, size, part = [], 0, 0 if ended else part + 1
                held.append(rows)
                size += int(rows["frame"].map(len).sum())
        if held:
            yield pd.DataFrame([pack(pd.concat(held), part)])

    (docs.select(F.col("doc_id").cast("long"), "text")
     .mapInArrow(frames, "shard int, doc_id long, n long, frame binary")
     .repartition(parts, "shard").sortWithinPartitions("shard", "doc_id")
     .mapInPandas(shards, SHARD_SCHEMA)
     .write.option("compression", "none").parquet(f"{path}/shards"))
    sizes = spark.read.parquet(f"{path}/shards").select("shard", "part", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    before = Window.orderBy("shard", "part").rowsBetween(Window.unboundedPreceding, -1)
    (sizes.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
     .coalesce(1).write.parquet(f"{path}/starts"))


def read_token_store(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document of a store: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids``.

    ``start`` counts the ids of all documents before it. ``ids_crc32`` is the CRC-32
    of the ids as little-endian unsigned 32-bit integers.
    """
    import zstandard

    head = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, sha, width = bytes(head["dictionary"]), head["sha256"], head["width"]
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<long>" if with_ids else "")

    def documents(batches):
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for pdf in batches:
            for row in pdf.itertuples():
                if row.dictionary_sha256 != sha:
                    raise ValueError(f"shard {row.shard} was written with another dictionary")
                n = np.asarray(row.n_tokens, dtype=np.int64)
                sums, ids = [], []
                for a, b in zip(row.offsets[:-1], row.offsets[1:]):
                    found = np.frombuffer(reader.decompress(row.frames[a:b]), dtype=f"<u{width}")
                    sums.append(zlib.crc32(found.astype("<u4").tobytes()))
                    if with_ids:
                        ids.append(found.astype(np.int64))
                out = {"doc_id": pd.array(row.doc_ids, dtype="Int64"), "start": row.start + np.cumsum(n) - n, "n_tokens": n, "ids_crc32": sums}
                yield pd.DataFrame(out | ({"ids": ids} if with_ids else {}))

    shards = spark.read.parquet(f"{path}/shards").join(spark.read.parquet(f"{path}/starts"), ["shard", "part"])
    return shards.mapInPandas(documents, schema)


def fetch_ids(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of every document with this ``doc_id``, decompressing only their frames."""
    import zstandard

    head = spark.read.parquet(f"{path}/dictionary").first()
    dictionary = bytes(head["dictionary"])
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    at = F.posexplode("doc_ids").alias("i", "doc")
    places = spark.read.parquet(f"{path}/shards").select(at, "offsets", "frames").where(F.col("doc") == doc_id)
    begin = F.element_at("offsets", F.col("i") + 1)
    frame = F.expr("substring(frames, CAST(begin AS INT) + 1, CAST(stop - begin AS INT))")
    rows = places.withColumns({"begin": begin, "stop": F.element_at("offsets", F.col("i") + 2)}).select(frame.alias("frame")).collect()
    return [np.frombuffer(reader.decompress(bytes(r.frame)), dtype=f"<u{head['width']}") for r in rows]

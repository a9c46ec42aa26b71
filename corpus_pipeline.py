"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Every stage takes ``(spark, docs, sf_dir)`` and returns the documents that go on, with
their own columns; the last one returns what its token files hold. ``run``
writes each stage's result to Parquet and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanflow.llm import decontamination, jobs, mixing, near_duplicates, token_store, toxicity
from scanflow.sources.store import new_run_dir
from scanflow.sources.tables import read_table


def _set_aside(docs: DataFrame, added: tuple[str, ...]) -> tuple[DataFrame, list[Column]]:
    """``docs`` with other names for columns named like ``added`` ones, and what to select to get its own columns back."""
    names = {c: f"_own_{c}" if c.lower() in added else c for c in docs.columns}
    return docs.withColumnsRenamed(names), [F.col(f"`{new}`").alias(old) for old, new in names.items()]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """Documents whose toxicity score stays below ``threshold``. Null and empty texts are scored too, repeated rows alike."""
    renamed, own = _set_aside(docs, ("score",))
    return toxicity.score_toxicity(renamed, read_table(spark, sf_dir, "labels")).where(F.col("score") < threshold).select(*own)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id. Documents without an id take part and come last."""
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    stand_in = F.shiftrightunsigned(digest, 2) + F.lit(1 << 62)  # equal texts share it, and ids are hardly ever so large
    keyed = docs.withColumns({"_key": F.coalesce(F.col("doc_id").cast("long"), stand_in), "_digest": digest})
    classes = near_duplicates.near_duplicate_classes(keyed.select(F.col("_key").alias("doc_id"), "text"))
    copies = classes.where("class_id <> doc_id").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(copies, "_key", "left_anti").dropDuplicates(["_key", "_digest"]).select(*docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, copied or edited.

    Only the text counts, so repeated rows go or stay together, with or without an id. Null and empty texts stay.
    """
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    found = decontamination.find_benchmark_items(docs.select(digest.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    held = found.select(F.col("doc_id").alias("_digest")).distinct()
    return docs.withColumn("_digest", digest).join(held, "_digest", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it. Null sources are one source; texts without words keep about one copy."""
    renamed, own = _set_aside(docs, ("size", "source_size", "target", "copies", "taken"))
    return mixing.repeat_copies(mixing.mix_sources(renamed), renamed.columns).select(*own)


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and report where each document lies in them. Null and empty texts hold just the end id; repeated rows are stored again."""
    path = new_run_dir(spark, "pipeline-token-ids")
    token_store.write_token_store(docs, path, jobs.tokenizer_file())
    return token_store.read_token_store(spark, path, with_ids=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark items", drop_benchmark_items),
    ("source mix", mix_sources),
    ("token ids", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    path = new_run_dir(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs

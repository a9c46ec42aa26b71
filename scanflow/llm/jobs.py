"""The text jobs over a folder of tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanflow.llm import decontamination, html_text, mixing, near_duplicates, personal_data, quality, repeats, token_store, toxicity, url_filter, vector_search
from scanflow.sources.store import new_run_dir
from scanflow.sources.tables import read_table

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

#: The URL job on one machine, to compare with: host, path, longest fitting rule, verdict.
JUDGE_PAGES_SQL = """
WITH rules(host, path, verdict) AS (VALUES
    ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
parts AS (
    SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM (SELECT page_id, CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest FROM pages))
SELECT p.page_id, any_value(p.host) AS host, any_value(p.path) AS path,
       max_by(r.host || r.path, length(r.host || r.path)) AS rule,
       coalesce(max_by(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM parts p LEFT JOIN rules r
  ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
GROUP BY p.page_id
"""


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix where sources weigh 5, 2 and 1 in turn?"""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", "taken")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """May each page be used, going by the rules for its URL?"""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def store_token_ids(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token ids and report what the files hold for each."""
    path = new_run_dir(spark, "token-ids")
    token_store.write_token_store(read_table(spark, data_dir, "documents"), path, tokenizer or tokenizer_file())
    return token_store.read_token_store(spark, path, with_ids=False)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each document hold e-mail and IP addresses, card and phone numbers, or other personal data?"""
    docs = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return docs.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE],
        F.sha2(personal_data.listed(of(*personal_data.BASE)), 256).alias("base_sha256"),
        personal_data.listed(F.col("found")).alias("spans"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies or near copies of each other?"""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def fold(parts: int) -> Column:
    """The fold of a document: the CRC-32 of its id, written as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def score_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """How likely is each document toxic? One fold of three stays unseen in training, to measure by."""
    labels = read_table(spark, data_dir, "labels").where(fold(3) != 1)
    scored = toxicity.score_toxicity(read_table(spark, data_dir, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def score_quality(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """How likely is each document of good quality? One fold of four stays unseen in training, to measure by."""
    labels = read_table(spark, data_dir, "labels").where(fold(4) != 2)
    scored = quality.score_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold a benchmark item, copied or edited?"""
    return decontamination.find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that the corpus holds more than once?"""
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which 20 other vectors have the largest inner products with every twentieth one?"""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.nearest_by_product(vectors, vectors.where("vec_id % 20 = 0"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """What does the article on each web page say, without menus, adverts and comments?"""
    pages = html_text.extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

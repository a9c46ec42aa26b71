"""Judging URLs by a list of host and path rules.

A rule is written like a canonical URL without its scheme: ``example.net/en/``
fits ``example.net`` and all its subdomains where the path starts with
``/en/``. The longest fitting rule decides.

The list may hold millions of rules. A blocked Bloom filter of a fixed size
goes to every task: one hash picks a block of 256 bits, and eight more bits
inside that block must be set. URLs that it passes are joined with the list
itself, so false positives never reach the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanflow.llm import bloom

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_url_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` and ``path``; both are empty for a null URL or one without ``://``."""
    rest = F.expr(f"CASE WHEN locate('://', `{url}`) > 0 THEN substring(`{url}`, locate('://', `{url}`) + 3) ELSE '' END")
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
        "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1),
    })


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
               max_filter_bytes: int = 32 << 20) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has columns ``rule`` (text with a ``/``) and ``verdict``. Of rules
    listed twice, the smaller verdict in text order counts. URLs that no rule
    fits get a null ``rule`` and ``default``. Rows are kept as they are, repeated
    ones too; columns of the input named like a new one are replaced.
    """
    rules = (rules.where(F.instr("rule", "/") > 0).groupBy("rule").agg(F.min("verdict").alias("verdict")))
    listed = bloom.build(rules.select(F.xxhash64("rule")), max_filter_bytes)
    # A rule's path is any prefix of the URL's, so prefixes are cut at the lengths that the list has.
    lengths = sorted(r[0] for r in rules.select((F.length("rule") - F.instr("rule", "/") + 1).alias("n")).distinct().collect())
    most_labels = rules.agg(F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\.")))).first()[0] or 1

    @F.pandas_udf("array<boolean>")
    def maybe_listed(hashes: pd.Series) -> pd.Series:
        sizes = hashes.map(len).to_numpy()
        if not sizes.sum():
            return pd.Series([np.zeros(0, dtype=bool)] * len(sizes))
        return pd.Series(np.split(bloom.may_hold(listed, np.concatenate(hashes.to_numpy())), np.cumsum(sizes)[:-1]))

    judged = with_url_parts(pages.drop("host", "path", "rule", "verdict"), url)
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - most_labels + 1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    cuts = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(cuts, lambda n: F.concat(s, F.substring(F.col("path"), F.lit(1), n)))))
    possible = (judged.select("host", "path").distinct().withColumn("keys", keys)
                .withColumn("maybe", maybe_listed(F.transform("keys", lambda k: F.xxhash64(k))))
                .select("host", "path", F.explode(F.filter(F.arrays_zip("keys", "maybe"), lambda x: x["maybe"])).alias("k"))
                .select("host", "path", F.col("k.keys").alias("rule")))
    decided = (possible.join(rules, "rule")
               .groupBy("host", "path")
               .agg(F.max(F.struct(F.length("rule").alias("n"), F.instr("rule", "/").alias("host_n"), "rule", "verdict")).alias("best"))
               .select("host", "path", "best.rule", "best.verdict"))
    return (judged.join(decided, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))

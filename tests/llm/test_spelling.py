"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from scanflow.llm import spelling


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(texts, min_length=6, min_count=5, times=5):
    fold = str.maketrans(spelling.UPPER, spelling.LOWER)
    counts = collections.Counter(w.translate(fold) for t in texts for w in re.findall(spelling.LETTERS, t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    found = {}
    for w, n in counts.items():
        others = [x for x in counts if near(w, x)]
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form = best if best and counts[best] >= times * n else None
        found[w] = [form, n, len(others), counts[form] if form else None]
    rows = set()
    for w, (form, n, n_near, form_n) in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        rows.add((w, form, root, n, n_near, form_n))
    return rows


def made_up_texts(letters, n_words, seed):
    """Made up for the test: words of few letters, so that many are near each other, in very uneven numbers."""
    draw = random.Random(seed)
    words = ["".join(draw.choices(letters, k=draw.choice([6, 7, 7, 8, 43]))) for _ in range(n_words)]
    words += [w[:3] + w[4:] for w in words[::3]] + [w[:2] + "É" + w[3:] for w in words[::5]]
    return [" ".join([w] * draw.choice([3, 5, 6, 30, 200, 1200])) for w in words]


@pytest.mark.parametrize("cell", [1 << 18, 300])
def test_variants_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)  # the small one makes many cells
    texts = made_up_texts("abcé", 300, 1) + made_up_texts("ABCDEFGÿ÷", 200, 2) + [None, "", "12 34", "x" * 50_000 + " "] + ["x" * 49_999, "x" * 50_000] * 5
    got = spelling.spelling_variants(spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = brute_force(texts)
    assert {tuple(r) for r in got.collect()} == want and any(r[1] and r[1] != r[2] for r in want)


def test_variants_of_odd_tables(spark, odd_docs, no_docs):
    assert spelling.spelling_variants(no_docs).count() == 0
    assert [tuple(r) for r in spelling.spelling_variants(odd_docs.select("text").union(odd_docs.select("text"))).collect()] == []


def test_range_search_finds_all_points():
    rng = np.random.default_rng(3)
    points = rng.integers(0, 3, (700, spelling.N_AXES)).astype(np.int8) * (rng.random((700, spelling.N_AXES)) < 0.1)
    asked = points[:200].astype(np.int8)
    found = {(a, b) for x, y in spelling.in_range(points.astype(np.int8), asked) for a, b in zip(x.tolist(), y.tolist())}
    far = np.abs(points[:, None].astype(int) - asked[None]).sum(axis=2)
    assert found == set(zip(*[v.tolist() for v in np.nonzero(far <= 2)]))

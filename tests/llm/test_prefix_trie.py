"""The trie of conversation beginnings against one built from nested dictionaries."""

from __future__ import annotations

import hashlib
import random

import pytest

from scanflow.llm import prefix_trie


def brute_force(conversations):
    """``conversations``: id -> list of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {k: [x for x in members if len(x) == len(k) + 1 and x[:-1] == k] for k in members}

    def subtree(k):
        return [k] + [x for c in children[k] for x in subtree(c)]

    rows = set()
    for k, who in members.items():
        below = subtree(k)
        ends = ",".join(map(str, sorted(c for c in who if len(conversations[c]) == len(k))))
        rows.add((min(who), len(k), min(members[k[:-1]]) if k else None, len(who), len(children[k]), sum(not children[x] for x in below),
                  sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_conversations(seed, n, longest):
    """Made up for the test: few kinds of turns, so that beginnings are shared, and some copies."""
    draw = random.Random(seed)
    turns = [("user", "hi"), ("assistant", "é\U0001f600"), ("user", ""), ("", "what?")]
    made = {c: [turns[min(draw.randrange(8), 3)] for _ in range(draw.randrange(longest))] for c in draw.sample(range(-50, 5000), n)}
    return made | {9000 + c: made[draw.choice(list(made))] for c in range(n // 2)}


@pytest.mark.parametrize("longest, band, run", [(7, 8, 1024), (60, 3, 4)])
def test_trie_equals_brute_force(spark, monkeypatch, longest, band, run):
    monkeypatch.setattr(prefix_trie, "RUN", run)
    made = made_up_conversations(longest, 60, longest)
    rows = [(c, i - 3, role or None, text or None, "clash") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    got = prefix_trie.prefix_trie(prefix_trie.number_turns(table), spark.createDataFrame([(c,) for c in [*made, None]], "conv_id long"), band)
    assert {tuple(r) for r in got.collect()} == brute_force(made) and got.count() == len(brute_force(made))


def test_many_equal_conversations(spark):
    table = spark.range(30_000).selectExpr("id AS conv_id", "1 AS turn", "'user' AS role", "'hello' AS text")
    root, node = sorted(prefix_trie.prefix_trie(prefix_trie.number_turns(table)).collect(), key=lambda r: r.depth)
    assert (root.n_convs, root.n_children, root.saved_tokens) == (30_000, 1, 29_999 * 5)
    assert node.ends_sha256 == hashlib.sha256(",".join(map(str, range(30_000))).encode()).hexdigest()


def test_order_of_turns(spark):
    # A null turn comes first, equal ones go by role and text, repeated rows stay.
    rows = [(1, 2, "b", "y"), (1, 2, "b", "x"), (1, 2, "a", "z"), (1, None, None, None), (1, 2, "b", "x"), (None, 1, "a", "a")]
    numbered = prefix_trie.number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [tuple(r) for r in numbered.orderBy("depth").collect()] == [(1, 1, "", ""), (1, 2, "a", "z"), (1, 3, "b", "x"), (1, 4, "b", "x"), (1, 5, "b", "y")]


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(prefix_trie.number_turns(none)).count() == 0

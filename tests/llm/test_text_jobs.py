"""Each text job against a brute-force version, an exact round trip or held-out accuracy."""

from __future__ import annotations

import collections
import random
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scanflow.llm import (
    components,
    decontamination,
    jobs,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    repeats,
    token_store,
    toxicity,
    url_filter,
    vector_search,
)
from scanflow.llm.words import LETTERS, ngrams, word_hashes


def duck(data_dir, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con



def texts_of(data_dir):
    return duck(data_dir, ["documents"]).execute("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()


def shingles(text, n=5):
    words = re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_words_and_ngrams():
    texts = pa.array(["a b c", "", None, "a b", "A, b!"])
    hashes, offsets, begins = word_hashes(texts)
    assert offsets.tolist() == [0, 3, 3, 3, 5, 7] and begins[:3].tolist() == [0, 2, 4]
    assert hashes[0] == hashes[3] and hashes[0] != hashes[5]
    folded = word_hashes(texts, LETTERS)[0]
    assert folded[0] == folded[5] and folded[1] == folded[6]
    grams, text, at = ngrams(hashes, offsets, 3)
    assert text.tolist() == [0, 3, 4] and at.tolist() == [0, 3, 5]


# source mix


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_mix_meets_targets(spark, request, which):
    rows = jobs.mix_documents(spark, request.getfixturevalue(which)).toPandas()
    assert (rows["taken"] <= 3 * rows["size"]).all() and (rows["taken"] == rows["copies"] * rows["size"]).all()
    by = rows.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"), given=("source_size", "first"))
    by = by.sort_index(na_position="last")
    assert (by["size"] == by["given"]).all() and by["target"].sum() == pytest.approx(by["size"].sum())
    weights = np.resize([5.0, 2.0, 1.0], len(by))
    want, full = np.zeros(len(by)), np.zeros(len(by), dtype=bool)
    while True:  # share out, take back what is over, share again
        share = (by["size"].sum() - 3 * by["size"].to_numpy()[full].sum()) / weights[~full].sum()
        want = np.where(full, 3 * by["size"], share * weights)
        over = want > 3 * by["size"] + 1e-6
        if not over.any():
            break
        full |= over
    assert by["target"].to_numpy() == pytest.approx(want)
    assert (abs(by["taken"] - by["target"]) <= 0.01 * by["target"]).all()


def test_mix_of_odd_rows(odd_docs, no_docs):
    mixed = mixing.mix_sources(odd_docs)
    assert mixed.count() == odd_docs.count() and not mixing.mix_sources(no_docs).count()
    assert mixing.repeat_copies(mixed, odd_docs.columns).columns == odd_docs.columns
    first = sorted(mixed.select("doc_id", "source", "copies").collect(), key=str)
    assert first == sorted(mixing.mix_sources(odd_docs).select("doc_id", "source", "copies").collect(), key=str)


# vector search


def test_vector_search_is_exact(spark, odd_dir):
    got = collections.defaultdict(list)
    for r in jobs.search_vectors(spark, odd_dir).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    rows = duck(odd_dir, ["embeddings"]).execute("SELECT vec_id, embedding FROM embeddings").fetchall()
    good = {k: np.floor(64 * np.array(v, dtype=float)).astype(int) for k, v in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    for q in (k for k in good if k % 20 == 0):
        scores = sorted(((-int(good[q] @ v), k) for k, v in good.items() if k != q))[:20]
        assert got.pop(q) == [(k, -s) for s, k in scores]
    assert not got


def test_vector_search_of_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1e200, -1e200]), (3, [float("nan")]), (4, None), (5, [None, 1.0]), (6, []), (7, [3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_by_product(table, table.where("vec_id = 0"), k=2, tree_size=2).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 64 * 64 * 5), (7, 64 * 64 * 3)]
    assert vector_search.nearest_by_product(table.limit(0), table).count() == 0


# repeated strings


def cut_by_hand(rows, length):
    texts = [(k, (t or "").encode()) for k, t in rows]
    seen = collections.Counter(b[i:i + length] for _, b in texts for i in range(len(b) - length + 1))
    out = collections.Counter()
    for k, b in texts:
        gone = np.zeros(len(b), dtype=bool)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = int(gone[:1].sum() + (~gone[:-1] & gone[1:]).sum())
        out[k, len(b), int(gone.sum()), spans, np.frombuffer(b, dtype=np.uint8)[~gone].tobytes()] += 1
    return out


@pytest.mark.parametrize("crowded", [150, 2])
def test_repeats_are_cut_exactly(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)  # both ways of comparing pieces
    rng = random.Random(5)
    passages = ["".join(rng.choices("abcd é", k=n)) for n in (90, 130, 300)]
    rows = [(i, "".join(rng.choices("abcdefgh \n", k=rng.randint(0, 200))) + rng.choice([*passages, ""]) + "".join(rng.choices("xyz", k=rng.randint(0, 90)))) for i in range(60)]
    rows += [(70, "ab" * 400), (71, None), (72, ""), (73, rows[0][1] * 2), (73, rows[0][1] * 2), (74, passages[0][3:] + passages[1])]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=80).collect()
    assert collections.Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == cut_by_hand(rows, 80)


def test_repeats_of_odd_rows(odd_docs, no_docs):
    assert repeats.remove_repeats(odd_docs).count() == odd_docs.count() and repeats.remove_repeats(no_docs).count() == 0


# personal data


def spans_by_hand(text):
    out = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in reversed(m[0]) if c.isdigit()]
        if 16 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0:
            out.append(("card", m))
    out += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in out)


def test_personal_data_spans(spark):
    rng = random.Random(1)
    # Made-up addresses and numbers, and pieces of them in random order.
    parts = ["1", "4", "0", ".", "-", " ", "@", "a", "_", "+", "(", ")", "é", "\n", "\U0001f600", "4111111111111111", "1.2.3.4", "a@b.c", "..", "+1 555 1234567"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 50)))) for i in range(800)]
    rows += [(1000, None), (1001, "1" * 50_000), (1002, "a@b.c " * 5_000), (1003, "." * 50_000 + "@")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    base = personal_data.F.filter("found", lambda s: s["kind"].isin(*personal_data.BASE))
    for r in found.select("text", personal_data.listed(base).alias("spans")).collect():
        assert r.spans == spans_by_hand(r.text or "")


def test_checksums_and_context(spark):
    text = "iban GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32; amex card 378282246310005. " + "-" * 60 + " 378282246310005"
    row = personal_data.find_personal_data(spark.createDataFrame([(text,)], "text string")).first()
    assert [(s.kind, text[s.start:s.end]) for s in row.found] == [("iban", "GB82 WEST 1234 5698 7654 32"), ("short_card", "378282246310005")]


# near duplicates


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    elements = rng.integers(1 << 62, size=60).astype(np.uint64)
    a, b = rng.random(60) * 3, rng.random(60) * 3
    signed = near_duplicates.dart_signatures(np.tile(elements, 2), np.repeat([0, 1], 60), 2, 10_000, np.concatenate([a, b]))
    assert (signed[0] == signed[1]).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.02)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(3, 3), (60, 59)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(20, 61)]}


def test_near_duplicate_classes(spark, sf01):
    rows = texts_of(sf01)
    sets, holders, root = {k: shingles(t) for k, t in rows}, collections.defaultdict(list), {k: k for k, _ in rows}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for k, grams in sets.items():
        for other, both in collections.Counter(o for g in grams for o in holders[g]).items():
            if both >= 0.8 * (len(grams) + len(sets[other]) - both):
                a, b = sorted((find(k), find(other)))
                root[b] = a
        for g in grams:
            holders[g].append(k)
    got = {r.doc_id: r.class_id for r in jobs.group_near_duplicates(spark, sf01).collect()}
    assert got == {k: find(k) for k in sets}


def test_near_duplicates_of_a_star(spark):
    # Made up for the test: copies that are like their original but not like each other. The original's id is in the middle.
    rng = np.random.default_rng(5)
    original = [f"w{i}" for i in range(300)]
    rows = [(200, " ".join(original))]
    for i in [*range(200), *range(201, 400)]:
        words = list(original)
        for at in rng.choice(300, 5, replace=False):
            words[at] = f"edit{i}x{at}"
        rows.append((i, " ".join(words)))
    sets = {i: shingles(text) for i, text in rows}
    near = {i for i in sets if len(sets[i] & sets[200]) >= 0.8 * len(sets[i] | sets[200])}
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(near) > 390 and {got[i] for i in near} == {min(near)}


def test_near_duplicates_far_from_every_centre(spark, monkeypatch):
    # Made up for the test: 30 different texts with a near copy each, which all meet in one group.
    def one_group(docs, n):
        return docs.select("id", F.md5("text").alias("text_key"), F.array(F.lit(1).cast("long")).alias("bands"))

    monkeypatch.setattr(near_duplicates, "_signed", one_group)
    rows = [(2 * i + j, " ".join(f"t{i}w{k}" for k in range(60)) + f" copy{j}") for i in range(30) for j in (0, 1)]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i, _ in rows}


def test_near_duplicates_in_a_large_group_of_distant_copies(spark, monkeypatch):
    # Made up for the test: one group of 200 copies too far from each other, of which every tenth has a near copy.
    def one_group(docs, n):
        return docs.select("id", F.md5("text").alias("text_key"), F.array(F.lit(1).cast("long")).alias("bands"))

    def counted(docs, pairs, n, threshold):
        compared.append(pairs.count())
        return similar(docs, pairs, n, threshold)

    compared, similar = [], near_duplicates._similar
    monkeypatch.setattr(near_duplicates, "_signed", one_group)
    monkeypatch.setattr(near_duplicates, "_similar", counted)
    rng, rows = np.random.default_rng(6), []
    for i in range(200):
        words = [f"w{k}" for k in range(100)]
        for at in (10, 40, 70):
            words[at + rng.integers(20)] = f"edit{i}x{at}"
        rows += [(2 * i, " ".join(words))] + [(2 * i + 1, " ".join(words) + " end")] * (i % 10 == 0)
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i, _ in rows}
    assert sum(compared) < 10 * len(rows)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    got = near_duplicates.near_duplicate_classes(odd_docs).collect()
    assert sorted((r.doc_id, r.class_id) for r in got) == [(1, 1), (1, 1), (2, 2), (3, 2), (4, 4), (5, 5), (6, 6), (7, 7)]
    assert near_duplicates.near_duplicate_classes(no_docs).count() == 0


# scores


def held_out(spark, data_dir, scored, label):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return scored.where("held_out").join(labels, "doc_id").select("score", "predicted", label).toPandas()


def test_toxicity_on_held_out_documents(spark, sf01):
    sf1 = sf01.replace("sf0.01", "sf0.1")
    rows = held_out(spark, sf1, jobs.score_toxicity(spark, sf1), "toxic")
    toxic = rows["toxic"] == 1
    assert rows["score"].between(0, 1).all() and (rows["predicted"] == toxic).mean() > 0.93
    assert rows["predicted"][~toxic].mean() < 0.02 and rows["predicted"][toxic].mean() > 0.5


def test_quality_on_held_out_documents(spark, sf01):
    rows = held_out(spark, sf01, jobs.score_quality(spark, sf01), "quality")
    assert rows["score"].between(0, 1).all() and (rows["predicted"] == rows["quality"]).mean() > 0.9


@pytest.mark.parametrize("score, label", [(toxicity.score_toxicity, "toxic"), (quality.score_quality, "quality")])
def test_scores_of_odd_rows(spark, odd_docs, no_docs, score, label):
    labels = spark.createDataFrame([(1, 1), (2, 0), (5, 0), (5, 1), (None, 1), (7, None), (4, 9)], f"doc_id long, {label} int")
    rows = score(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert score(odd_docs, labels.limit(0)).count() == len(rows) and score(no_docs, labels).count() == 0


# benchmark items


def test_benchmark_items_copied_and_edited(spark, sf01):
    items = duck(sf01, ["benchmark"]).execute("SELECT item_id, text FROM benchmark ORDER BY item_id").fetchall()
    rng, filler = random.Random(2), ["lorem", "ipsum", "dolor", "sit", "amet"]
    rows, want = [(900, None), (901, ""), (902, " ".join(rng.choices(filler, k=400)))], set()
    for i, (item, text) in enumerate(items):
        words = text.split()
        if i % 2:
            words = [w if rng.random() > 0.12 else rng.choice(filler) for w in words]
        rows.append((i, " ".join([*rng.choices(filler, k=60), *words, *rng.choices(filler, k=60)]).upper()))
        want.add((i, item))
    rows.append((903, " ".join(items[0][1].split()[:5])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want


def test_benchmark_items_with_every_fourth_word_replaced(spark):
    # Made up for the test: items of different words, and a copy of each for every offset of the edits.
    items = [(i, " ".join(f"w{i}x{j}" for j in range(20 + 4 * i))) for i in range(6)]
    rows = [(10 * i + offset, " ".join("other" if j % 4 == offset else w for j, w in enumerate(text.split()))) for i, text in items for offset in range(4)]
    found = decontamination.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(doc, doc // 10) for doc, _ in rows}


def test_common_phrases_make_few_candidates(spark):
    # Made up for the test: every item and document holds "one of the"; every 20th document holds an item, with every fifth word replaced.
    items = [(i, " ".join([*(f"w{i}x{j}" for j in range(12)), "one of the", *(f"w{i}x{j}" for j in range(12, 24))])) for i in range(20)]
    edited = [" ".join("other" if j % 5 == 4 else w for j, w in enumerate(text.split())) for _, text in items]
    rows = [(i, f"a{i} b{i} one of the c{i} " + (edited[i // 20] if i % 20 == 0 else "")) for i in range(400)]
    rows += [(400 + i, items[0][1]) for i in range(30)]  # so many copies make all of this item's phrases common
    docs, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    want = {(i, i // 20) for i in range(0, 400, 20)} | {(400 + i, 0) for i in range(30)}
    assert {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs, bench).collect()} == want
    hits, places = decontamination._grams(docs, "doc_id", 3), decontamination._grams(bench, "item_id", 3)
    found = decontamination.candidate_places(hits, places, common_from=10, n=3, threshold=0.4)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_common_words_still_find_short_items(spark):
    # Made up for the test: 50 documents hold an item of four words, and as many an item of nine with its sixth word replaced.
    items = spark.createDataFrame([(1, "to be or not"), (2, "a b c d e f g h i")], "item_id long, text string")
    rows = [(i, "x to be or y" if i < 50 else "x a b c d e y g h i") for i in range(100)]
    found = decontamination.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, 1 + i // 50) for i in range(100)}


def test_benchmark_items_of_odd_rows(odd_docs, no_docs):
    items = odd_docs.select(odd_docs["doc_id"].alias("item_id"), "text").where("item_id < 4")
    found = decontamination.find_benchmark_items(odd_docs, items)
    assert [(r.doc_id, r.item_id, r.similarity) for r in found.collect()] == [(1, 1, 1.0)]
    assert decontamination.find_benchmark_items(no_docs, items).count() == 0
    assert decontamination.find_benchmark_items(odd_docs, items.limit(0)).count() == 0


# URLs


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_pages_are_judged_as_in_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = duck(data_dir, ["pages"]).execute(jobs.JUDGE_PAGES_SQL).fetchall()
    got = jobs.judge_pages(spark, data_dir).select("page_id", "host", "path", "rule", "verdict").distinct().collect()
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got)


def test_odd_urls(spark):
    urls = [None, "", "no scheme", "x://", "http://A.Net", "http://a.net/", "http://net/?q", "http://xnet/", "http://a.b.example.net/en/x#y", "http://a.net/", "http://" + "a." * 5000 + "net/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("example.net/en/", "block"), (None, "block")], "rule string, verdict string")
    got = {r.page_id: r.rule for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {0: None, 1: None, 2: None, 3: None, 4: None, 5: "net/", 6: "net/", 7: None, 8: "example.net/en/", 9: "net/", 10: "net/"}
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


# token ids


def test_token_store_round_trip(spark, odd_dir, tmp_path):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    parts = [" ", "  ", "\n", "a", "foo", ".", "'s", "é", "\U0001f600", "\t", " the", "<|endoftext|>", "\0", "\x0b", "\u3000", "\u0120"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 15)))) for i in range(2000)] + [(3000, None)]
    rows += [(5000 + k, t) for k, t in texts_of(odd_dir)[:200] if k is not None]
    path = str(tmp_path / "store")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    token_store.write_token_store(docs.repartition(3), path, jobs.tokenizer_file(), docs_per_shard=100, row_bytes=500)
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    read, start = token_store.read_token_store(spark, path).orderBy("start").collect(), 0
    assert [r.doc_id for r in read] == sorted(k for k, _ in rows)
    for r, (_, text) in zip(read, sorted(rows, key=lambda x: x[0])):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    assert [x.tolist() for x in token_store.fetch_ids(spark, path, read[7].doc_id)] == [read[7].ids]


def test_token_store_of_odd_rows(spark, odd_docs, no_docs, tmp_path):
    token_store.write_token_store(odd_docs, str(tmp_path / "odd"), jobs.tokenizer_file())
    assert token_store.read_token_store(spark, str(tmp_path / "odd"), with_ids=False).count() == odd_docs.count()
    token_store.write_token_store(no_docs, str(tmp_path / "none"), jobs.tokenizer_file())
    assert token_store.read_token_store(spark, str(tmp_path / "none")).count() == 0


def test_exhaustive_comparison_joins_chains(spark):
    # Made up for the test: each text shares most words with the next one only.
    words = [f"w{i}" for i in range(700)]
    rows = [(i, " ".join(words[12 * i:12 * i + 220])) for i in range(40)]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), exhaustive=True)
    assert {r.class_id for r in got.collect()} == {0}

"""Search results against scores of every document by plain counting."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from eventide.llm import search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def brute_force(docs, items, top):
    """Rows (item, rank, document, score) for documents and items as (id, text)."""
    counted = [(i, Counter(found)) for i, text in docs if (found := terms(text))]
    total, length = len(counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items:
        wanted = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) for t in set(terms(text)) if held[t]}
        scores = []
        for i, c in counted:
            m = 50 + 50 * sum(c.values()) * total // length
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in wanted.items() if t in c)
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_whole_table(spark, data_root, folder):
    docs, items = (spark.read.parquet(f"{data_root}/{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = brute_force([(r.doc_id, r.text) for r in docs.collect()], {(r.item_id, r.text) for r in items.collect()}, 50)
    assert sorted(map(tuple, search.best_documents(spark, f"{data_root}/{folder}").collect())) == expected


def test_small_blocks_and_leaves(spark, data_root, monkeypatch):
    """Results do not depend on how items are dealt to passes and documents to subtrees."""
    docs, items = (spark.read.parquet(f"{data_root}/odd/{t}.parquet") for t in ("documents", "benchmark"))
    expected = sorted(map(tuple, search.search(docs, items, top=7).collect()))
    monkeypatch.setattr(search.item_blocks, "__defaults__", (3000,))
    monkeypatch.setattr(search, "LEAF", 2)
    monkeypatch.setattr(search, "SHARD_TERMS", 5000)
    assert sorted(map(tuple, search.search(docs, items, top=7).collect())) == expected


def test_odd_rows(spark):
    # Made-up texts with ties, copies, nulls, a very long text and clashing column names.
    texts = ["Alpha beta", "alpha BETA", None, "", "...", "gamma " * 100_000, "élan alpha2 alpha", "beta beta beta gamma"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, "beta", "x"), (3, "beta", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    items = [(1, "alpha, beta!"), (2, None), (3, ""), (4, "nowhere"), (5, "GAMMA élan gamma")]
    table = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = search.search(docs, table, top=4)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force([r[:2] for r in rows], items, 4)
    nameless = search.search(docs.selectExpr("if(doc_id = 1, null, doc_id) doc_id", "text"), table.where("item_id = 1")).collect()
    assert [r.doc_id for r in sorted(nameless, key=lambda r: r["rank"])][:2] == [None, 0] and nameless[0].item_id == 1


def test_deep_tries(monkeypatch):
    """Documents that each share one more term with the next give a trie thousands of levels deep."""
    monkeypatch.setattr(search, "LEAF", 2)
    size = 3000
    sizes = np.arange(1, size + 1)
    terms = np.concatenate([np.arange(n) for n in sizes])
    trie = search.DocumentTrie(np.arange(size), np.full(size, 100), sizes, terms, np.ones(len(terms), np.int32), size)
    ids, scores = trie.best(np.array([0, 2990]), np.array([5, 7]), 1, 20)
    assert ids.tolist() == [*range(2990, 3000), *range(10)] and scores[0] > scores[-1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert search.search(docs, items).count() == 1
    assert search.search(docs.limit(0), items).count() == 0 == search.search(docs, items.limit(0)).count()

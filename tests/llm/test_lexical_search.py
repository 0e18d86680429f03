"""Ranked search against scores computed one by one."""

import math
import re

import numpy as np
import pytest

from ridelake.llm import lexical_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, items, k=10):
    held = [(doc, terms(text)) for doc, text in documents]
    n, total = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    rows = []
    for item, text in items:
        scores = []
        for doc, own in held:
            m = 100 - 75 + 75 * len(own) * n // max(1, total)
            score = 0
            for term in terms(text):
                df, tf = sum(term in t for _, t in held), own.count(term)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        rows += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


def test_ranking_equals_scores_computed_one_by_one(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(search, "TREE_BYTES", 300)
    monkeypatch.setattr(search, "DOCUMENTS", 50)
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(40)] + ["Été", "ß", "日本", "A1", "can't"]
    made = [" ".join(random.choice(words, random.integers(1, 30))) for _ in range(150)]
    documents = list(enumerate(odd_texts + made + made[:3])) + [(None, made[5]), (-4, made[5]), (3, "w1"), (3, "w1")]
    items = [(i, t) for i, t in enumerate([*made[::12], None, "", "w1", "w1 W1 w1", "unheard", *odd_texts[5:9]])]
    items += [(0, "w2 w3"), (None, "w4")]
    schema = "{} long, text string, score string, rank int"
    frames = [spark.createDataFrame([(*r, "x", 1) for r in rows], schema.format(key)).repartition(3)
              for rows, key in ((documents, "doc_id"), (items + items[:2], "item_id"))]
    found = search.rank_documents(*frames)
    assert sorted(map(tuple, found.collect()), key=str) == expected(documents, items)


def test_empty_tables_have_no_ranking(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.rank_documents(documents.limit(0), items).collect() == []
    assert search.rank_documents(documents, items.limit(0)).collect() == []


@pytest.mark.parametrize("kind", [np.float64, np.int64])
def test_tree_search_finds_the_best_of_all_pairs(kind):
    random = np.random.default_rng(2)
    items, documents = (random.integers(0, 50, (n, 30)) * (random.random((n, 30)) < 0.2) for n in (23, 700))
    best = search.BestDocuments(items.astype(kind), 5)
    for start in range(0, 700, 300):
        best.search(documents[start:start + 300].astype(kind), np.arange(start, min(700, start + 300)))
    scores = items @ documents.T
    for place, item in enumerate(best.tree.order):
        order = np.lexsort((np.arange(700), -scores[item]))[:5]
        assert (best.scores[place] == scores[item][order]).all() and (best.ids[place] == order).all()

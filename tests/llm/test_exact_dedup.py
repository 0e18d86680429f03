import hashlib

import numpy as np
import pytest

from ridelake.llm import exact_dedup as ed


@pytest.mark.parametrize("values", [[0], [5, 6, 7, 2 ** 47], list(range(1000)), [1, 2 ** 48 - 1]])
def test_golomb_round_trip(values):
    assert ed.golomb_decode(ed.golomb_encode(np.array(values, np.int64))).tolist() == values


def test_matches_brute_force(spark, odd_texts, small):
    stored = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    texts = [(r.doc_id, r.text) for r in stored] + [(10_000 + i, t) for i, t in enumerate(odd_texts + ["long " * 40_000] * 3)]
    documents = spark.createDataFrame([(a, b, "clash") for a, b in texts], "doc_id long, text string, fingerprint string")
    groups = {}
    for doc_id, text in texts:
        groups.setdefault(text or "", []).append(doc_id)
    expected = sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                      for t, g in groups.items() for i in g)
    assert sorted(map(tuple, ed.mark_copies(documents.repartition(5)).collect())) == expected
    assert ed.without_copies(documents).count() == len(groups)


def test_null_ids_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    found = sorted((r.keep_id or 0, r.group_size, r.kept) for r in ed.mark_copies(rows).collect())
    assert found == [(0, 1, True), (1, 3, False), (1, 3, False), (1, 3, True)]
    assert ed.mark_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0

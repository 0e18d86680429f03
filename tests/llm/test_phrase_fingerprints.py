import hashlib
import random

import numpy as np

from ridelake.llm import phrase_fingerprints as pf


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(n))


def test_phrases_do_not_depend_on_offset():
    passage = words(1, 400).encode()
    names = []
    for before in (b"", b"x", words(2, 50).encode(), b"aaaaaaaaaaaaaa"):
        symbols = np.frombuffer(before + passage, np.uint8)
        borders = np.array([0, len(symbols)])
        for _ in range(pf.LEVELS):
            symbols, borders = pf.group_phrases(symbols, borders)
        names.append(set(symbols.tolist()))
    assert all(len(names[0] & other) > 0.9 * len(names[0]) for other in names)


def test_likeness_follows_common_share():
    a, b = words(3, 2000), words(4, 2000)
    whole, half, other = pf.fingerprints([a.encode(), (a[:len(a) // 2] + b[:len(b) // 2]).encode(), b.encode()])
    assert pf.likeness(whole, whole) == 1
    assert 0.25 < pf.likeness(whole, half) < 0.75
    assert pf.likeness(whole, other) < 0.1


def test_edited_texts_and_order(spark, odd_texts):
    rows = [(i * 3, t, "clash") for i, t in enumerate(odd_texts + [words(5, 30_000)])]
    found = {r.doc_id: r for r in pf.compare_neighbours(
        spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(4)).collect()}
    assert len(found) == len(rows)
    texts = [t or "" for _, t, _ in rows]
    for (doc_id, _, _), text, after in zip(rows, texts, texts[1:] + texts[:1]):
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        r = found[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.near_next == 1 or text != after
    assert found[3 * odd_texts.index("same text")].near_next == 1


def test_small_tables(spark):
    assert pf.compare_neighbours(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    one = pf.compare_neighbours(spark.createDataFrame([(1, "abc def")], "doc_id long, text string")).collect()
    assert len(one) == 1 and one[0].near_next == 1
    rows = spark.createDataFrame([(None, "a"), (None, "b"), (2, "c"), (2, None)], "doc_id long, text string")
    assert pf.compare_neighbours(rows).count() == 4

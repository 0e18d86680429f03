import random
from collections import Counter

import numpy as np
import pytest

from ridelake.llm import near_dedup as nd
from ridelake.llm.components import connected_components


def multiset(text):
    words = (text or "").split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def brute_classes(texts, least=nd.SIMILARITY):
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    sets = [multiset(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            both = sum((sets[i] | sets[j]).values())
            if (texts[i] or "") == (texts[j] or "") or both and sum((sets[i] & sets[j]).values()) >= least * both:
                root[find(i)] = find(j)
    classes = {}
    for i in range(len(texts)):
        classes.setdefault(find(i), []).append(i)
    return {i: max(c) for c in classes.values() for i in c}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("seed, block_texts", [(1, 1000), (2, 3)])
def test_classes_match_brute_force(spark, odd_texts, seed, block_texts):
    rng = random.Random(seed)
    texts = list(odd_texts) + ["of of of " * 100, "of of of " * 101, "long " * 30_000]
    for _ in range(25):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randint(30, 300))]
        texts += [edited(rng, words, rng.choice([0, 0, 1, 2, 3, 5])) for _ in range(rng.randint(1, 12))]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, text_key string")
    found = {r.doc_id: r.class_id for r in nd.near_classes(rows.repartition(3), block_texts=block_texts).collect()}
    assert found == brute_classes(texts)
    assert nd.without_near_copies(rows).count() == len(set(found.values()))


def test_agreement_estimates_weighted_similarity():
    rng = np.random.default_rng(0)
    weights = rng.integers(1, 40, (2, 60)) * (rng.random((2, 60)) < 0.8)
    expected = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    agree = []
    for trial in range(60):
        names = rng.integers(0, 1 << 52, 60).astype(np.uint64)
        text = np.repeat([0, 1], 60)
        keep = weights.reshape(-1) > 0
        a, b = nd.signatures(text[keep], np.tile(names, 2)[keep], weights.reshape(-1)[keep].astype(float), 2)
        agree.append((a == b).mean())
    assert np.mean(agree) == pytest.approx(expected, abs=0.03)


def test_components(spark):
    rng = random.Random(4)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(1, 5), (5, 1), (7, 7), (None, 3)]
    pairs += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    root = {}
    for a, b in pairs * 200:
        if a is not None and b is not None:
            root[a] = root[b] = min(root.get(a, a), root.get(b, b))
    assert found == {n: r for n, r in root.items() if n != r}


def test_empty_table_and_null_ids(spark):
    assert nd.near_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (3, "a b"), (None, None)], "doc_id long, text string")
    assert sorted((r.class_id or 0, r.class_size) for r in nd.near_classes(rows).collect()) == [(0, 1), (3, 2), (3, 2)]

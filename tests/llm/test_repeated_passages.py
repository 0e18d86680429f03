import random
from collections import Counter

import pytest

from ridelake.llm import repeated_passages as rp


def brute(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + rp.LENGTH] for d in data for i in range(len(d) - rp.LENGTH + 1))
    found = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - rp.LENGTH + 1):
            if seen[d[i:i + rp.LENGTH]] > 1:
                gone[i:i + rp.LENGTH] = b"\1" * rp.LENGTH
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return found


def check(spark, texts, parts=3, **options):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, text_key string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
             for r in rp.without_repeats(rows.repartition(parts), **options).collect()}
    assert [found[i] for i in range(len(texts))] == brute(texts)


def prose(rng, n):
    return " ".join("".join(rng.choices("etaoinsé", k=rng.randint(1, 8))) for _ in range(n))


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_copies_and_edits(spark, odd_texts, seed):
    rng = random.Random(seed)
    passages = [prose(rng, 80) for _ in range(4)]
    texts = [prose(rng, rng.randint(0, 150)) + rng.choice(passages)[rng.randint(0, 90):] + prose(rng, rng.randint(0, 90))
             for _ in range(60)]
    copied = prose(rng, 300)
    edited = [copied[:k] + "#" + copied[k + 1:] for k in (10, 199, 200, 201, 700)]
    loops = ["ha " * 66 + "hb", "ha " * 67, "ha " * 300 + prose(rng, 50), "x" * 199, "x" * 200, "y" * 201, "ab" * 2000]
    check(spark, texts + [copied, copied] + edited + loops + odd_texts)


def test_one_passage_in_all_texts(spark):
    rng = random.Random(3)
    passage = prose(rng, 70)
    texts = [prose(rng, 20) + passage + prose(rng, 20) for _ in range(400)]
    check(spark, texts, parts=8)
    check(spark, texts, parts=8, anchor_stretches=30)  # spread over buckets


def test_empty_table_and_stored_documents(spark, small):
    assert rp.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    check(spark, [r.text for r in spark.read.parquet(f"{small}/documents.parquet").orderBy("doc_id").collect()])

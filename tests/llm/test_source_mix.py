import re

import pytest

from ridelake.llm import source_mix as sm


def test_targets_stop_at_twice_a_source():
    targets = sm.mix_targets({"b": 100, "a": 10, None: 50, "c": 40})
    assert targets["a"] == 20  # weight 5, but small
    assert sum(targets.values()) == pytest.approx(300)
    assert all(targets[s] <= 2 * n for s, n in {"b": 100, "a": 10, None: 50, "c": 40}.items())
    assert list(targets) == ["a", "b", "c", None]
    assert sm.mix_targets({"a": 0}) == {"a": 0}


@pytest.mark.parametrize("block", [3, 64])
def test_taken_words_meet_targets(spark, odd_texts, block):
    texts = [(i, t, s, "clash") for i, t in enumerate(odd_texts * 6) for s in ["x"]]
    rows = [(i, t, [None, "big", "big", "small", "é"][i % 5], c) for i, t, s, c in texts] + [(None, None, None, None)]
    found = sm.document_shares(spark.createDataFrame(rows, "doc_id long, text string, source string, slot string"),
                               block_words=block).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _, _ in rows}
    assert {r.doc_id: r["size"] for r in found} == sizes and len(found) == len(rows)
    assert all(r.taken <= 2 * r["size"] for r in found)
    by_source = {}
    for r in found:
        by_source.setdefault((r.source_size, r.target), []).append(r.taken)
    for (_, target), taken in by_source.items():
        assert sum(taken) == round(target)


def test_schedule_is_even_and_repeatable(spark):
    rows = [(i, "w " * (50 + i % 40), "abc"[i % 3]) for i in range(900)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixes = [sorted(sm.source_mix(documents, block_words=100)[1].collect()) for _ in range(2)]
    assert mixes[0] == mixes[1]
    slots = max(r.slot for r in mixes[0])
    half = [r for r in mixes[0] if r.slot < slots / 2]
    for source in range(3):
        all_, early = (sum(r.words for r in m if r.source_no == source) for m in (mixes[0], half))
        assert early == pytest.approx(all_ / 2, rel=0.05)


def test_empty_table(spark):
    assert sm.document_shares(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_documents_repeat_as_often_as_taken(spark):
    documents = spark.createDataFrame([(i, "a b c", "s") for i in range(100)], "doc_id long, text string, source string")
    assert sm.mixed_documents(documents).count() == pytest.approx(150, abs=2)

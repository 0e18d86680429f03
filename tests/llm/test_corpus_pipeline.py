from collections import Counter

import corpus_pipeline as cp
from ridelake.llm import exact_dedup, near_dedup, source_mix

LONG = " ".join(f"word{i}" for i in range(200))
#: Null, repeated and shared ids; the last two rows of LONG differ in one word.
ROWS = [(None, "no id, one", "s"), (None, "no id, two", "s"), (1, "equal rows", "s"), (1, "equal rows", "s"),
        (2, "shared id, a copy", "s"), (3, "shared id, a copy", "s"), (2, "shared id, another text", "s"),
        (None, "copies without id", "s"), (None, "copies without id", "t"),
        (None, LONG, "s"), (None, LONG + " end", "s"), (4, None, None)]


def test_stages_keep_columns_and_take_effect(spark, test_data_dir):
    data = f"{test_data_dir}/sf0.01"
    documents, counts = spark.read.parquet(f"{data}/documents.parquet"), []
    columns = documents.columns
    for name, stage in cp.STAGES[:-1]:
        counts.append(documents.count())
        documents = stage(spark, documents, data).checkpoint()
        assert documents.columns == columns, name
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0.7 * counts[0]


def test_run_encodes_the_mix(spark, odd):
    found = cp.run(spark, odd)
    assert found.count() > 0 and found.where("not restored").count() == 0


def test_copies_go_whatever_the_ids(spark):
    documents = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    exact = [tuple(r) for r in exact_dedup.without_copies(documents).collect()]
    assert Counter(r[1] for r in exact) == Counter({r[1] for r in ROWS})
    assert set(exact) <= set(ROWS) and (3, "shared id, a copy", "s") in exact
    near = [tuple(r) for r in near_dedup.without_near_copies(documents).collect()]
    assert Counter((r[1] or "").removesuffix(" end") for r in near) == Counter({(r[1] or "").removesuffix(" end") for r in ROWS})
    assert set(near) <= set(ROWS) and (3, "shared id, a copy", "s") in near


def test_mix_takes_documents_whatever_their_ids(spark):
    documents = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    mixed = source_mix.mixed_documents(documents, share=2.0, block_words=1)  # every document twice
    assert Counter(map(tuple, mixed.collect())) == Counter([r for r in ROWS if r[1]] * 2)


def test_stages_take_any_column_names_and_an_empty_table(spark, tmp_path):
    names = ["size", "score", "hits", "_row", "_equal", "own", "_columns"]
    schema = "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names)
    # Labels and an insult made up for the test.
    labels = [(i, i % 2) for i in range(40)]
    rows = [(i, f"{'moron' if i % 2 else 'friend'} number {i} and {i * i} more {i + 7}", "s", *range(7)) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for given in (rows, []):
        documents = spark.createDataFrame(given, schema)
        for name, stage in cp.STAGES[:-1]:
            documents = stage(spark, documents, str(tmp_path)).checkpoint()
            assert documents.columns == ["doc_id", "text", "source", *names], name
        assert documents.isEmpty() == (not given) and all(tuple(r)[3:] == tuple(range(7)) for r in documents.collect())
        assert cp.encode(spark, documents, str(tmp_path)).isEmpty() == (not given)

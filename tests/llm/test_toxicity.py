from pyspark.sql import functions as F

from ridelake.llm import toxicity as tx

MODEL = tx.ToxicityModel({"idiot": 5.0, "trash": 4.0}, ("trash can",), (-3.0, 2.0, 0.0))


def scores(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.score for r in tx.score_toxicity(rows, MODEL).orderBy("doc_id").collect()]


def test_disguises_word_starts_and_exceptions(spark):
    # Insults made up for the test, some disguised by digits or look-alike letters.
    plain, digits, cyrillic, inside, excused, none, null, empty = scores(spark, [
        "an idiot", "an 1d10t", "an idiоt", "anidiot x", "the trash can", "a nice day", None, ""])
    assert plain > 0.5 and abs(plain - digits) < 1e-9 and abs(plain - cyrillic) < 1e-9
    assert inside == excused == none == null == empty < 0.5


def test_long_text_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, "word " * 50_000 + "idiot", 7, "x")], "doc_id long, text string, score int, size string")
    row = tx.score_toxicity(rows, MODEL).first()
    assert row.score > 0.5 and row.predicted == 1


def test_without_usable_labels(spark):
    texts = spark.createDataFrame([(1, "idiot"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, None)], [(1, 1)]):
        model = tx.learn_toxicity(texts, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert tx.score_toxicity(texts, model).where("predicted = 1").count() == 0


def test_held_out_accuracy(spark, test_data_dir):
    data = f"{test_data_dir}/sf0.1"
    found = tx.document_toxicity(spark, data).join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in
              found.where("held_out and toxic is not null").groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] / (counts[1, 1] + counts.get((1, 0), 0)) > 0.85
    assert counts.get((0, 1), 0) / counts[0, 0] < 0.01


def test_very_long_text_full_of_excused_phrases(spark):
    text = "trash can " * 200_000
    rows = spark.createDataFrame([(1, text), (2, text + "trash")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in tx.score_toxicity(rows, MODEL).collect()}
    assert found[1] < 0.5 < found[2]


def test_own_columns_survive_and_an_empty_table_stays_empty(spark):
    schema = "doc_id long, text string, score string, size int, hits int, own int, folded int"
    rows = spark.createDataFrame([(1, "idiot", "a", 1, 2, 3, 4), (2, "fine", "b", 5, 6, 7, 8)], schema)
    assert [tuple(r) for r in tx.without_toxic(rows, MODEL).collect()] == [(2, "fine", "b", 5, 6, 7, 8)]
    assert tx.score_toxicity(rows.limit(0), MODEL).collect() == []

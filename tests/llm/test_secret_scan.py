import random
import re

import numpy as np
from pyspark.sql import functions as F

from ridelake.llm import secret_scan as ss


def brute(text):
    """The rules as they are defined, one by one."""
    found = []
    for number, (_, pattern, group, least) in enumerate(ss.RULES):
        found += [(m.start(), number, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found)


# All keys and passwords in this file are made up for the test.
SAMPLES = ['password = "abc123XYZ"', "Token:short", "x" * 30 + "AKIA" + "Z9" * 9, "é" * 5 + "0123456789abcdef" * 3,
           "secret=token=abcdefgh", "api_key: 'aa' apikey=\"1234567\"", "AKIA short", None, ""]


def test_rules_match_their_definition(odd_texts):
    rng = random.Random(1)
    noise = ["".join(rng.choices("abcdef0123 AKI=:token", k=200)) for _ in range(300)]
    for text in [*SAMPLES, *odd_texts, *noise]:
        assert ss.rule_findings(text or "") == brute(text or "")


def test_scan_keeps_rows_and_columns(spark, odd_texts):
    rows = [(i, t, "clash") for i, t in enumerate(SAMPLES + odd_texts + ["word " * 100_000 + SAMPLES[0]])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    untrained = ss.train([], np.empty(0, bool))
    found = {r.doc_id: r for r in ss.find_secrets(documents, untrained).collect()}
    assert {i: ss.as_text(brute(t or "")) for i, t, _ in rows} == {i: r.spans for i, r in found.items()}


def test_network_finds_held_out_secrets():
    rng = random.Random(2)
    secret = lambda: "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGH0123456789", k=30))
    harmless = lambda: rng.choice([f"mail{rng.randint(0, 99)}.example.com", str(rng.randint(10 ** 15, 10 ** 16)),
                                   f"chapter-{rng.randint(1, 99)}-of-the-long-book"])
    rows = [("login " + make(), make is secret) for make in [secret, harmless] * 600]
    windows, labels = [ss.window(t, 6) for t, _ in rows], np.array([y for _, y in rows])
    network = ss.train(windows[:800], labels[:800])
    found = network.scores(windows[800:]) >= network.threshold
    assert found[labels[800:]].mean() > 0.95 and found[~labels[800:]].mean() < 0.05


def test_short_and_long_tokens_are_read_whole(spark):
    texts = ["pwd: Xk9-hunter2", "pwd=Xk9-hunter2", "the key 'qwertz' fits", "x" * 130 + "Q7" + "x" * 130 + " is the login"]
    tokens = ["Xk9-hunter2", "Xk9-hunter2", "qwertz", texts[3].split()[0]]
    for text, token in zip(texts, tokens):
        (start, end, known), = ss.candidates(text, ss.rule_findings(text))
        assert text[start:end] == token and not known
        shown = ss.windows_of(text, start, end)
        assert all(any(text[i:i + 5] in w for w in shown) for i in range(len(text) - 4))
    # A network that looks for "Q7" only.
    kernel = np.zeros((ss.WIDTH, 128, ss.FILTERS))
    kernel[0, ord("Q")] = kernel[1, ord("7")] = 1
    network = ss.SecretNetwork(kernel, np.full(ss.FILTERS, -1.5), np.append(np.ones(ss.FILTERS), -6.0), threshold=0.5)
    found = ss.find_secrets(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), network)
    assert {r.doc_id: r.spans for r in found.collect()} == {0: "", 1: "", 2: "", 3: "network:0:262"}


def test_threshold_follows_recall_alone():
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab", k=20)) for _ in range(600)]  # secrets look like the rest
    labels = np.array([rng.random() < 0.1 for _ in texts])
    windows = [ss.window(t, 0) for t in texts]
    network = ss.train(windows, labels, epochs=1)
    assert network.threshold < 0.5 and (network.scores(windows)[labels] >= network.threshold).mean() > 0.9


def test_network_learns_from_every_document(spark, monkeypatch):
    """Secrets are found and learned wherever they are in a large table, by several tasks."""
    monkeypatch.setattr(ss, "TASK_WINDOWS", 5_000)
    key = F.translate(F.sha2(F.col("doc_id").cast("string"), 256), "abcdef", "QxWyZk")  # made up for the test
    documents = spark.range(30_000).withColumnRenamed("id", "doc_id").withColumn("text", F.when(
        F.xxhash64("doc_id") > 8 * 10 ** 18, F.concat(F.lit("token="), key)).otherwise(
        F.concat(F.lit("see mail"), "doc_id", F.lit(".example.com/page"))))
    network = ss.learn_secrets(documents, epochs=4)
    texts = [f"login Q7xW{i}yZ0k4QxQ1yW9ZkkQ" for i in range(100)] + [f"see mail{i}.example.com/page" for i in range(100)]
    found = network.scores([ss.window(t, t.index(" ") + 1) for t in texts]) >= network.threshold
    assert found[:100].mean() > 0.9 and found[100:].mean() < 0.1


def test_all_documents(spark, test_data_dir):
    data = f"{test_data_dir}/sf0.01"
    found = ss.document_secrets(spark, data)
    assert found.count() == spark.read.parquet(f"{data}/documents.parquet").count()
    assert found.where("n_assign + n_access + n_hex > 0").count() > 0

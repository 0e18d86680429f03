"""Toxicity scores from a weighted lexicon that is matched after undoing disguises.

Texts are lower-cased, look-alike letters and digits are folded to plain letters, and an
Aho-Corasick automaton finds every lexicon term that begins a word. The summed weights of the
terms, normalised by text length, give a probability. Hits inside an exception phrase ("trash
can") do not count.

The lexicon is learned: word beginnings that labelled toxic texts use far more often than clean
ones. Learning reads at most ``max_rows`` labelled rows of each class; scoring reads every
whole text. Labels, languages, sources and ids never enter a score.

Null and empty texts score like texts without a hit. Unlabelled rows and null labels are left
out of learning; without labelled rows of both classes every score is 0. Repeated rows are
scored each; other columns are passed through by ``score_toxicity``, which replaces its own
``score`` and ``predicted``.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ridelake.llm.whole_rows import whole_row

#: Look-alike signs and the letters they stand for: digits and signs, Cyrillic, Greek, full width.
LOOKALIKES = "013457@$!|" + "аеорсухіѕјԁ" + "αοερνικτ" + "ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ"
PLAIN = "oieastasil" + "aeopcyxisjd" + "aoepvikt" + "abcdefghijklmnopqrstuvwxyz"
#: Harmless phrases that hold words of many toxicity lexicons.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "clownfish", "stupid question", "sore loser")
#: Labelled rows of each class that learning reads at most.
MAX_ROWS = 4_000
#: Lengths of the word beginnings that may become terms.
TERM_LENGTHS = range(4, 11)
MAX_TERMS = 2_000


class ToxicityModel(NamedTuple):
    weights: dict[str, float]
    exceptions: tuple[str, ...]
    coefficients: tuple[float, float, float]


def folded(text: Column) -> Column:
    """The text in lower case with look-alike signs replaced; null becomes empty."""
    return F.translate(F.lower(F.coalesce(text, F.lit(""))), LOOKALIKES, PLAIN)


def features(hits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Model inputs: a constant, the summed weights, and the weights per 1,000 characters."""
    return np.stack([np.ones(len(hits)), np.log1p(hits), np.log1p(1000 * hits / (sizes + 200))], 1)


def _matcher(weights: dict[str, float], exceptions: Sequence[str]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for term, weight in [*weights.items(), *((x, None) for x in exceptions)]:
        automaton.add_word(term, (len(term), weight))
    if len(automaton):
        automaton.make_automaton()

    def weigh(text: str) -> float:
        if not len(automaton):
            return 0.0
        found, excused = [], []
        for end, (size, weight) in automaton.iter(text):
            start = end - size + 1
            if weight is None:
                excused.append((start, end))
            elif not start or not text[start - 1].isalpha():
                found.append((start, weight))
        excused.sort()
        starts, ends = [a for a, _ in excused], list(accumulate((b for _, b in excused), max))
        # Of the phrases that begin by then, the one that reaches farthest decides.
        return sum(w for at, w in found if not (i := bisect_right(starts, at)) or ends[i - 1] < at)

    return weigh


def _weighed(texts: DataFrame, weights: dict[str, float], exceptions: Sequence[str]) -> DataFrame:
    """``texts`` with column ``hits``, the summed weights in column ``folded``, which goes."""
    fields = [f for f in texts.schema.fields if f.name != "folded"]

    def weigh_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weigh = _matcher(weights, exceptions)
        for batch in batches:
            hits = pa.array([weigh(t.as_py()) for t in batch.column("folded")], pa.float64())
            kept = [batch.column(f.name) for f in fields]
            yield pa.RecordBatch.from_arrays([*kept, hits], [*(f.name for f in fields), "hits"])

    return texts.mapInArrow(weigh_batches, StructType([*fields, StructField("hits", DoubleType())]))


def _terms(rows: DataFrame) -> dict[str, float]:
    """Weighted word beginnings, from the number of texts of each class that use a word."""
    words = (rows.select("toxic", F.explode(F.array_distinct(F.split("folded", r"[^\p{L}]+"))).alias("word"))
             .groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    totals = words.agg(F.sum("bad"), F.sum("good")).first()
    beginnings = [F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in TERM_LENGTHS]
    ratio = ((F.col("bad") + 0.5) / (totals[0] or 1)) / ((F.col("good") + 0.5) / (totals[1] or 1))
    terms = (words.select("bad", "good", F.explode(F.array_distinct(F.array(*beginnings))).alias("term"))
             .where("term is not null").groupBy("term")
             .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
             .withColumn("weight", F.log(ratio)).where("bad >= 5 and weight > 2.5")
             .orderBy(F.desc(F.col("bad") * F.col("weight")), F.desc(F.length("term")), "term")
             .limit(MAX_TERMS).collect())
    chosen: dict[str, float] = {}
    for row in terms:  # of beginnings that continue each other, the strongest one stays
        if not any(row.term.startswith(x) or x.startswith(row.term) for x in chosen):
            chosen[row.term] = row.weight
    return chosen


def _fit(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton's method."""
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        grad = x.T @ (y - p) - ridge * beta
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta)), grad)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def learn_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS,
                   exceptions: Sequence[str] = EXCEPTIONS) -> ToxicityModel:
    """Learn terms and score from documents (``doc_id``, ``text``) with labels (``doc_id``, ``toxic``).

    Of each class, the ``max_rows`` rows with the smallest hashes of their ids are read.
    """
    labelled = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = labelled.groupBy("toxic").count().collect()
    n = {row.toxic: row["count"] for row in share}
    picked = None
    for kind in (0, 1):
        rows = labelled.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
        picked = rows if picked is None else picked.union(rows)
    rows = (documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("toxic", folded(F.col("text")).alias("folded")).checkpoint())
    weights = _terms(rows) if len(n) == 2 else {}
    if not weights:
        return ToxicityModel({}, tuple(exceptions), (-20.0, 0.0, 0.0))
    sample = _weighed(rows.withColumn("size", F.length("folded")), weights, exceptions).toPandas()
    y = sample.toxic.to_numpy(float)
    beta = _fit(features(sample.hits.to_numpy(), sample["size"].to_numpy()), y)
    # Both classes were read alike; the constant gives the classes their true shares again.
    seen = max(y.sum(), 1) / max(len(y) - y.sum(), 1)
    beta[0] += math.log(n[1] / n[0]) - math.log(seen)
    return ToxicityModel(weights, tuple(exceptions), tuple(beta.tolist()))


def _scored(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each whole row as ``own``, with its ``score``."""
    texts = documents.select(whole_row(documents).alias("own"), folded(F.col("text")).alias("folded"))
    found = _weighed(texts.withColumn("size", F.length("folded")), model.weights, model.exceptions)
    constant, total, dense = model.coefficients
    logit = (constant + total * F.log1p("hits")
             + dense * F.log1p(1000 * F.col("hits") / (F.col("size") + 200)))
    return found.select("own", (1 / (1 + F.exp(-logit))).alias("score"))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5)."""
    own = [F.col("own")[c].alias(c) for c in documents.columns if c not in ("score", "predicted")]
    return _scored(documents, model).select(*own, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below 0.5, with the columns they had."""
    return _scored(documents, model).where("score < 0.5").select("own.*")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, so that scores can be judged on it."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model learned from labelled documents not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = learn_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))
    texts = documents.withColumn("held_out", held_out(F.col("doc_id")))
    return score_toxicity(texts, model).select("doc_id", "held_out", "score", "predicted")

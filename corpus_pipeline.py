"""Clean, mix and encode a text corpus: five stages, each written and read again as Parquet.

``run(spark, data_dir)`` takes the folder that holds ``documents.parquet`` and
``labels.parquet`` and returns the ids of the pieces of every document of the final mix. Each stage is a function
of (spark, documents, data_dir); all but the last return the columns of the documents they get, whatever
their names.

Ids may be null, repeated or shared, and a null text counts as empty. Of fully equal rows one stays.
The mix takes no documents without words. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ridelake.llm import exact_dedup, near_dedup, piece_lattice, source_mix, toxicity
from ridelake.session import new_work_dir


def drop_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a model learned from the labelled ones takes for toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.learn_toxicity(documents, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return toxicity.without_toxic(documents, model)


def drop_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of all documents with equal texts."""
    return exact_dedup.without_copies(documents)


def drop_near_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-equal texts."""
    return near_dedup.without_near_copies(documents)


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return source_mix.mixed_documents(documents)


def encode(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Encode the mix into piece ids."""
    return piece_lattice.encode_documents(documents)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    work_dir = new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work_dir}/{number}"
        stage(spark, documents, data_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents

"""Exact deduplication by exchanging Golomb-coded fingerprints instead of texts.

1. Every task hashes its texts, sorts the distinct fingerprints and sends each owner (a range
   of fingerprints) its share as Golomb-Rice coded gaps.
2. An owner merges what it gets and answers each sender with a bitmap of the fingerprints that
   another sender has too.
3. Only texts with such a fingerprint, or one repeated within a task, are shuffled, and
   compared byte by byte.

A fingerprint shared by different texts thus costs a little work but no document. Null texts
count as empty. Of equal texts the row with the greatest ``doc_id`` stays; null ids come last.
Rows that share the greatest id are all marked as kept, but ``without_copies`` returns only one.
Other columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ridelake.llm.whole_rows import repeat_rows, with_row_key

#: Bits of a fingerprint. Of n texts, about n / 2**48 of the distinct ones are compared in vain.
FINGERPRINT_BITS = 48
#: log2 of the bits of the filter in front of the comparison: 8 MB, however many texts there are.
FILTER_BITS = 26


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted distinct non-negative integers as Golomb-Rice coded gaps."""
    gaps = np.diff(values, prepend=0).astype(np.uint64)
    rice = max(0, int(gaps.mean()).bit_length() - 1) if len(gaps) else 0
    quotients = (gaps >> np.uint64(rice)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    rests = (gaps[:, None] >> np.arange(rice, dtype=np.uint64)).astype(np.uint8) & 1
    head = np.array([len(values), rice, len(unary)], "<u4").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rests).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The integers of ``golomb_encode``."""
    count, rice, size = (int(x) for x in np.frombuffer(code, "<u4", 3))
    middle = 12 + -(-size // 8)
    unary = np.unpackbits(np.frombuffer(code, np.uint8, middle - 12, 12), count=size)
    quotients = np.diff(np.flatnonzero(unary), prepend=-1).astype(np.uint64) - np.uint64(1)
    rests = np.unpackbits(np.frombuffer(code, np.uint8, offset=middle), count=count * rice)
    rests = rests.reshape(count, rice).astype(np.uint64) << np.arange(rice, dtype=np.uint64)
    return np.cumsum((quotients << np.uint64(rice)) + rests.sum(1, dtype=np.uint64)).astype(np.int64)


def _sender(owners: int):
    width = -(-(1 << FINGERPRINT_BITS) // owners)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b.column("fingerprint").to_numpy() for b in batches]
        if not held:
            return
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        borders = np.searchsorted(values, np.arange(owners + 1) * width)
        rows = [(owner, golomb_encode(values[a:b] - owner * width), np.packbits(counts[a:b] > 1).tobytes())
                for owner, (a, b) in enumerate(zip(borders[:-1], borders[1:])) if a < b]
        owner, codes, repeats = zip(*rows)
        sender = np.full(len(rows), TaskContext.get().partitionId())
        yield pa.RecordBatch.from_arrays(
            [pa.array(sender, pa.int64()), pa.array(owner, pa.int64()), pa.array(codes, pa.binary()),
             pa.array(repeats, pa.binary())], ["sender", "owner", "codes", "repeats"])

    return send


def _answer(sent: pd.DataFrame) -> pd.DataFrame:
    """An owner's answer to its senders: which of their fingerprints another sender has too."""
    each = [golomb_decode(code) for code in sent.codes]
    values, counts = np.unique(np.concatenate(each), return_counts=True)
    shared = values[counts > 1]
    return pd.DataFrame({"sender": sent.sender, "owner": sent.owner,
                         "shared": [np.packbits(np.isin(x, shared)).tobytes() for x in each]})


def _suspects(owners: int):
    width = -(-(1 << FINGERPRINT_BITS) // owners)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owner, codes, repeats, shared in zip(*(batch.column(c).to_pylist() for c in
                                                       ("owner", "codes", "repeats", "shared"))):
                values = golomb_decode(codes)
                marks = np.frombuffer(repeats, np.uint8) | np.frombuffer(shared, np.uint8)
                found = values[np.unpackbits(marks, count=len(values)).astype(bool)] + owner * width
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["fingerprint"])

    return read


def shared_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The distinct values of ``fingerprint`` (long, below 2**48) that occur more than once."""
    spark = fingerprints.sparkSession
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent = fingerprints.mapInArrow(
        _sender(owners), "sender long, owner long, codes binary, repeats binary").checkpoint()
    answers = sent.select("sender", "owner", "codes").groupBy("owner").applyInPandas(
        _answer, "sender long, owner long, shared binary")
    return (sent.join(answers, ["sender", "owner"])
            .mapInArrow(_suspects(owners), "fingerprint long").distinct())


def probably_in(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in ``keys``, and a few others, without shuffling ``rows``.

    A hashed bitmap of fixed size is broadcast. With very many keys it lets more rows through.
    """
    place = F.pmod(F.xxhash64(key), F.lit(1 << FILTER_BITS))
    bits = (keys.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")))
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_position div 8 as int) + 1, 1)")), 16, 10).cast("int")
    return (rows.withColumns({"_bucket": F.bitmap_bucket_number(place), "_position": position})
            .join(F.broadcast(bits), "_bucket")
            .where(F.expr("_bits is not null") & (F.getbit(byte, (F.col("_position") % 8).cast("int")) == 1))
            .drop("_bucket", "_position", "_bits"))


def fingerprint(text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - FINGERPRINT_BITS)


def copy_groups(documents: DataFrame) -> DataFrame:
    """Texts that occur more than once: ``text_sha256``, ``keep_id`` and ``group_size``."""
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", text.alias("text"), fingerprint(text).alias("fingerprint"))
    shared = shared_fingerprints(texts.select("fingerprint")).checkpoint()
    return (probably_in(texts, "fingerprint", shared).join(shared, "fingerprint")
            .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
            .where("group_size > 1")
            .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))


def mark_copies(documents: DataFrame) -> DataFrame:
    """One row per document: which row of its group stays, and whether this is it."""
    digests = documents.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    found = digests.join(copy_groups(documents), "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def without_copies(documents: DataFrame) -> DataFrame:
    """One document of each text, with the greatest ``doc_id``. Ids may be null, repeated or shared."""
    keyed = with_row_key(documents, "doc_id", "text")
    marked = mark_copies(keyed.select(F.struct("doc_id", "_row").alias("doc_id"), "text"))
    return repeat_rows(keyed, marked.groupBy(F.col("doc_id._row").alias("_row")).agg(
        F.count("*").alias("_equal"), F.max(F.col("kept").cast("int")).alias("_times")))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact copies among all documents."""
    return mark_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))

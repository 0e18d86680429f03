"""Document fingerprints from locally consistent parsing.

A text's bytes are grouped into phrases, those into longer phrases, and so on. Where a phrase
ends is decided by deterministic coin tossing: each symbol is compared with its left neighbour
and keeps only the place and value of the lowest bit in which they differ; after a few
repetitions the labels are tiny, neighbours still differ, and a phrase begins at each local
maximum. A phrase's name is a hash of its symbols. All this looks at a few neighbours only, so
equal passages get equal phrase names inside, wherever they stand.

The fingerprint holds the smallest hashes of the phrase names of one level, and the likeness of
two fingerprints estimates which share of their phrases the texts have in common (0 to 1).
Null counts as empty; an empty text has an empty fingerprint, which is like other empty ones.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Characters of text handled at once in a Python worker.
BLOCK_CHARS = 1 << 20
#: Hashes in a fingerprint.
SKETCH = 48
#: Levels of phrases; one of the last level has about 30 bytes.
LEVELS = 3
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64))


def toss_coins(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Small labels that differ between neighbours, given that the symbols do.

    ``first`` marks the places where texts begin; they have no left neighbour.
    """
    labels = symbols
    for _ in range(4):  # 64 bits, then up to 128, 14, 8 and 6 labels
        left = np.empty_like(labels)
        left[1:] = labels[:-1]
        left[first] = ~labels[first]
        differing = labels ^ left
        lowest = differing & (~differing + differing.dtype.type(1))
        place = np.bitwise_count(lowest - lowest.dtype.type(1)).astype(np.uint8)
        labels = 2 * place + ((labels & lowest) != 0)
    return labels


@functools.cache
def powers_of(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the multiplier, and those of its inverse."""
    inverse = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, x)])) for x in (MULTIPLIER, inverse))


def group_phrases(symbols: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of all texts, and where each text's phrases begin and end.

    ``symbols`` are bytes, or the names of shorter phrases as unsigned 64-bit integers.
    """
    # A run of one symbol counts as one, so that neighbours differ.
    starts = np.empty(len(symbols), bool)
    starts[1:] = symbols[1:] != symbols[:-1]
    starts[borders[:-1]] = True
    at = np.flatnonzero(starts)
    runs, borders = symbols[at], np.searchsorted(at, borders)
    labels = toss_coins(runs, borders[:-1])
    begins = np.zeros(len(runs), bool)
    begins[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    begins[borders[1:] - 1] = False  # a text's last symbol has no right neighbour
    begins[borders[:-1]] = True
    hashes = BYTE_HASHES[runs] if runs.dtype == np.uint8 else mixed(runs)
    lengths = np.diff(at, append=len(symbols))
    long = np.flatnonzero(lengths > 1)
    hashes[long] = mixed(hashes[long] + lengths[long].astype(np.uint64) * MULTIPLIER)
    at = np.flatnonzero(begins)
    powers, inverses = powers_of(1 << (len(runs) - 1).bit_length())
    names = np.add.reduceat(hashes * powers[:len(runs)], at) * inverses[at]
    return mixed(names), np.searchsorted(at, borders)


def fingerprints(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted smallest phrase hashes of each text."""
    sizes = np.array([len(t) for t in texts])
    full = np.flatnonzero(sizes)
    found = [np.empty(0, np.uint32)] * len(texts)
    if len(full):
        symbols = np.frombuffer(b"".join(texts), np.uint8)
        borders = np.concatenate([[0], np.cumsum(sizes[full])])
        for _ in range(LEVELS):
            symbols, borders = group_phrases(symbols, borders)
        names = (symbols >> np.uint64(32)).astype(np.uint32)
        for i, a, b in zip(full.tolist(), borders[:-1].tolist(), borders[1:].tolist()):
            found[i] = np.unique(names[a:b])[:SKETCH]
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of phrases that two texts have in common."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    one, other = set(a.tolist()), set(b.tolist())
    smallest = sorted(one | other)
    if max(len(a), len(b)) >= SKETCH:
        smallest = smallest[:SKETCH]
    common = len(one & other & set(smallest))
    return 2 * common / (len(smallest) + common)


def as_text(fingerprint: np.ndarray) -> str:
    return fingerprint.astype(">u4").tobytes().hex()


def _compare(rows: list[tuple[int, str, str]]) -> pa.RecordBatch:
    """Rows of (doc_id, text, text of the next document)."""
    edited = [text[:len(text) - len(text) // 2] + after[:len(text) // 2] for _, text, after in rows]
    # The next document's fingerprint is made once: it is the next row's own, but for the last.
    own = fingerprints([t.encode() for _, t, _ in rows] + [rows[-1][2].encode()])
    changed = fingerprints([t.encode() for t in edited])
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array([r[0] for r in rows], pa.int64()), "n_chars": pa.array([len(r[1]) for r in rows], pa.int64()),
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": [as_text(x) for x in own[:-1]], "edited_fingerprint": [as_text(x) for x in changed],
        "near_edited": [likeness(a, b) for a, b in zip(own, changed)],
        "near_next": [likeness(a, b) for a, b in zip(own, own[1:])]})


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each range's rows come in order, the first document of the next range last."""
    before, held, size = None, [], 0
    for batch in batches:
        for part, tail, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("part", "tail", "doc_id", "text"))):
            if before and before[0] == part:
                held.append((before[1], before[2], text))
                size += len(text)
            if held and (size > BLOCK_CHARS or tail):
                yield _compare(held)
                held, size = [], 0
            before = None if tail else (part, doc_id, text)


def compare_neighbours(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text, and of the text with its second half taken from the next one.

    The next document is the one with the next greater ``doc_id`` (null first, ties by text), and
    the first after the last. Columns: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness of
    the fingerprint to those of the edited text and of the next document. A null ``doc_id``
    comes back as null, other columns are ignored, an empty table gives an empty result.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    found = texts.agg(F.percentile_approx("doc_id", shares, 100 * parts).alias("cuts"),
                      F.min("doc_id").alias("low"), F.count_if(F.col("doc_id").isNull()).alias("nulls")).first()
    cuts = np.array(sorted({c for c in found.cuts or [] if c > found.low}), np.int64)

    @F.pandas_udf("int")
    def part_of(doc_id: pd.Series) -> pd.Series:
        known = doc_id.fillna(np.iinfo(np.int64).min).astype(np.int64)
        return pd.Series(np.searchsorted(cuts, known, side="right").astype(np.int32))

    rows = texts.withColumns({"part": part_of("doc_id"), "tail": F.lit(False)})
    # Each range ends with the first document of the next one, the last range with the very first.
    ends = [(cut, i) for i, cut in enumerate(cuts.tolist())] + [(None if found.nulls else found.low, len(cuts))]
    tails = (texts.join(F.broadcast(spark.createDataFrame(ends, "cut long, part int")),
                        F.col("doc_id").eqNullSafe(F.col("cut")))
             .groupBy("part", "doc_id").agg(F.min("text").alias("text")).withColumn("tail", F.lit(True)))
    ordered = (rows.unionByName(tails).repartition(parts, "part")
               .sortWithinPartitions("part", "tail", "doc_id", "text"))
    return ordered.select("part", "tail", "doc_id", "text").mapInArrow(
        _neighbours, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                     "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and the next document."""
    return compare_neighbours(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Remove passages that occur more than once, by sorting the suffixes where they can begin.

A byte goes if a 200-byte string covers it that starts anywhere else too, in the same text or
another. Sorting a suffix for every byte would move the corpus many times over, so most are ruled
out first: each 200-byte window has an anchor, the smallest hash of the 100-byte strings in it.
Equal windows have equal anchors, and windows in a row mostly share one, so a stretch of windows
whose anchor occurs nowhere else holds no repeat, and stretches that are equal as a whole are
repeats throughout. What remains are the edges of repeated passages. Their suffixes are

* dealt out by sampled splitters (Spark's range partitioning) over their anchors,
* sorted in each bucket by leading bytes and then by a digest of the rest, so that equal ones
  become neighbours,
* compared across buckets for anchors with so many stretches that they are spread over several.

Matches are judged on the input, overlap, and never cross texts. Null counts as empty. Equal
texts have equal results, so repeated rows and ids, or null ids, need no care; other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ridelake.llm.exact_dedup import probably_in
from ridelake.llm.phrase_fingerprints import BYTE_HASHES, MULTIPLIER, mixed, powers_of
from ridelake.llm.texts import flat_bytes, text_blocks
from ridelake.session import new_work_dir

#: Bytes of a repeated string, and of the strings that anchor it. Shorter anchors are fewer, but common
#: lines that never fill a repeated string would tie many stretches together.
LENGTH, ANCHOR = 200, 100
#: Windows in a stretch at most.
STRETCH = 256
BLOCK_BYTES = 1 << 20
#: Bytes of stretches that a task sorts at once, unless one anchor has more.
BUCKET_BYTES = 4 << 20
#: Different stretches of one anchor that a bucket takes; more are spread over several buckets.
ANCHOR_STRETCHES = 20_000


def string_hashes(flat: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes at each place."""
    if len(flat) < length:
        return np.empty(0, np.uint64)
    powers, inverses = powers_of(1 << len(flat).bit_length())
    total = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum(BYTE_HASHES[flat] * powers[:len(flat)], out=total[1:])
    return mixed((total[length:] - total[:-length]) * inverses[:len(flat) - length + 1])


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = choose(values[:-size], values[size:]), 2 * size
    return choose(values[:len(values) - width + size], values[width - size:]) if width > size else values


def stretches(flat: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first byte, windows, anchor, and whether it recurs inside."""
    width = LENGTH - ANCHOR + 1
    hashes = string_hashes(flat, ANCHOR)
    if len(hashes) < width:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64), np.empty(0, bool))
    anchors = sliding(hashes, width, np.minimum)
    inside = np.zeros(len(anchors) + 1, np.int8)
    long = np.flatnonzero(np.diff(borders) >= LENGTH)
    inside[borders[long]] += 1
    np.add.at(inside, borders[long + 1] - LENGTH + 1, -1)
    inside = np.cumsum(inside[:-1]).astype(bool)
    begins = inside.copy()
    begins[1:] &= (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    begins[borders[long]] = True
    first = np.flatnonzero(begins)
    ends = np.flatnonzero(inside & ~np.append(inside[1:] & ~begins[1:], False)) + 1
    # Places that anchor some window; two in a row with one hash mean a repeat within a stretch.
    chosen = sliding(np.pad(anchors, width - 1), width, np.maximum)
    at = np.flatnonzero(hashes == chosen)
    again = (hashes[at[1:]] == hashes[at[:-1]]) & (np.diff(at) <= width)
    loops = np.isin(anchors[first], hashes[at[1:][again]])
    # Very long stretches are cut.
    parts = -(-(ends - first) // STRETCH)
    start = np.repeat(first, parts) + STRETCH * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    count = np.minimum(np.repeat(ends, parts) - start, STRETCH)
    return start, count, np.repeat(anchors[first], parts), np.repeat(loops | (parts > 1), parts)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, max_bytes=BLOCK_BYTES):
        flat, borders = flat_bytes(block.column("text"))
        start, count, anchors, loops = stretches(flat, borders)
        powers, inverses = powers_of(1 << len(flat).bit_length())
        total = np.zeros(len(flat) + 1, np.uint64)
        np.cumsum(BYTE_HASHES[flat] * powers[:len(flat)], out=total[1:])
        content = mixed((total[start + count + LENGTH - 1] - total[start]) * inverses[start]
                        + count.astype(np.uint64) * MULTIPLIER)
        text = np.searchsorted(borders, start, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [block.column("text_key").take(pa.array(text)), pa.array((start - borders[text]).astype(np.int32)),
             pa.array(count.astype(np.int32)), pa.array(anchors.view(np.int64)), pa.array(content.view(np.int64)),
             pa.array(loops)], ["text_key", "start", "windows", "anchor", "content", "loops"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed stretches of each text."""
    for batch in batches:
        for key, text, parts in zip(*(batch.column(c).to_pylist() for c in ("text_key", "text", "parts"))):
            data = text.encode()
            cut = [data[p["start"]:p["start"] + p["windows"] + LENGTH - 1] for p in parts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p["anchor"] for p in parts], pa.int64()), pa.array([key] * len(parts), pa.int64()),
                 pa.array([p["start"] for p in parts], pa.int32()), pa.array([p["buckets"] for p in parts], pa.int64()),
                 pa.array(cut, pa.binary())], ["anchor", "text_key", "start", "buckets", "data"])


def _compared(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of all stretches and report repeated windows.

    Of anchors that other buckets have too, each different window is listed for comparison.
    """
    flat, borders = flat_bytes(rows.column("data").combine_chunks().cast(pa.large_binary()))
    digests = string_hashes(flat, LENGTH)
    counts = np.diff(borders) - LENGTH + 1
    row = np.repeat(np.arange(len(counts)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = borders[row] + offset
    lead = np.zeros(len(at), np.uint64)
    for k in range(8):
        lead = (lead << np.uint64(8)) | flat[at + k]
    digests = digests[at]
    order = np.lexsort((digests, lead))
    equal = (digests[order[1:]] == digests[order[:-1]]) & (lead[order[1:]] == lead[order[:-1]])
    repeated = np.zeros(len(at), bool)
    repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
    start = rows.column("start").to_numpy()[row] + offset
    key = rows.column("text_key").to_numpy()[row]
    # Neighbouring repeated windows of a stretch are reported as one span.
    begins = repeated & ~np.append(False, repeated[:-1] & (row[1:] == row[:-1]))
    stops = repeated & ~np.append(repeated[1:] & (row[1:] == row[:-1]), False)
    names = ["text_key", "first", "last", "window"]
    yield pa.RecordBatch.from_arrays(
        [pa.array(key[begins]), pa.array(start[begins].astype(np.int32)),
         pa.array((start[stops] + LENGTH).astype(np.int32)), pa.nulls(int(begins.sum()), pa.int64())], names)
    one_each = order[np.append(True, ~equal)] if len(order) else order
    shared = one_each[(rows.column("buckets").to_numpy() > 1)[row[one_each]]]
    if len(shared):
        window = mixed(digests[shared] + lead[shared] * MULTIPLIER).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[shared]), pa.array(start[shared].astype(np.int32)),
             pa.array((start[shared] + LENGTH).astype(np.int32)), pa.array(window)], names)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A bucket's stretches come in order of their anchors, and are sorted some anchors at a time."""
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if size > BUCKET_BYTES:
            rows = pa.Table.from_batches(held)
            anchors = rows.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))  # rows before the last anchor
            if whole:
                yield from _compared(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
            size = sum(b.nbytes for b in held) if whole else 0
    if held:
        yield from _compared(pa.Table.from_batches(held))


def repeated_spans(texts: DataFrame, anchor_stretches: int = ANCHOR_STRETCHES) -> DataFrame:
    """Spans of repeated bytes: ``text_key``, ``first``, ``last`` (exclusive); they may overlap.

    ``texts`` has ``text_key``, a hash of the text, and ``text`` without nulls.
    """
    spark = texts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_work_dir(spark, "stretches")  # columns take much less room than checkpointed rows
    texts.mapInArrow(_stretches, "text_key long, start int, windows int, anchor long, content long, "
                                 "loops boolean").write.parquet(path)
    found = spark.read.parquet(path)
    again = (found.groupBy("anchor").agg(F.count("*").alias("n"), F.max("loops").alias("recurs"))
             .where("n > 1 or recurs").select("anchor", "recurs").checkpoint())
    likely = probably_in(found, "anchor", again).join(again, "anchor").checkpoint()
    contents = likely.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.max("recurs").alias("recurs"),
        F.min(F.struct("text_key", "start", "windows")).alias("one"))
    copied = contents.where("n > 1").select("anchor", "content")
    whole = (likely.join(copied, ["anchor", "content"])
             .select("text_key", F.col("start").alias("first"), (F.expr("start + windows") + LENGTH - 1).alias("last")))

    mixed_anchors = (contents.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("recurs").alias("recurs"))
                     .where("kinds > 1 or recurs")
                     .select("anchor", F.ceil(F.col("kinds") / anchor_stretches).alias("buckets")))
    edges = (contents.join(mixed_anchors, "anchor")
             .select("one.*", "anchor", "buckets")
             .groupBy("text_key").agg(F.collect_list(F.struct("start", "windows", "anchor", "buckets")).alias("parts"))
             .checkpoint())
    stretch_bytes = (probably_in(texts, "text_key", edges.select("text_key")).dropDuplicates(["text_key"])
                     .join(edges, "text_key").select("text_key", "text", "parts")
                     .mapInArrow(_cut_out, "anchor long, text_key long, start int, buckets long, data binary"))
    compared = (stretch_bytes.repartitionByRange(parts, "anchor", F.pmod("text_key", "buckets"))
                .sortWithinPartitions("anchor")
                .mapInArrow(_compare, "text_key long, first int, last int, window long").checkpoint())
    across = compared.where("window is not null")
    twice = across.groupBy("window").count().where("count > 1").select("window")
    spans = [whole, compared.where("window is null").drop("window"), across.join(twice, "window").drop("window")]
    return spans[0].unionByName(spans[1]).unionByName(spans[2])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data, kept, done, removed, runs = text.encode(), [], 0, 0, 0
            end = -1  # of the run so far
            for span in sorted((s["first"], s["last"]) for s in spans or ()):
                if span[0] > end:
                    runs += 1
                    kept.append(data[done:span[0]])
                    removed -= span[0]
                    removed += span[1]
                elif span[1] > end:
                    removed += span[1] - end
                end = done = max(end, span[1])
            kept.append(data[done:])
            rows.append((len(data), removed, runs, b"".join(kept)))
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate([*[pa.int64()] * 3, pa.binary()])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(documents: DataFrame, **options) -> DataFrame:
    """One row per document: its bytes, those removed and in how many runs, and what is kept."""
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    spans = (repeated_spans(texts.select("text_key", "text"), **options).groupBy("text_key")
             .agg(F.collect_set(F.struct("first", "last")).alias("spans")))
    return (texts.join(spans, "text_key", "left").select("doc_id", "text", "spans")
            .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere too."""
    found = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Near-duplicate texts by weighted MinHash over word shingles, verified on their multisets.

Each text is a multiset of five-word shingles. A shingle of weight w is a Poisson process on the
strip of height w; its points fall into random registers, and a register keeps its earliest
point. Two texts agree in a register with a probability of exactly their weighted Jaccard
similarity. The strip is cut into layers of doubling height, each with a process of its own, and
points above w are left out, so that the work hardly grows with the weight; drawing stops at a
time by which all registers are filled.

Texts that agree in a band of registers are compared on their whole multisets. Comparing all
pairs of a band is not needed to find the classes: in each round a text is compared with one
leader, at first the one that shares most bands with others. In the end the texts of a band that
still belong to different classes are compared with each other, in blocks that bound what a task
holds, and only the links found leave the task.

Equal texts are always one class, null counts as empty. Texts without words are like no other text.
The row with the greatest ``doc_id`` represents its class; a null id comes back as it is. Other
columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ridelake.llm.components import connected_components
from ridelake.llm.exact_dedup import probably_in
from ridelake.llm.phrase_fingerprints import BYTE_HASHES, MULTIPLIER, mixed, powers_of
from ridelake.llm.texts import flat_bytes, sum_runs, text_blocks
from ridelake.llm.whole_rows import repeat_rows, with_row_key

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 24 bands of 5 registers find texts of similarity 0.8 with a probability of 0.9999.
BANDS, ROWS = 24, 5
BLOCK_BYTES = 2 << 20
#: Rounds in which a text is compared with one leader.
LEADER_ROUNDS = 2
#: Texts of a band that are compared with each other in one task.
BLOCK_TEXTS = 1_000
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shingles(flat: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' shingles, and the borders between texts.

    A text of fewer words than a shingle has one shingle of all of them.
    """
    visible = ~SPACES[flat]
    begins = visible.copy()
    begins[1:] &= ~visible[:-1]
    begins[borders[:-1][borders[:-1] < len(flat)]] = visible[borders[:-1][borders[:-1] < len(flat)]]
    start = np.flatnonzero(begins)
    stops = np.zeros(len(flat) + 1, bool)
    stops[1:] = visible
    stops[1:-1] &= ~visible[1:] | begins[1:]
    stop = np.flatnonzero(stops)
    powers, inverses = powers_of(1 << max(len(flat), 1).bit_length())
    total = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum(BYTE_HASHES[flat] * powers[:len(flat)], out=total[1:])
    words = mixed((total[stop] - total[start]) * inverses[start])
    first = np.searchsorted(start, borders)  # of each text's words
    text = np.repeat(np.arange(len(borders) - 1), np.diff(first))
    joined, place = np.zeros(len(words), np.uint64), np.arange(len(words))
    for k in range(SHINGLE_WORDS):  # words of the next text do not count
        other = np.minimum(place + k, len(words) - 1)
        joined = joined * MULTIPLIER + np.where(place + k < first[text + 1], words[other], np.uint64(k))
    keep = (place + SHINGLE_WORDS <= first[text + 1]) | (place == first[text])
    return mixed(joined[keep]), np.searchsorted(np.flatnonzero(keep), first)


def uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int,
               registers: int = BANDS * ROWS) -> np.ndarray:
    """Weighted MinHash of each text, from its distinct shingles with their weights."""
    mass = np.bincount(text, weight, texts)
    until = np.divide(registers * (np.log(registers) + 4), mass, out=np.zeros(texts), where=mass > 0)
    earliest = np.full(texts * registers, np.inf)
    found = np.zeros(texts * registers, np.uint64)
    # A layer k > 0 covers the heights from 2**(k - 1) to 2**k, layer 0 those up to 1.
    layers = np.where(weight > 1, np.ceil(np.log2(np.maximum(weight, 1))), 0).astype(int) + 1
    row = np.repeat(np.arange(len(text)), layers)
    layer = np.arange(len(row)) - np.repeat(np.cumsum(layers) - layers, layers)
    low = np.where(layer > 0, 2.0 ** (layer - 1), 0)
    height = np.where(layer > 0, low, 1)
    seed = mixed(shingle[row] + layer.astype(np.uint64) * MULTIPLIER)
    owner, top = text[row], weight[row]
    todo = mass > 0
    while todo.any():
        live = np.flatnonzero(todo[owner])
        time, state = np.zeros(len(live)), seed[live]
        while len(live):
            state = mixed(state + MULTIPLIER)
            time = time - np.log(uniform(state)) / height[live]
            on = time <= until[owner[live]]
            live, time, state = live[on], time[on], state[on]
            draw = mixed(state ^ MULTIPLIER)
            counts = low[live] + height[live] * uniform(draw) <= top[live]
            # The register comes from bits that the height hardly depends on.
            at = owner[live] * registers + ((draw & np.uint64(0xFFFFF)) % np.uint64(registers)).astype(np.int64)
            np.minimum.at(earliest, at[counts], time[counts])
            won = counts & (time == earliest[at])
            found[at[won]] = state[won]
        # Rarely a register is still empty: that text is drawn again, for longer.
        todo &= np.isinf(earliest.reshape(texts, registers)).any(1)
        until[todo] *= 2
    return found.reshape(texts, registers)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, max_bytes=BLOCK_BYTES):
        for part in range(0, block.num_rows, 4096):
            rows = block.slice(part, 4096)
            hashes, borders = shingles(*flat_bytes(rows.column("text")))
            owner = np.repeat(np.arange(rows.num_rows, dtype=np.uint64), np.diff(borders))
            both, weight = np.unique((owner << np.uint64(52)) | (hashes >> np.uint64(12)), return_counts=True)
            found = signatures((both >> np.uint64(52)).astype(np.int64), both & np.uint64((1 << 52) - 1),
                               weight.astype(float), rows.num_rows).reshape(-1, BANDS, ROWS)
            joined = np.tile(np.arange(BANDS, dtype=np.uint64), (rows.num_rows, 1))
            for k in range(ROWS):
                joined = mixed(joined * MULTIPLIER + found[:, :, k])
            full = np.flatnonzero(np.diff(borders))
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1) * BANDS, pa.int32()),
                                             pa.array(joined[full].reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows.column("text_key").take(pa.array(full)), bands], ["text_key", "bands"])


def _multisets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles as sorted distinct 32-bit hashes; a repeated one has a hash for each time."""
    for block in text_blocks(batches, max_bytes=BLOCK_BYTES):
        hashes, borders = shingles(*flat_bytes(block.column("text")))
        sets = []
        for a, b in zip(borders[:-1], borders[1:]):
            values = np.sort(hashes[a:b])
            first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
            time = np.arange(len(values)) - np.repeat(first, np.diff(first, append=len(values)))
            sets.append(np.unique((mixed(values + time.astype(np.uint64) * MULTIPLIER) >> np.uint64(32)).astype("<u4")).tobytes())
        yield pa.RecordBatch.from_arrays([block.column("text_key"), pa.array(sets, pa.binary())], ["text_key", "shingles"])


def similarities(one: np.ndarray, flat: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Jaccard similarity of a sorted set to each of many that lie one after the other."""
    place = np.minimum(np.searchsorted(one, flat), len(one) - 1)
    common = sum_runs(one[place] == flat, borders)
    return common / (len(one) + np.diff(borders) - common)


def _verified(least: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                fits = min(len(x), len(y)) >= least * max(len(x), len(y)) > 0
                y = np.frombuffer(y, "<u4")
                near.append(bool(fits and similarities(np.frombuffer(x, "<u4"), y, np.array([0, len(y)]))[0] >= least))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return verify


def _block_links(least: float):
    """Links between the texts of each group (``band``, ``i``, ``j``) that are not of one class yet."""

    def links(rows: list[dict]) -> Iterator[tuple[int, int]]:
        root = np.unique([r["root"] for r in rows], return_inverse=True)[1]
        sides = np.array([r["block"] for r in rows])
        apart = rows[0]["i"] != rows[0]["j"]  # then only texts of different blocks are compared
        sets = [np.frombuffer(r["shingles"], "<u4") for r in rows]
        flat, borders = np.concatenate(sets), np.concatenate([[0], np.cumsum([len(x) for x in sets])])
        for n, one in enumerate(sets[:-1]):
            other = root[n + 1:] != root[n]
            if apart:
                other &= sides[n + 1:] != sides[n]
            if len(one) and other.any():
                start = borders[n + 1]
                near = similarities(one, flat[start:], borders[n + 1:] - start) >= least
                for m in np.flatnonzero(near & other) + n + 1:
                    yield rows[n]["text_key"], rows[m]["text_key"]
                    root[root == root[m]] = root[n]  # one class from now on

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []

        def found() -> pa.RecordBatch:
            pairs = list(links(held))
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            for row in batch.to_pylist():
                if (row["band"], row["i"], row["j"]) != group:
                    if len(held) > 1:
                        yield found()
                    group, held = (row["band"], row["i"], row["j"]), []
                held.append(row)
        if len(held) > 1:
            yield found()

    return compare


def _remaining_links(rooted: DataFrame, multisets: DataFrame, least: float, block_texts: int) -> DataFrame:
    """All links within bands between texts of different classes that change the classes."""
    sizes = rooted.groupBy("band").agg(F.ceil(F.count("*") / block_texts).alias("blocks"))
    block = F.pmod(F.xxhash64("text_key"), "blocks")
    rows = (rooted.join(sizes, "band").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                    "block", "text_key", "root"))
    return (rows.join(multisets, "text_key").repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
            .mapInArrow(_block_links(least), "a long, b long"))


def _links(pairs: DataFrame, multisets: DataFrame, least: float) -> DataFrame:
    """The pairs ``a``, ``b`` of text keys that are similar enough."""
    x = multisets.select(F.col("text_key").alias("a"), F.col("shingles").alias("x"))
    y = multisets.select(F.col("text_key").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_verified(least), "a long, b long")


def near_links(texts: DataFrame, least: float = SIMILARITY, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """Classes of near-equal texts: ``node`` and ``root`` for every text key that is not a root.

    ``texts`` has ``text_key``, a hash of the text, and ``text`` without nulls.
    """
    bands = (texts.mapInArrow(_bands, "text_key long, bands array<long>").dropDuplicates(["text_key"])
             .select("text_key", F.explode("bands").alias("band")).checkpoint())
    shared = bands.groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1")
    members = bands.join(shared, "band").checkpoint()
    suspects = members.groupBy("text_key").agg(F.sum("texts").alias("rank")).checkpoint()
    members = members.drop("texts").join(suspects, "text_key")
    multisets = (probably_in(texts, "text_key", suspects).join(suspects.select("text_key"), "text_key").dropDuplicates(["text_key"])
                 .select("text_key", "text").mapInArrow(_multisets, "text_key long, shingles binary").checkpoint())

    links, rooted = None, members.withColumn("root", F.col("text_key"))
    for step in range(LEADER_ROUNDS + 1):
        # Bands whose texts are of one class by now are done with.
        mixed_bands = (rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                       .where("low < high"))
        rooted = rooted.join(mixed_bands.select("band"), "band").checkpoint()
        if rooted.isEmpty():
            break
        if step < LEADER_ROUNDS:
            rank = F.col("rank") if step == 0 else F.xxhash64("text_key", F.lit(step))
            leaders = rooted.groupBy("band").agg(F.max(F.struct(rank.alias("rank"), "text_key", "root")).alias("leader"))
            pairs = (rooted.join(leaders, "band").where("root != leader.root")
                     .groupBy(F.col("text_key").alias("b")).agg(F.max("leader").alias("leader"))
                     .select(F.col("leader.text_key").alias("a"), "b"))
            found = _links(pairs, multisets, least)
        else:
            found = _remaining_links(rooted, multisets, least, block_texts)
        links = (found if links is None else links.unionByName(found)).checkpoint()
        classes = connected_components(links).checkpoint()
        rooted = (rooted.drop("root").join(classes, F.col("text_key") == F.col("node"), "left")
                  .select("band", "text_key", "rank", F.coalesce("root", "text_key").alias("root")))
    if links is None:
        return texts.sparkSession.createDataFrame([], "node long, root long")
    return classes


def near_classes(documents: DataFrame, least: float = SIMILARITY, **options) -> DataFrame:
    """One row per document: ``class_id``, the greatest ``doc_id`` of its class, and ``class_size``."""
    return _classes(documents.select(F.col("doc_id").cast("long"), "text"), least, **options)


def _classes(documents: DataFrame, least: float, **options) -> DataFrame:
    """``near_classes`` for a ``doc_id`` of any type that has an order."""
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
    classes = near_links(texts.select("text_key", "text"), least, **options)
    rows = (texts.select("doc_id", "text_key").join(classes, F.col("text_key") == F.col("node"), "left")
            .select("doc_id", F.coalesce("root", "text_key").alias("root")).checkpoint())
    named = rows.groupBy("root").agg(F.max("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(named, "root").select("doc_id", "class_id", "class_size")


def without_near_copies(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One document of each class, with the greatest ``doc_id``. Ids may be null, repeated or shared."""
    keyed = with_row_key(documents, "doc_id", "text")
    classes = _classes(keyed.select(F.struct("doc_id", "_row").alias("doc_id"), "text"), least)
    kept = (F.col("doc_id") == F.col("class_id")).cast("int")
    return repeat_rows(keyed, classes.groupBy(F.col("doc_id._row").alias("_row")).agg(
        F.count("*").alias("_equal"), F.max(kept).alias("_times")))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))

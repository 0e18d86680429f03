"""Mix text sources to target weights with a low-discrepancy schedule.

The documents of a source, in hashed order, form one line of words that is cut into blocks of
equally many words. Slot ``i`` of the schedule takes the point ``frac((i + 1/2) * golden
ratio)``; where it falls among the cumulative targets decides the slot's source, and the
slot's rank among that source's slots decides its block. So every stretch of the mix, short or
long, holds the sources close to their weights. A source whose line ends starts over.

Sizes are counts of runs of non-space characters; null texts have none. Documents without
words are never taken. A null source is a source of its own, ordered last. Repeated rows and
ids are separate documents. Other columns are ignored, and an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ridelake.llm.whole_rows import repeat_rows, with_row_key

GOLDEN = 0.6180339887498949
WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block.
BLOCK_WORDS = 2048
#: Parts a source's line, and the schedule, are summed up in; each part is ordered by itself.
PARTS_BITS = 12


def mix_targets(sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1),
                share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources, by code point and null last, get ``weights`` in turn and share ``share`` times all
    words. A source gives at most ``most`` times its size; what it cannot give is shared again.
    """
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, targets = share * sum(sizes.values()), list(names), dict.fromkeys(names, 0.0)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > most * sizes[s]]
        for s in full or open_:
            targets[s] = most * sizes[s] if full else unit * weight[s]
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in full] if full else []
    return targets


def with_running_total(rows: DataFrame, group: str, part: Column, order: Sequence[str],
                       value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same group.

    ``part`` is one of few numbers and never falls along ``order``. Rows are ordered
    within their part only, so that a large group is summed by many tasks.
    """
    rows = rows.withColumn("_part", part)
    parts = rows.groupBy(group, "_part").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(parts, [group, "_part"])
            .withColumn(name, F.col("_before") + F.col("_within"))
            .drop("_part", "_before", "_within"))


def sized_documents(documents: DataFrame, seed: int = 0, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``source``, ``size``, the columns to keep and a hash that orders the documents of a source."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return documents.select("doc_id", "source", *keep, size.alias("size"),
                            F.xxhash64("doc_id", F.lit(seed)).alias("hash")).checkpoint()


def source_mix(documents: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0,
               keep: Sequence[str] = (), **targets) -> tuple[DataFrame, DataFrame]:
    """The sized documents with their place in the mix, and the mix itself.

    The first table has ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``source_no`` and ``first_word`` (its place in the source's line). The second has a row for
    each part of a document in a slot: ``slot``, ``source_no``, ``first_word`` and ``words``.
    Columns to ``keep`` are added to the first table. ``targets`` goes to ``mix_targets``.
    """
    spark = documents.sparkSession
    sized = sized_documents(documents, seed, keep)
    sizes = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    goals = mix_targets(sizes, **targets)
    total = sum(goals.values())
    plan, below = [], 0.0
    for number, (source, target) in enumerate(goals.items()):
        size, words = sizes[source], round(target)
        blocks = -(-size // block_words)
        rounds, rest = divmod(words, size) if size else (0, 0)
        slots = rounds * blocks + -(-rest // block_words)
        plan.append((number, source, size, float(target), words, blocks, slots, below))
        below += target / total if total else 0.0
    sources = F.broadcast(spark.createDataFrame(
        plan, "source_no int, source string, source_size long, target double, words long, "
              "blocks long, slots long, low double"))

    placed = with_running_total(
        sized.join(sources.select(F.col("source").alias("s"), "source_no", "source_size", "target"),
                   F.col("source").eqNullSafe(F.col("s"))).drop("s"),
        "source_no", F.shiftright("hash", 64 - PARTS_BITS),
        ["hash", "doc_id", "size", *keep], "size", "first_word").drop("hash")

    count = sum(p[6] for p in plan)
    lows = F.array(*(F.lit(p[7]) for p in plan)) if plan else F.array(F.lit(0.0))
    point = (F.col("slot") + 0.5) * GOLDEN % 1
    scheduled = (spark.range(count).withColumnRenamed("id", "slot").withColumn("one", F.lit(1))
                 .withColumn("source_no", F.size(F.filter(lows, lambda low: low <= point)) - 1))
    ranked = with_running_total(
        scheduled, "source_no", F.floor(F.col("slot") * (1 << PARTS_BITS) / max(count, 1)),
        ["slot"], "one", "rank").drop("one")
    # A source may get a few slots more or less than its target asks for: more are left out,
    # missing ones follow at the end.
    given = ranked.groupBy("source_no").agg(F.count("*").alias("given"))
    missing = (sources.join(given, "source_no", "left").withColumn("given", F.coalesce("given", F.lit(0)))
               .where("given < slots").select(
                   F.lit(count).cast("long").alias("slot"), "source_no",
                   F.explode(F.sequence("given", F.col("slots") - 1)).alias("rank")))
    start = F.floor(F.col("rank") / F.col("blocks")) * F.col("source_size") + F.col("block") * block_words
    slots = (ranked.select("slot", "source_no", "rank").unionByName(missing).join(sources, "source_no")
             .where("rank < slots").withColumn("block", F.col("rank") % F.col("blocks"))
             .select("slot", "source_no", "block", (F.col("words") - start).alias("left")))
    last = F.col("first_word") + F.col("size")
    pieces = placed.where("size > 0").select(
        "source_no", "first_word", last.alias("last_word"),
        F.explode(F.sequence(F.floor(F.col("first_word") / block_words),
                             F.floor((last - 1) / block_words))).alias("block"))
    block_start = F.col("block") * block_words
    words = (F.least("last_word", block_start + block_words, block_start + F.col("left"))
             - F.greatest("first_word", block_start))
    mix = (slots.join(pieces, ["source_no", "block"])
           .select("slot", "source_no", "first_word", words.alias("words")).where("words > 0"))
    return placed, mix


def document_shares(documents: DataFrame, keep: Sequence[str] = (), **options) -> DataFrame:
    """One row per document with the words that the mix takes from it, repeats counted."""
    placed, mix = source_mix(documents, keep=keep, **options)
    taken = mix.groupBy("source_no", "first_word").agg(F.sum("words").alias("taken"))
    filled = F.when(F.col("size") > 0, F.col("first_word"))  # documents without words share a place
    return (placed.withColumn("first_word", filled).join(taken, ["source_no", "first_word"], "left")
            .select("doc_id", *keep, "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, in whole documents.

    A document that the mix takes in part stays if at least half of it is taken. Ids may be
    null, repeated or shared.
    """
    keyed = with_row_key(documents, "doc_id", "text", "source")
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return repeat_rows(keyed, document_shares(keyed, keep=["_row"], **options).groupBy("_row").agg(
        F.count("*").alias("_equal"), F.sum(copies).alias("_times")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of every document in a mix of all sources weighted 5, 2, 1 in turn."""
    return document_shares(spark.read.parquet(f"{data_dir}/documents.parquet"))

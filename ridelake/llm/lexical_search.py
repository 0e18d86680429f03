"""Exact ranked search of many items over many documents, pruned by two trees of term weights.

A document's score for an item sums, over the item's terms, a rarity weight times a saturated count
of the term in the document (BM25 in integers). Documents and items are vectors over the items'
terms, so a score is a dot product. Both are arranged in trees whose nodes hold the greatest value
of each coordinate below them. The product of two nodes bounds all scores between them: where it is
below the weakest k-th score so far of the node's items, the whole pair is passed over. Nothing
that could enter a result is lost.

Spark counts the items' terms in all documents once and stores the counts. Each task then searches
its own documents and returns its best ones per item; a window picks the best of all. Items are
taken in blocks of ``BLOCK_BYTES`` of text, each with a pass over the documents.

Odd input: a null text has no terms and is in no result; items without a match have no rows; fully
equal items count once, other items that share an id are ranked separately; every row of the
documents counts, repeated ones too; among equal scores the smaller doc_id comes first, null last.
Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ridelake.llm.texts import byte_runs, flat_bytes, lower_ascii, text_blocks
from ridelake.session import new_work_dir

#: Text of the items searched in one pass, and of those that share one tree, in bytes.
BLOCK_BYTES, TREE_BYTES = 8 << 20, 64 << 10
#: Children of a tree node, and documents searched together by a task.
FANOUT, DOCUMENTS = 4, 512
NO_ID = np.iinfo(np.int64).max
COUNTS_SCHEMA = "doc_id long, n_terms long, terms array<int>, counts array<int>"


def split_terms(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in a row, and each text's number of terms.

    A term is a run of ASCII letters, digits and non-ASCII characters; only A-Z are lower-cased.
    """
    flat, borders = flat_bytes(column)
    flat = lower_ascii(flat)
    inside = (flat >= 128) | ((flat >= 97) & (flat <= 122)) | ((flat >= 48) & (flat <= 57))
    return byte_runs(flat, borders, inside)


class Tree(NamedTuple):
    """Rows of a matrix in an order that puts similar ones together, and the maxima over runs of them.

    ``levels[0]`` holds the rows; a row of each further level the maxima of up to FANOUT rows of the
    one before it.
    """

    order: np.ndarray
    levels: list[np.ndarray]


def build_tree(rows: np.ndarray) -> Tree:
    """Halve the rows again and again between two unlike ones, then take maxima from the leaves up."""
    order, runs = np.arange(len(rows)), [(0, len(rows))]
    while runs:
        start, stop = runs.pop()
        if stop - start <= FANOUT:
            continue
        own = rows[order[start:stop]]
        left = own @ own[0]
        right = own @ own[np.argmin(left)]
        order[start:stop] = order[start:stop][np.argsort(left - right, kind="stable")]
        middle = start + (stop - start + FANOUT) // (2 * FANOUT) * FANOUT
        runs += [(start, middle), (middle, stop)]
    levels = [rows[order]]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FANOUT), axis=0))
    return Tree(order, levels)


class BestDocuments:
    """The best ``k`` scores of each item so far, found by descending both trees together."""

    def __init__(self, items: np.ndarray, k: int):
        self.tree, self.k = build_tree(items), k
        self.scores, self.ids = np.zeros((len(items), k), np.int64), np.full((len(items), k), NO_ID)

    def search(self, documents: np.ndarray, doc_ids: np.ndarray) -> None:
        tree = build_tree(documents)
        self._descend(len(self.tree.levels) - 1, 0, tree, len(tree.levels) - 1, np.zeros(1, np.int64), doc_ids)

    def _descend(self, level: int, node: int, tree: Tree, depth: int, nodes: np.ndarray, doc_ids: np.ndarray) -> None:
        """Search the documents below ``nodes`` for the items below ``node``."""
        span = FANOUT ** level
        weakest = self.scores[node * span:(node + 1) * span, -1].min()
        bounds = tree.levels[depth][nodes] @ self.tree.levels[level][node]
        near = (bounds >= weakest) & (bounds > 0)  # an equal score with a smaller id still counts
        nodes, bounds = nodes[near], bounds[near]
        if not len(nodes):
            return
        if not depth and not level:
            self._keep(node, bounds.astype(np.int64), doc_ids[tree.order[nodes]])
            return
        if depth:
            depth -= 1
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(tree.levels[depth])]
        if not level:
            self._descend(0, node, tree, depth, nodes, doc_ids)
            return
        for child in range(node * FANOUT, min((node + 1) * FANOUT, len(self.tree.levels[level - 1]))):
            self._descend(level - 1, child, tree, depth, nodes, doc_ids)

    def _keep(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[item], scores]), np.concatenate([self.ids[item], ids])
        best = np.lexsort((ids, -scores))[:self.k]
        self.scores[item], self.ids[item] = scores[best], ids[best]


class ItemGroup(NamedTuple):
    """Items that share a tree: their places in the block, their terms, and their weighted vectors."""

    places: np.ndarray
    terms: np.ndarray
    vectors: np.ndarray


def _item_groups(terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray, weights: np.ndarray) -> list[ItemGroup]:
    """Cut items into groups of about TREE_BYTES of text; ``terms`` lists the terms of all in a row."""
    ends, groups, start = np.cumsum(counts), [], 0
    filled = np.cumsum(sizes)
    while start < len(counts):
        before = filled[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(filled, before + TREE_BYTES, side="right")))
        own = terms[ends[start] - counts[start]:ends[stop - 1]]
        distinct, columns = np.unique(own, return_inverse=True)
        if len(distinct):
            rows = np.repeat(np.arange(stop - start), counts[start:stop])
            vectors = np.zeros((stop - start, len(distinct)), np.int64)
            np.add.at(vectors, (rows, columns), weights[own])
            # Doubles hold all sums below 2**53 exactly; counts are saturated below a million.
            exact = np.float64 if vectors.sum(1).max() < 2**53 / 1e6 else np.int64
            groups.append(ItemGroup(np.arange(start, stop), distinct, vectors.astype(exact)))
        start = stop
    return groups


def _count_terms(vocabulary) -> Callable:
    """Per document its number of terms, and the counts of those in the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = vocabulary.value
        for block in text_blocks(batches):
            terms, n_terms = split_terms(block.column("text"))
            found = pc.fill_null(pc.index_in(terms, value_set=wanted), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            rows = np.repeat(np.arange(block.num_rows), n_terms)
            pairs, counts = np.unique((rows * len(wanted) + found)[found >= 0], return_counts=True)
            rows, found = np.divmod(pairs, max(1, len(wanted)))
            ends = pa.array(np.searchsorted(rows, np.arange(block.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(n_terms, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))],
                ["doc_id", "n_terms", "terms", "counts"])

    return count


def _holders(size: int) -> Callable:
    """How many documents of a partition hold each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch.column("terms").flatten().to_numpy(zero_copy_only=False), minlength=size)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["term", "n"])

    return count


def _search(groups, n_documents: int, all_terms: int, k: int) -> Callable:
    """The ``k`` best documents of a partition for each item."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(group, BestDocuments(group.vectors, k)) for group in groups.value]
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS):
                part = batch.slice(start, DOCUMENTS)
                lengths = 25 + 75 * part.column("n_terms").to_numpy() * n_documents // max(1, all_terms)
                held = pc.list_value_length(part.column("terms")).to_numpy(zero_copy_only=False)
                rows = np.repeat(np.arange(part.num_rows), held)
                terms, counts = (part.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                                 for c in ("terms", "counts"))
                values = 1_000_000_000 * counts // (1000 * counts + 8 * lengths[rows])
                ids = part.column("doc_id").fill_null(NO_ID).to_numpy()
                for group, found in best:
                    columns = np.minimum(np.searchsorted(group.terms, terms), len(group.terms) - 1)
                    own = group.terms[columns] == terms
                    vectors = np.zeros((part.num_rows, len(group.terms)), group.vectors.dtype)
                    vectors[rows[own], columns[own]] = values[own]
                    found.search(vectors, ids)
        for group, found in best:
            item, rank = np.nonzero(found.scores)
            ids = found.ids[item, rank]
            yield pa.RecordBatch.from_arrays(
                [pa.array(group.places[found.tree.order[item]]), pa.array(ids, mask=ids == NO_ID),
                 pa.array(found.scores[item, rank])], ["item", "doc_id", "score"])

    return search


def _ranked_block(documents: DataFrame, items: pa.Table, k: int) -> DataFrame | None:
    """The best documents for one block of items, None if the items have no terms."""
    spark = documents.sparkSession
    texts = items.column("text").combine_chunks()
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    terms, n_terms = split_terms(texts)
    encoded = terms.dictionary_encode()
    if not len(encoded.dictionary):
        return None
    path = new_work_dir(spark, "term-counts")
    (documents.select(F.col("doc_id").cast("long"), "text")
     .mapInArrow(_count_terms(spark.sparkContext.broadcast(encoded.dictionary)), COUNTS_SCHEMA).write.parquet(path))
    counts = spark.read.parquet(path)
    totals = counts.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    n_documents, all_terms = totals[0], totals[1] or 0
    holders = np.zeros(len(encoded.dictionary), np.int64)
    held = (counts.select("terms").mapInArrow(_holders(len(holders)), "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).toPandas())
    holders[held.term.to_numpy(np.int64)] = held.n
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holders.tolist()])
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    groups = _item_groups(encoded.indices.to_numpy(), n_terms, sizes, weights)
    found = counts.mapInArrow(_search(spark.sparkContext.broadcast(groups), n_documents, all_terms, k),
                              "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ids = spark.createDataFrame(list(enumerate(items.column("item_id").to_pylist())), "item long, item_id long")
    return best.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for each item (``item_id``, ``text``).

    Columns: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``; only scores above 0.
    """
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    ranked = items.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for number in range(blocks):
        found = _ranked_block(documents, items.where(block == number).toArrow(), k)
        ranked = ranked if found is None else ranked.union(found)
    return ranked


def benchmark_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    documents, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_documents(documents, items)

"""The trie of all conversations' beginnings: what they share, and what storing it once saves.

Conversations that begin with the same turns share the nodes of those turns. Every node is named
by a 128-bit digest of its turns. The nodes that very many conversations share, at most
``MOST_UPPER`` of them, form the upper trie. Below it hang whole subtrees, each passed through by a
bounded number of conversations, and Spark deals those out to tasks. A task gives the digests of
its subtrees places in flat numpy arrays by a minimal perfect hash, scatters the counts into them,
and adds them up through an array of parents' places, the deepest nodes first. The upper trie is
added up the same way from the totals of the subtrees.

``conversation_trie`` defines its result for odd input: a null role or text counts as empty; turns
are ordered by ``turn``, nulls first, equal ones by their content; repeated turns all count; rows
without a conv_id are left out; other columns are ignored; a listed conversation without turns
belongs to the root alone; without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from ridelake.llm.texts import flat_bytes

#: Nodes of the upper trie at most, and the conversations that pass through each of them at least.
MOST_UPPER, LEAST_SHARED = 100_000, 256
#: Chain places held by a task before it builds the nodes of the subtrees read so far.
HELD_PLACES = 1 << 20
ROOT = bytes(16)

NODE_SCHEMA = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, ends_sha256 string, node binary, above binary")


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation: the digests of its beginnings, root included, and the last texts' sizes."""
    def made(rows: list[tuple]) -> pa.RecordBatch:
        ids, nodes, sizes = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(nodes, pa.binary()), pa.array(sizes, pa.binary())],
            ["conv_id", "nodes", "sizes"])

    rows, held, current, nodes, sizes = [], 0, None, [], []
    for batch in batches:
        for conv, content, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "content", "size"))):
            if conv != current:
                if nodes:
                    rows.append((current, b"".join(nodes), np.array(sizes, np.int64).tobytes()))
                    held += len(nodes)
                current, nodes, sizes = conv, [ROOT], [0]
                if held > HELD_PLACES:
                    yield made(rows)
                    rows, held = [], 0
            if content is not None:
                nodes.append(hashlib.blake2b(nodes[-1] + content, digest_size=16).digest())
                sizes.append(size)
    if nodes:
        yield made([*rows, (current, b"".join(nodes), np.array(sizes, np.int64).tobytes())])


def chains(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``nodes`` and ``sizes`` of each conversation; only digests of texts are shuffled."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)), 1, 16)
    listed = (turns if conversations is None else conversations).select(F.col("conv_id").cast("long")).distinct()
    nothing = [F.lit(None).cast(t).alias(n) for n, t in (("turn", "long"), ("content", "binary"), ("size", "long"))]
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), content.alias("content"),
                        F.length(text).cast("long").alias("size")).unionByName(listed.select("conv_id", *nothing))
    return (rows.where("conv_id is not null").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "content")
            .mapInArrow(_chains, "conv_id long, nodes binary, sizes binary"))


def node_places(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """A minimal perfect hash of 128-bit keys: each row's place from 0 to the number of distinct keys.

    Every level hashes the keys that are left to as many places. A place that holds one key, checked
    by comparing whole keys, is final; keys that share one go to the next level.
    """
    places, left, filled, level = np.empty(len(keys), np.int64), np.arange(len(keys)), 0, np.uint64(0)
    while len(left):
        own = keys[left]
        mixed = (own[:, 0] ^ (own[:, 1] * (level * np.uint64(2) + np.uint64(1)))) * np.uint64(0x9E3779B97F4A7C15)
        at = ((mixed >> np.uint64(32)) % np.uint64(len(left))).astype(np.int64)
        holder = np.empty(len(left), np.int64)
        holder[at] = left
        shared = np.zeros(len(left), bool)
        shared[at[(keys[holder[at]] != own).any(1)]] = True
        final, used = ~shared[at], np.zeros(len(left), bool)
        used[at[final]] = True
        places[left[final]] = filled + (np.cumsum(used) - 1)[at[final]]
        filled, left, level = filled + int(used.sum()), left[~final], level + np.uint64(1)
    return places, filled


def _keys(nodes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(nodes).view("<u8").reshape(-1, 2)


def add_up(values: np.ndarray, parents: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Each node's value plus those of all nodes below it; ``parents`` holds places, -1 for none."""
    total, order = values.copy(), np.argsort(depths, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)[::-1]:
        inner = level[parents[level] >= 0]
        np.add.at(total, parents[inner], total[inner])
    return total


def _hashed_ends(ends: np.ndarray, convs: np.ndarray, n: int) -> list[str]:
    """For each place, the SHA-256 of the conversations that end there, in ascending order."""
    order = np.lexsort((convs, ends))
    ids = convs[order].tolist()
    borders = np.searchsorted(ends[order], np.arange(n + 1)).tolist()
    return [hashlib.sha256(",".join(map(str, ids[a:b])).encode()).hexdigest()
            for a, b in zip(borders[:-1], borders[1:])]


def _lower_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of whole subtrees, from the ends of the chains that pass through them."""
    def built(rows: list[dict]) -> pa.RecordBatch:
        lengths = np.array([len(r["nodes"]) // 16 for r in rows])
        keys = _keys(np.frombuffer(b"".join(r["nodes"] for r in rows), np.uint8))
        sizes = np.frombuffer(b"".join(r["sizes"] for r in rows), np.int64)
        convs = np.repeat(np.array([r["conv_id"] for r in rows], np.int64), lengths)
        last = np.cumsum(lengths) - 1
        first = last - lengths + 1
        places, n = node_places(keys)
        before = np.concatenate([[-1], places[:-1]])
        before[first] = -1
        row, parents, least = np.empty(n, np.int64), np.empty(n, np.int64), np.full(n, np.iinfo(np.int64).max)
        row[places], parents[places] = np.arange(len(places)), before
        np.minimum.at(least, places, convs)
        counts, children = np.bincount(places, minlength=n), np.bincount(parents[parents >= 0], minlength=n)
        chain = np.repeat(np.arange(len(rows)), lengths)[row]
        depths = np.array([r["depth"] for r in rows])[chain] + row - first[chain]
        tops = [rows[c] if p < 0 else None for c, p in zip(chain.tolist(), parents.tolist())]
        parent_convs = [t["above_conv"] if t else p for t, p in zip(tops, least[parents].tolist())]
        columns = [least, depths, parent_convs, counts, children, add_up((children == 0).astype(np.int64), parents, depths),
                   add_up((counts - 1) * sizes[row], parents, depths)]
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns), pa.array(_hashed_ends(places[last], convs[last], n)),
             pa.array([k.tobytes() for k in keys[row]], pa.binary()),
             pa.array([t["above"] if t else None for t in tops], pa.binary())],
            [f.split()[0] for f in NODE_SCHEMA.split(", ")])

    rows, held = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if held > HELD_PLACES and row["top"] != rows[-1]["top"]:
                yield built(rows)
                rows, held = [], 0
            rows.append(row)
            held += len(row["nodes"]) // 16
    if rows:
        yield built(rows)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many conversations of a batch pass through each node."""
    for batch in batches:
        if not batch.num_rows:
            continue
        flat, borders = flat_bytes(batch.column("nodes"))
        keys, borders = _keys(flat), borders // 16
        sizes = flat_bytes(batch.column("sizes"))[0].copy().view(np.int64)
        places, n = node_places(keys)
        row, least = np.empty(n, np.int64), np.full(n, np.iinfo(np.int64).max)
        row[places] = np.arange(len(places))
        convs = np.repeat(batch.column("conv_id").to_numpy(), np.diff(borders))
        np.minimum.at(least, places, convs)
        depths = row - borders[np.searchsorted(borders, row, side="right") - 1]
        above = [keys[r - 1].tobytes() if d else None for r, d in zip(row.tolist(), depths.tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array([k.tobytes() for k in keys[row]], pa.binary()), pa.array(above, pa.binary()), pa.array(depths),
             pa.array(sizes[row]), pa.array(np.bincount(places, minlength=n)), pa.array(least)],
            ["node", "above", "depth", "size", "n_convs", "conv_id"])


def _below(upper: dict[bytes, int]) -> Callable:
    """Cuts each chain where it leaves the upper trie; ``upper`` maps its nodes to conversations."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, nodes, sizes in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "nodes", "sizes"))):
                depth = 1
                while depth * 16 < len(nodes) and nodes[depth * 16:depth * 16 + 16] in upper:
                    depth += 1
                above = nodes[depth * 16 - 16:depth * 16] if ROOT in upper else None
                depth = depth if above else 0
                rows.append((conv, nodes[depth * 16:depth * 16 + 16], depth, above, upper.get(above),
                             nodes[depth * 16:], sizes[depth * 8:]))
            types = [pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.binary()]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                    ["conv_id", "top", "depth", "above", "above_conv", "nodes", "sizes"])

    return cut


def _joined_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's sorted runs of ids, fed in one by one."""
    node, hasher = None, None

    def made() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([hasher.hexdigest()])],
                                          ["node", "ends_sha256"])

    for batch in batches:
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if key == node:
                hasher.update(b",")
            else:
                if hasher:
                    yield made()
                node, hasher = key, hashlib.sha256()
            hasher.update(ids.encode())
    if hasher:
        yield made()


def _upper_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of the upper trie with the totals of the subtrees below them added up."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    column = lambda name: table.column(name).to_numpy()
    nodes = table.column("node").to_pylist()
    place = {node: i for i, node in enumerate(nodes)}
    parents = np.array([place.get(above, -1) for above in table.column("above").to_pylist()])
    convs, depths = column("conv_id"), column("depth")
    children = np.bincount(parents[parents >= 0], minlength=len(nodes)) + column("n_children")
    leaves = column("n_leaves") + (children == 0)
    saved = column("saved_tokens") + (column("n_convs") - 1) * column("size")
    ends = pc.fill_null(table.column("ends_sha256"), hashlib.sha256().hexdigest()).combine_chunks()
    yield pa.RecordBatch.from_arrays(
        [pa.array(convs), pa.array(depths), pa.array(convs[parents], mask=parents < 0), pa.array(column("n_convs")),
         pa.array(children), pa.array(add_up(leaves, parents, depths)), pa.array(add_up(saved, parents, depths)),
         ends.cast(pa.string()), pa.array(nodes, pa.binary()), pa.nulls(len(nodes), pa.binary())],
        [f.split()[0] for f in NODE_SCHEMA.split(", ")])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` (``conv_id``) may list conversations that have no turns. Columns: ``conv_id``,
    the smallest conversation through the node; ``depth``; ``parent_conv_id``, that of the parent;
    ``n_convs``, the conversations through it; ``n_children``; ``n_leaves``, childless nodes in its
    subtree; ``saved_tokens``, the characters that storing shared turns once saves in its subtree;
    ``ends_sha256``, a hash of the conversations that end there; ``node``, its digest.
    """
    made = chains(turns, conversations).checkpoint()
    counts = (made.mapInArrow(_counted, "node binary, above binary, depth long, size long, n_convs long, conv_id long")
              .groupBy("node").agg(F.min("above").alias("above"), F.min("depth").alias("depth"), F.min("size").alias("size"),
                                   F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")))
    places = made.agg(F.sum(F.octet_length("nodes") / 16)).first()[0] or 0
    # A node takes one place in each chain through it, so this bound keeps the upper trie small.
    upper = counts.where(F.col("n_convs") > max(LEAST_SHARED, places / MOST_UPPER)).checkpoint()
    tops = {bytes(row.node): row.conv_id for row in upper.select("node", "conv_id").collect()}
    cut = made.mapInArrow(_below(tops), "conv_id long, top binary, depth long, above binary, above_conv long, "
                                        "nodes binary, sizes binary")
    lower = (cut.where("octet_length(nodes) > 0").repartition("top").sortWithinPartitions("top")
             .mapInArrow(_lower_nodes, NODE_SCHEMA).checkpoint())
    below = (lower.where("above is not null").groupBy(F.col("above").alias("node"))
             .agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
                  F.sum("saved_tokens").alias("saved_tokens")))
    run = F.shiftright("conv_id", 16).alias("run")
    ends = (cut.where("octet_length(nodes) = 0").groupBy(F.col("above").alias("node"), run)
            .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
            .repartition("node").sortWithinPartitions("node", "run").select("node", "ids")
            .mapInArrow(_joined_hash, "node binary, ends_sha256 string"))
    totals = (upper.join(below, "node", "left").join(ends, "node", "left")
              .fillna(0, ["n_children", "n_leaves", "saved_tokens"]))
    return lower.unionByName(totals.repartition(1).mapInArrow(_upper_nodes, NODE_SCHEMA)).drop("above")

"""SentencePiece encoding through a relational lattice of words and pieces.

Texts are cut into words at places that no piece of the model spans. For the frequent words
Spark builds a lattice: every substring up to the longest piece is joined to the piece table,
the matches are the edges of their word, and a fold over them finds the word's pieces. The
encoded words, a table of bounded size, go to all tasks, which look up the words of every whole
text; a rare word is folded there the same way.

The fold follows the model: a unigram model takes the path with the greatest sum of scores, a
BPE model joins the best-scored neighbours until none is left to join. Characters without a
piece become byte pieces, or the unknown piece. Ids equal those of the sentencepiece library for
models that leave texts unnormalised, as most models with byte pieces do.

Null texts count as empty and have no ids. Rows come back one for one, other columns ignored.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ridelake.llm.texts import cut_pieces, distinct_pieces, flat_bytes, gather_runs, sum_runs, text_blocks
from ridelake.llm.word_counts import most_frequent

SPACE = "▁"
#: Most words in the shared table, and the characters a word in it may have.
TABLE_WORDS, TABLE_CHARS = 1 << 19, 32
#: Rare words that a task remembers before it starts anew.
CACHED_WORDS = 100_000


class Pieces(NamedTuple):
    """A SentencePiece model: the score and id of each piece of text, spaces written as such."""

    texts: dict[str, tuple[float, int]]
    decoded: list[bytes]
    first_byte: int | None  # the id of byte 0, others follow
    unknown: int
    is_bpe: bool

    def fallback(self, char: str) -> list[int]:
        if self.first_byte is None:
            return [self.unknown]
        return [self.first_byte + b for b in char.replace(" ", SPACE).encode()]


def load_pieces(model_file: str, is_bpe: bool = True) -> Pieces:
    """Read a model file. BPE and unigram models look alike, so ``is_bpe`` tells which it is."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    texts, decoded, first_byte = {}, [], None
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace(SPACE, " ")
        if model.is_byte(i):
            first_byte = i if first_byte is None else first_byte
            decoded.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            decoded.append(b" \xe2\x81\x87 " if model.is_unknown(i) else b"")
        else:
            texts[piece] = (model.get_score(i), i)
            decoded.append(piece.encode())
    return Pieces(texts, decoded, first_byte, model.unk_id(), is_bpe)


def joined_bytes(pieces: Pieces) -> np.ndarray:
    """Whether some piece has byte ``b`` right after byte ``a``, at ``a * 256 + b``."""
    flat, borders = flat_bytes(pa.array(pieces.texts, pa.string()))
    inside = np.ones(len(flat), bool)
    inside[borders[:-1][borders[:-1] < len(flat)]] = False
    at = np.flatnonzero(inside)
    joined = np.zeros(1 << 16, bool)
    joined[flat[at - 1].astype(int) * 256 + flat[at]] = True
    return joined


def prepared(column: pa.Array) -> pa.Array:
    """Texts as the model sees them: a space in front of each that is not empty."""
    column = pc.replace_substring(pc.fill_null(column, ""), SPACE, " ")
    return pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise(" ", column, ""))


def word_starts(flat: np.ndarray, borders: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Where words begin: at texts and where no piece spans two neighbouring bytes."""
    begins = np.zeros(len(flat) + 1, bool)
    if len(flat) > 1:
        begins[1:-1] = ~joined[(flat[:-1].astype(np.uint16) << 8) | flat[1:]] & ((flat[1:] & 0xC0) != 0x80)
    begins[borders[:-1]] = True
    return np.flatnonzero(begins[:-1])


def fold_word(word: str, pieces: Pieces) -> list[int]:
    """The ids of one word, by the same rule as ``encoded_words``."""
    texts = pieces.texts
    if not pieces.is_bpe:
        longest = max(map(len, texts), default=1)
        lowest = min((s for s, _ in texts.values()), default=0.0) - 10
        best = [(0.0, 0)] + [(-np.inf, 0)] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - longest), end):
                score = texts.get(word[start:end], (lowest if end - start == 1 else -np.inf,))[0]
                if best[start][0] + score > best[end][0]:
                    best[end] = best[start][0] + score, start
        cuts = [len(word)]
        while cuts[-1]:
            cuts.append(best[cuts[-1]][1])
        symbols = [word[a:b] for a, b in zip(cuts[:0:-1], cuts[-2::-1])]
    else:
        symbols, after = list(word), list(range(1, len(word) + 1))
        before = list(range(-1, len(word) - 1))
        queue = []

        def offer(left: int) -> None:
            right = after[left]
            if right < len(symbols) and (found := texts.get(text := symbols[left] + symbols[right])):
                heapq.heappush(queue, (-found[0], left, right, text))

        for i in range(len(symbols)):
            offer(i)
        while queue:
            _, left, right, text = heapq.heappop(queue)
            if after[left] != right or symbols[left] + symbols[right] != text or not symbols[left]:
                continue
            symbols[left], symbols[right], after[left] = text, "", after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            offer(left)
            if before[left] >= 0:
                offer(before[left])
    return [i for s in symbols if s for i in ([texts[s][1]] if s in texts else pieces.fallback(s))]


def _joined_best(cuts: Column, edges: Column) -> Column:
    """``cuts`` without the border inside the best edge that joins two neighbouring symbols."""
    position = lambda place: F.array_position(cuts, place)
    fitting = F.filter(edges, lambda e: (position(e.start) > 0) & (position(e.end) == position(e.start) + 2))
    best = F.array_max(F.transform(fitting, lambda e: F.struct(
        e.score.alias("score"), (-e.start).alias("left"), F.get(cuts, position(e.start).cast("int")).alias("middle"))))
    return F.when(F.size(fitting) == 0, cuts).otherwise(F.array_remove(cuts, best.middle))


def _best_path(edges: Column, size: Column) -> Column:
    """The borders on the path with the greatest sum of scores, over edges sorted by their end."""
    start = F.array(F.struct(F.lit(0.0).alias("score"), F.array(F.lit(0)).alias("cuts")))

    def extended(paths: Column, end: Column) -> Column:
        ways = F.transform(F.filter(edges, lambda e: e.end == end), lambda e: F.struct(
            (F.get(paths, e.start).score + e.score).alias("score"),
            F.concat(F.get(paths, e.start).cuts, F.array(end)).alias("cuts")))
        return F.concat(paths, F.array(F.array_max(ways)))

    return F.aggregate(F.sequence(F.lit(1), size), start, extended, lambda paths: F.element_at(paths, -1).cuts)


def encoded_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Encode distinct words of at most 32 characters: ``word`` and ``ids``.

    Substrings are joined to the piece table, whose size the model bounds, and grouped by word.
    """
    spark = words.sparkSession
    table = spark.createDataFrame([(p, float(s), i) for p, (s, i) in pieces.texts.items()],
                                  "piece string, score double, id int")
    longest = max(map(len, pieces.texts), default=1)
    lowest = min((s for s, _ in pieces.texts.values()), default=0.0) - 10
    size = F.length("word")
    substrings = (words.select("word", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
                  .select("word", "start", F.explode(F.sequence(
                      F.col("start") + 1, F.least(size, F.col("start") + longest))).alias("end"))
                  .withColumn("piece", F.expr("substring(word, start + 1, end - start)")))
    code = F.hex(F.encode(F.when(F.col("piece") == " ", SPACE).otherwise(F.col("piece")), "UTF-8"))
    fallback = F.array(F.lit(pieces.unknown)) if pieces.first_byte is None else F.transform(
        F.sequence(F.lit(1), F.length(code), F.lit(2)),
        lambda i: F.conv(F.substring(code, i, F.lit(2)), 16, 10).cast("int") + pieces.first_byte)
    edges = (substrings.join(F.broadcast(table), "piece", "left").where("id is not null or end = start + 1")
             .select("word", F.struct("start", "end", F.coalesce("score", F.lit(lowest)).alias("score"),
                                      F.when(F.col("id").isNull(), fallback).otherwise(F.array("id")).alias("ids")
                                      ).alias("edge"))
             .groupBy("word").agg(F.collect_list("edge").alias("edges")))
    if pieces.is_bpe:
        joins = F.filter("edges", lambda e: e.end > e.start + 1)
        cuts = F.aggregate(F.sequence(F.lit(1), size), F.sequence(F.lit(0), size),
                           lambda cuts, _: _joined_best(cuts, F.col("joins")))
        folded = edges.withColumn("joins", joins).withColumn("cuts", cuts)
    else:
        folded = edges.withColumn("cuts", _best_path(F.col("edges"), size))
    chosen = F.filter("edges", lambda e: F.array_position("cuts", e.end) == F.array_position("cuts", e.start) + 1)
    chosen = F.filter(chosen, lambda e: F.array_contains("cuts", e.start))
    return folded.select("word", F.flatten(F.transform(F.array_sort(chosen), lambda e: e.ids)).alias("ids"))


def _count_words(joined: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, int] = {}

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(held.values(), pa.int64())],
                                              ["word", "n"])

        for block in text_blocks(batches):
            flat, borders = flat_bytes(prepared(block.column("text")))
            cuts = np.append(np.unique(borders[:-1][borders[:-1] < borders[1:]]), len(flat))
            codes, words = distinct_pieces(flat, word_starts(flat, cuts, joined))
            for word, n in zip(words, np.bincount(codes, minlength=len(words)).tolist()):
                if len(word) <= TABLE_CHARS:
                    held[word] = held.get(word, 0) + n
            if len(held) > CACHED_WORDS:
                yield counted()
                held = {}
        if held:
            yield counted()

    return count


def frequent_words(documents: DataFrame, pieces: Pieces, most: int = TABLE_WORDS) -> DataFrame:
    """The most frequent words, ``most`` at most."""
    counts = (documents.select("text").mapInArrow(_count_words(joined_bytes(pieces)), "word string, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).checkpoint())
    return most_frequent(counts, most).select("word")


class WordTable:
    """Encodes texts in a task: looks frequent words up, and folds the others."""

    def __init__(self, pieces: Pieces, words: pa.Array, ids: np.ndarray, ends: np.ndarray):
        self.pieces, self.joined = pieces, joined_bytes(pieces)
        self._words, self._ids, self._ends = words, ids, ends
        self._folded: dict[str, list[int]] = {}
        lengths = np.array([len(d) for d in pieces.decoded])
        self._bytes, self._sizes = np.frombuffer(b"".join(pieces.decoded), np.uint8), lengths
        self._starts = np.cumsum(lengths) - lengths

    def _fold(self, word: str) -> list[int]:
        if word not in self._folded:
            if len(self._folded) > CACHED_WORDS:
                self._folded = {}
            self._folded[word] = fold_word(word, self.pieces)
        return self._folded[word]

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and where each word's ids begin in it and how many they are."""
        places = pc.fill_null(pc.index_in(words, value_set=self._words), -1).to_numpy(zero_copy_only=False)
        rare = np.flatnonzero(places < 0)
        folded = [self._fold(word) for word in words.take(pa.array(rare)).to_pylist()]
        ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum([len(f) for f in folded], dtype=np.int64)])
        places = places.astype(np.int64)
        places[rare] = len(self._ends) - 1 + np.arange(len(rare))
        ids = np.concatenate([self._ids, np.array([i for f in folded for i in f], np.int32)])
        return ids, ends[places], ends[places + 1] - ends[places]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the borders between the texts."""
        flat, borders = flat_bytes(prepared(column))
        full = borders[:-1] < borders[1:]
        cuts = np.append(borders[:-1][full], len(flat))
        starts = word_starts(flat, cuts, self.joined)
        words = cut_pieces(flat, starts).dictionary_encode()
        ids, first, lengths = self._look_up(words.dictionary)
        codes = words.indices.to_numpy()
        lengths = lengths[codes]
        counts = np.zeros(len(column), np.int64)
        counts[full] = sum_runs(lengths, np.searchsorted(starts, cuts))
        return gather_runs(ids, first[codes], lengths), np.concatenate([[0], np.cumsum(counts)])

    def decode(self, ids: np.ndarray, borders: np.ndarray) -> pa.Array:
        """The texts of runs of ids, as bytes without the space in front."""
        sizes = self._sizes[ids]
        flat = gather_runs(self._bytes, self._starts[ids], sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)])[borders]
        keep = np.ones(len(flat), bool)
        first = ends[:-1][ends[:-1] < ends[1:]]
        keep[first[flat[first] == 32]] = False
        ends = np.concatenate([[0], np.cumsum(keep)])[ends].astype(np.int64)
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(flat[keep])])


def word_table(documents: DataFrame, pieces: Pieces):
    """A broadcast of the frequent words with their ids, as arguments of ``WordTable``."""
    found = encoded_words(frequent_words(documents, pieces), pieces).toArrow()
    ids = found.column("ids").combine_chunks()
    ids = pa.concat_arrays(ids.chunks) if isinstance(ids, pa.ChunkedArray) else ids
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))]).astype(np.int64)
    flat = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int32)
    words = pa.concat_arrays([pa.array([], pa.string()), *(c.cast(pa.string()) for c in found.column("word").chunks)])
    return documents.sparkSession.sparkContext.broadcast((pieces, words, flat, ends))


def encode_documents(documents: DataFrame, model_file: str | None = None,
                     model_name: str = "piece_bpe_32k.model", is_bpe: bool = True) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens``, and whether the ids decode to the very text (``restored``).

    ``model_file`` is read by the caller only; by default it is ``model_name`` in the folder that
    TOKENIZER_DIR names. A text with U+2581, which the model takes for a space, is not restored.
    """
    pieces = load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], model_name), is_bpe)
    shared = word_table(documents, pieces)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(*shared.value)  # goes with the task, so that no worker keeps an old one
        for block in text_blocks(batches):
            ids, borders = table.encode(block.column("text"))
            texts = pc.fill_null(block.column("text"), "").cast(pa.large_binary())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(ids, pa.int32())),
                 pa.array(np.diff(borders), pa.int64()), pc.equal(table.decode(ids, borders), texts)],
                ["doc_id", "ids", "n_tokens", "restored"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, n_tokens long, restored boolean")


def decode_documents(encoded: DataFrame, model_file: str | None = None,
                     model_name: str = "piece_bpe_32k.model") -> DataFrame:
    """``doc_id`` and ``text`` of encoded documents. Null ids give an empty text."""
    pieces = load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], model_name))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(pieces, pa.array([], pa.string()), np.empty(0, np.int32), np.zeros(1, np.int64))
        for batch in batches:
            lists = batch.column("ids")
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            texts = table.decode(ids, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([t.as_py().decode("utf-8", "replace") for t in texts], pa.string())],
                ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(decode, "doc_id long, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))

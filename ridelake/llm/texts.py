"""Arrow text columns as flat numpy byte arrays, for work on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once in a Python worker; a longer single text forms its own block.
BLOCK_BYTES = 4 << 20


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts have about ``max_bytes`` together."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row (null: empty), and the n + 1 text borders."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    borders = np.frombuffer(offsets, np.int64 if large else np.int32)
    borders = borders[column.offset:column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return flat[borders[0]:borders[-1]], borders - borders[0]


def cut_pieces(flat: np.ndarray, starts: np.ndarray) -> pa.StringArray:
    """Cut UTF-8 bytes before each of ``starts``, the first of which is 0."""
    offsets = np.append(starts, len(flat)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(flat)))


def distinct_pieces(flat: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Cut UTF-8 bytes before each of ``starts``: each piece's code, and the text of each code."""
    if not len(starts):
        return np.empty(0, np.int64), []
    encoded = cut_pieces(flat, starts).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_pylist()


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


def sum_runs(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two neighbouring borders."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[borders[1:]] - total[borders[:-1]]


def byte_runs(flat: np.ndarray, borders: np.ndarray, inside: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """The runs of bytes that are ``inside``, text by text, and each text's number of runs."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = borders[:-1][borders[:-1] < borders[1:]]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    begins[:] = inside
    begins[:-1] &= ~inside[1:]
    begins[first[1:] - 1] = inside[first[1:] - 1]
    offsets = np.concatenate([[0], np.cumsum(np.flatnonzero(begins) + 1 - starts)]).astype(np.int32)
    runs = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(flat[inside]))
    return runs, np.diff(np.searchsorted(starts, borders))


def lower_ascii(flat: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((flat >= 65) & (flat <= 90), flat + 32, flat).astype(np.uint8)

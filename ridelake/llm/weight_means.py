"""Weights that many tasks train at once: how tasks hand them on, and their mean."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: What a task that trains returns: its weights in a row, and the steps it took.
TRAINED = "weights binary, steps long"
#: Rows of weights that reach the driver after a round at most.
MEANS = 32


def weights_row(weights: dict[str, np.ndarray], steps: int) -> Iterator[pa.RecordBatch]:
    """Trained weights as a row of ``TRAINED``; none without steps."""
    flat = np.concatenate([w.ravel() for w in weights.values()]).astype("<f4")
    if steps:
        yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()], pa.binary()), pa.array([steps], pa.int64())],
                                         ["weights", "steps"])


def _shaped(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    cuts = np.cumsum([w.size for w in like.values()])[:-1]
    return {name: part.reshape(w.shape) for (name, w), part in zip(like.items(), np.split(flat, cuts))}


def _mean(rows: Iterator[tuple[bytes, int]], like: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], int]:
    """The mean of trained weights, each counted by its steps."""
    total, steps = 0.0, 0
    for raw, own in rows:
        total, steps = total + np.frombuffer(raw, "<f4").astype(float) * own, steps + own
    return (_shaped((total / steps).astype(np.float32), like), steps) if steps else (like, 0)


def mean_of_tasks(trained: DataFrame, before: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The mean of all rows of ``trained`` (``TRAINED``), or the weights ``before`` if there are none."""
    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b.column("weights").to_pylist(), b.column("steps").to_pylist()))
        yield from weights_row(*_mean(rows, before))

    means = trained.repartition(MEANS).mapInArrow(mean, TRAINED).collect()
    return _mean(((row.weights, row.steps) for row in means), before)[0]

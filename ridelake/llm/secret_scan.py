"""Secret scan: pattern rules, and a small character network that finds what the rules miss.

The rules find assignments to secret-like names, access keys and long hexadecimal strings. Every
other long token is a candidate, and so is one of 6 or more characters after a colon, an equals
sign or an opening quote. A convolutional network reads the whole token and the text around it, a
long one in several windows, and reports it when a window looks like a secret. Rule findings
always stay.

The network is trained on the labelled findings of all documents: tokens that a rule found are
positive, other candidates negative. In half of the positives the text before the token is blanked,
so that the network learns to know secrets by their characters too. In every pass each task goes on
from the common weights with its own part of the findings, and the mean of all tasks' weights begins
the next pass. Scores are calibrated on a fifth of the findings, kept aside, and the threshold is the
highest that still finds ``min_recall`` of their secrets.

Offsets count code points, ends are exclusive. Null counts as empty. Without labelled findings of
both kinds only the rules apply. Other columns pass through ``find_secrets``, which replaces
``spans`` and ``rule_spans``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ridelake.llm.weight_means import TRAINED, mean_of_tasks, weights_row
from ridelake.session import new_work_dir

#: Rules in the order in which findings with the same start are listed: name, pattern, group
#: whose length counts, and least length.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
#: The same findings as the last rule's, found faster.
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"""([A-Za-z0-9+/_.=-]{16,})|(?:[:=]\x20*["']?|(?<!\w)["'])([A-Za-z0-9+/_.=-]{6,})""")
#: Characters of a candidate from one window to the next, those read before them, and in all.
STEP, BEFORE, WINDOW = 48, 24, 96
FILTERS, WIDTH = 24, 5
#: Windows for which one more task trains.
TASK_WINDOWS = 20_000
MIN_RECALL, EPOCHS = 0.98, 12
#: Outputs of the network are counted in steps of 1 / STEPS for calibration.
STEPS = 100


class SecretNetwork(NamedTuple):
    """One-hot characters, a convolution, the maximum over the window, and a logistic output."""

    kernel: np.ndarray  # WIDTH x 128 x FILTERS
    bias: np.ndarray
    output: np.ndarray  # FILTERS + 1
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 2.0  # reports nothing

    def responses(self, codes: np.ndarray) -> np.ndarray:
        places = codes.shape[1] - WIDTH + 1
        return self.bias + sum(self.kernel[k][codes[:, k:k + places]] for k in range(WIDTH))

    def logits(self, codes: np.ndarray) -> np.ndarray:
        best = np.maximum(self.responses(codes).max(1), 0)
        return best @ self.output[:-1] + self.output[-1]

    def scores(self, windows: list[str]) -> np.ndarray:
        if not windows:
            return np.empty(0)
        found = [self.logits(encode(windows[i:i + 512])) for i in range(0, len(windows), 512)]
        return sigmoid(np.concatenate(found) * self.scale[0] + self.scale[1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def encode(windows: list[str]) -> np.ndarray:
    """Character codes below 128; other characters count as 127, missing ones as 0."""
    text = "".join(w[:WINDOW].ljust(WINDOW, "\0") for w in windows)
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 127).reshape(-1, WINDOW)


def rule_findings(text: str) -> list[tuple[int, int, int]]:
    """(start, rule number, end) of all rule findings, in order."""
    found = []
    for number, (name, pattern, group, least) in enumerate(RULES):
        for m in (LONG_HEX if name == "hex" else pattern).finditer(text):
            if len(m[group]) >= least:
                found.append((m.start(), number, m.end()))
    return sorted(found)


def candidates(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, bool]]:
    """(start, end, whether a rule found it) of long tokens, and of shorter ones that are given as values."""
    for m in CANDIDATE.finditer(text):
        start, end = m.span(m.lastindex)
        yield start, end, any(a < end and b > start for a, _, b in known)


def window(text: str, start: int) -> str:
    return text[max(0, start - BEFORE):start].rjust(BEFORE, "\0") + text[start:start + WINDOW - BEFORE]


def windows_of(text: str, start: int, end: int) -> list[str]:
    """Windows that together show all of a candidate and the text on both sides."""
    return [window(text, at) for at in range(start, end, STEP)]


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(shown, label) for text in batch.column("text").to_pylist() if text
                for start, end, label in candidates(text, rule_findings(text))
                for shown in {window(text, start), window(text, end - 1 - (end - 1 - start) % STEP)}]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                          pa.array([r[1] for r in rows], pa.bool_())], ["window", "secret"])


def new_network(seed: int = 0) -> SecretNetwork:
    """A network before training, which reports nothing."""
    rng = np.random.default_rng(seed)
    return SecretNetwork(rng.normal(0, 0.1, (WIDTH, 128, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.1, FILTERS + 1))


class Trainer:
    """Adam steps that change a network in place; ``share`` of all findings are secrets, which weigh as much as the rest."""

    def __init__(self, model: SecretNetwork, share: float):
        self.model, self.share, self.steps = model, share, 0
        self._moments = [[np.zeros_like(w), np.zeros_like(w)] for w in model[:3]]

    def learn(self, codes: np.ndarray, secret: np.ndarray, rng: np.random.Generator) -> None:
        model, weight = self.model, np.where(secret, 0.5 / self.share, 0.5 / (1 - self.share))
        for batch in np.array_split(rng.permutation(len(codes)), max(1, len(codes) // 128)):
            x, response = codes[batch], model.responses(codes[batch])
            place = response.argmax(1)
            best = np.maximum(np.take_along_axis(response, place[:, None], 1)[:, 0], 0)
            error = (sigmoid(best @ model.output[:-1] + model.output[-1]) - secret[batch]) * weight[batch] / len(batch)
            back = error[:, None] * model.output[:-1] * (best > 0)
            kernel = np.zeros_like(model.kernel)
            for k in range(WIDTH):
                np.add.at(kernel[k], (np.take_along_axis(x, place + k, 1), np.arange(FILTERS)), back)
            self.steps += 1
            slopes = (kernel, back.sum(0), np.append(best.T @ error, error.sum()))
            for w, (m, v), g in zip(model[:3], self._moments, slopes):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(v / (1 - 0.999 ** self.steps)) + 1e-8)


def calibrated(model: SecretNetwork, logits: np.ndarray, secret: np.ndarray, counts: np.ndarray,
               min_recall: float = MIN_RECALL) -> SecretNetwork:
    """The network with a logistic fit of the true labels on its output, and a threshold.

    ``counts`` tells how often each pair of an output and a label occurs.
    """
    total, a, b = counts.sum(), 1.0, 0.0
    spread = 1 + (logits ** 2 @ counts) / total - (logits @ counts / total) ** 2
    for _ in range(200):
        error = (sigmoid(a * logits + b) - secret) * counts / total
        a, b = a - 0.1 * (error @ logits) / spread, b - 0.5 * error.sum()
    scores, found = sigmoid(a * logits[secret] + b), counts[secret]
    order = np.argsort(scores)
    missed = int((found.sum() - 1) * (1 - min_recall))
    threshold = scores[order][np.searchsorted(np.cumsum(found[order]), missed, side="right")]
    return model._replace(scale=(float(a), float(b)), threshold=float(threshold))


def train(windows: list[str], secret: np.ndarray, min_recall: float = MIN_RECALL,
          epochs: int = EPOCHS, seed: int = 0) -> SecretNetwork:
    """Fit a network to windows in memory, four fifths of them; calibrate it on the others."""
    rng, model = np.random.default_rng(seed), new_network(seed)
    if not 0 < secret.sum() < len(secret):
        return model
    codes = encode(windows)
    codes[secret & (rng.random(len(codes)) < 0.5), :BEFORE] = 0
    order = rng.permutation(len(codes))
    aside, rest = order[::5], np.setdiff1d(order, order[::5])
    if not 0 < secret[aside].sum() < len(aside):
        aside = rest = order
    trainer = Trainer(model, secret.mean())
    for _ in range(epochs):
        trainer.learn(codes[rest], secret[rest], rng)
    return calibrated(model, model.logits(codes[aside]), secret[aside], np.ones(len(aside)), min_recall)


def _stored_codes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Character codes and labels of stored findings, blanked where they are marked."""
    codes = encode(batch.column("window").to_pylist())
    codes[batch.column("blank").to_numpy(zero_copy_only=False), :BEFORE] = 0
    return codes, batch.column("secret").to_numpy(zero_copy_only=False)


def _train_part(weights: dict[str, np.ndarray], share: float, seed: int):
    def train_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, rng = Trainer(SecretNetwork(*(w.astype(float) for w in weights.values())), share), np.random.default_rng(seed)
        for batch in batches:
            if batch.num_rows:
                trainer.learn(*_stored_codes(batch), rng)
        yield from weights_row(dict(zip(weights, trainer.model)), trainer.steps)

    return train_part


def _count_outputs(model: SecretNetwork):
    """How often the network gives which output for secrets and for other findings."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, secret = _stored_codes(batch)
            for label in (False, True):
                logits = [model.logits(codes[secret == label][i:i + 512]) for i in range(0, (secret == label).sum(), 512)]
                steps = np.floor(np.clip(np.concatenate([np.empty(0), *logits]), -30, 30) * STEPS).astype(np.int64)
                found, n = np.unique(steps, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), label)),
                                                  pa.array(n.astype(np.int64))], ["step", "secret", "n"])

    return count


def learn_secrets(documents: DataFrame, min_recall: float = MIN_RECALL, epochs: int = EPOCHS,
                  seed: int = 0) -> SecretNetwork:
    """Train and calibrate a network on the labelled findings of all documents."""
    spark, model = documents.sparkSession, new_network(seed)
    path = new_work_dir(spark, "secret-windows")
    documents.select("text").mapInArrow(_labelled, "window string, secret boolean").write.parquet(path)
    part = F.pmod(F.xxhash64("window"), F.lit(10))
    rows = spark.read.parquet(path).select(
        "window", "secret", (part < 2).alias("aside"), (F.col("secret") & (part % 2 == 0)).alias("blank"))
    counts = {(r.aside, r.secret): r["count"] for r in rows.groupBy("aside", "secret").count().collect()}
    total, secrets = sum(counts.values()), sum(n for (_, secret), n in counts.items() if secret)
    if not 0 < secrets < total:
        return model
    rest, aside = (rows.where(~F.col("aside")), rows.where("aside")) if len(counts) == 4 else (rows, rows)

    weights = dict(zip(("kernel", "bias", "output"), model))
    for epoch in range(epochs):
        trained = rest.coalesce(1 + total // TASK_WINDOWS).mapInArrow(
            _train_part(weights, secrets / total, seed + epoch), TRAINED)
        weights = mean_of_tasks(trained, weights)
    model = SecretNetwork(**weights)
    outputs = (aside.mapInArrow(_count_outputs(model), "step long, secret boolean, n long")
               .groupBy("step", "secret").agg(F.sum("n").alias("n")).orderBy("step", "secret").toPandas())
    return calibrated(model, outputs.step.to_numpy(float) / STEPS, outputs.secret.to_numpy(bool),
                      outputs.n.to_numpy(float), min_recall)


def as_text(spans: list[tuple[int, int, int]]) -> str:
    names = [*(name for name, *_ in RULES), "network"]
    return ",".join(f"{names[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(documents: DataFrame, network: SecretNetwork) -> DataFrame:
    """``documents`` with ``rule_spans`` and ``spans``: ``kind:start:end`` by start, comma-joined."""
    kept = [c for c in documents.columns if c not in ("rule_spans", "spans")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*kept).schema.fields)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, maybe, windows, firsts = [], [], [], []
            for i, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                found.append(known := rule_findings(text))
                for start, end, is_known in candidates(text, known):
                    if not is_known:
                        maybe.append((i, start, end))
                        firsts.append(len(windows))
                        windows += windows_of(text, start, end)
            rules = [as_text(spans) for spans in found]
            scores = np.maximum.reduceat(network.scores(windows), firsts) if maybe else []
            for (i, start, end), score in zip(maybe, scores):
                if score >= network.threshold:
                    found[i].append((start, len(RULES), end))
            every = [as_text(sorted(spans)) for spans in found]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(rules, pa.string()),
                                              pa.array(every, pa.string())], [*kept, "rule_spans", "spans"])

    return documents.select(*kept).mapInArrow(scan, f"{schema}, rule_spans string, spans string")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the rules' findings, and all spans."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(documents, learn_secrets(documents))
    counts = [F.regexp_count("rule_spans", F.lit(f"{name}:")).cast("long").alias(f"n_{name}") for name, *_ in RULES]
    return found.select("doc_id", *counts, F.sha2("rule_spans", 256).alias("base_sha256"), "spans")

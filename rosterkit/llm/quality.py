"""Score texts with a small network over random-indexing word vectors.

Every word has a fixed sparse random vector. Its word vector is the sum of the
random vectors of the words around it, over all texts, so words used alike get
similar vectors. A text is the mean of its words' vectors. A two-layer network
maps that to a probability, calibrated by a temperature on rows that it has not
been fitted on.

Words are hashed into a fixed number of slots, so the table of vectors has the
same size for any corpus. Runs of signs are words of their own and capitals
count, as they tell clean prose from debris.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.batches import in_small_batches
from rosterkit.llm.shingles import mix, powers
from rosterkit.session import materialize

SLOTS = 1 << 14
SIZE = 48
AROUND = 2
#: Labelled rows that the network is fitted on, at most about so many.
TRAINING_ROWS = 40_000
HIDDEN = 32
SEGMENT = 1 << 17
SLOTS_IN_PART = 1024
SUMS_IN_GROUP = 512

_VALUES = np.random.default_rng(4).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_SPACE, _SIGN, _LETTER, _DIGIT = range(4)
_CLASS = np.full(256, _SIGN, dtype=np.uint8)
_CLASS[[0x20, *range(0x09, 0x0E)]] = _SPACE
_CLASS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = _LETTER
_CLASS[0x30:0x3A] = _DIGIT
#: Stands for a word that repeats the one before it.
_REPEAT = 0


def _random_vectors() -> np.ndarray:
    """A few ones and minus ones in each slot's vector."""
    random = np.random.default_rng(1)
    vectors = np.zeros((SLOTS, SIZE), dtype=np.float32)
    for _ in range(6):
        vectors[np.arange(SLOTS), random.integers(0, SIZE, SLOTS)] = random.choice([-1, 1], SLOTS)
    return vectors


RANDOM_VECTORS = _random_vectors()


def word_slots(text: bytes | None) -> Iterator[np.ndarray]:
    """The slot of each word, for one segment of the text after the other."""
    text = text or b""
    for at in range(0, len(text), SEGMENT):
        data = np.frombuffer(text, dtype=np.uint8, count=min(SEGMENT, len(text) - at), offset=at)
        kind = _CLASS[data]
        start = np.flatnonzero(np.concatenate(([True], kind[1:] != kind[:-1])))
        up, down = powers(len(data))
        names = mix(np.add.reduceat(_VALUES[data] * up[: len(data)], start) * down[start])
        slots = (names % np.uint64(SLOTS - 1)).astype(np.int64) + 1
        shown = kind[start] != _SPACE
        slots, letters = slots[shown], kind[start][shown] == _LETTER
        again = np.zeros(len(slots), dtype=bool)
        again[1:] = (slots[1:] == slots[:-1]) & letters[1:]
        yield np.where(again, _REPEAT, slots)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((SLOTS, SIZE), dtype=np.float64)

    def add(slots: np.ndarray) -> None:
        padded = np.concatenate([np.zeros((AROUND, SIZE), np.float32), RANDOM_VECTORS[slots], np.zeros((AROUND, SIZE), np.float32)])
        around = sum(padded[k : k + len(slots)] for k in range(2 * AROUND + 1))
        order = np.argsort(slots, kind="stable")
        words, start = np.unique(slots[order], return_index=True)
        sums[words] += np.add.reduceat(around[order], start, axis=0)

    # Texts are joined up to a segment, which lets a few words at their ends meet.
    held: list[np.ndarray] = []
    for batch in in_small_batches(batches):
        for text in batch.column(0).to_pylist():
            held += word_slots(text)
            if sum(map(len, held[-64:])) > SEGMENT // 8 or len(held) >= 64:
                add(np.concatenate(held))
                held = []
    if held and len(slots := np.concatenate(held)):
        add(slots)
    part = TaskContext.get().partitionId()
    parts = [sums[i : i + SLOTS_IN_PART].astype("<f4").tobytes() for i in range(0, SLOTS, SLOTS_IN_PART)]
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(len(parts)), pa.int64()), pa.array([part // SUMS_IN_GROUP] * len(parts), pa.int64()), pa.array(parts, pa.binary())],
        ["part", "task_group", "sums"],
    )


def _add_up(group: pd.DataFrame) -> pd.DataFrame:
    total = np.sum([np.frombuffer(s, dtype="<f4") for s in group["sums"]], axis=0, dtype=np.float64)
    return pd.DataFrame({"part": group["part"].iloc[:1], "task_group": group["task_group"].iloc[0] // SUMS_IN_GROUP, "sums": [total.astype("<f4").tobytes()]})


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Context vectors of all slots, summed over every text and scaled to length one."""
    schema = "part long, task_group long, sums binary"
    sums = texts.select("text").mapInArrow(_contexts, schema)
    # Tasks' sums are added in groups of a bounded size, then those of the groups.
    for _ in range(2):
        sums = sums.groupBy("part", "task_group").applyInPandas(_add_up, schema)
    total = np.zeros((SLOTS // SLOTS_IN_PART, SLOTS_IN_PART * SIZE))
    for row in sums.collect():
        total[row["part"]] += np.frombuffer(row["sums"], dtype="<f4")
    total = total.reshape(SLOTS, SIZE)
    return (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pool(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = shared.value
        for batch in in_small_batches(batches):
            pooled = []
            for text in batch.column(1).to_pylist():
                total, count = np.zeros(SIZE), 0
                for slots in word_slots(text):
                    total += vectors[slots].sum(axis=0)
                    count += len(slots)
                pooled.append(total / max(1, count))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(pooled, pa.list_(pa.float64())).cast(pa.list_(pa.float32()))], ["doc_id", "pooled"])

    return run


class Network(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        x = np.column_stack([(pooled - self.mean) / self.scale, np.ones(len(pooled))])
        return np.column_stack([np.maximum(x @ self.first, 0), np.ones(len(x))]) @ self.second

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def fit(pooled: np.ndarray, labels: np.ndarray, steps: int = 1500, seed: int = 0) -> Network:
    """Fit the network with Adam on four fifths of the rows, and the temperature
    on the rest by the smallest log loss."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(pooled))
    cut = max(1, len(pooled) * 4 // 5)
    used, kept = order[:cut], order[cut:] if cut < len(pooled) else order
    mean, scale = pooled[used].mean(axis=0), pooled[used].std(axis=0) + 1e-4
    x = np.column_stack([(pooled - mean) / scale, np.ones(len(pooled))])
    weights = [random.normal(0, 0.2, (x.shape[1], HIDDEN)), random.normal(0, 0.2, HIDDEN + 1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        rows = used[random.integers(0, len(used), 512)]
        hidden = np.column_stack([np.maximum(x[rows] @ weights[0], 0), np.ones(len(rows))])
        error = (1 / (1 + np.exp(-np.clip(hidden @ weights[1], -30, 30))) - labels[rows]) / len(rows)
        back = np.outer(error, weights[1][:-1]) * (hidden[:, :-1] > 0)
        for k, slope in enumerate((x[rows].T @ back + 1e-4 * weights[0], hidden.T @ error + 1e-4 * weights[1])):
            one, two = moments[k]
            one += 0.1 * (slope - one)
            two += 0.001 * (slope**2 - two)
            weights[k] -= 0.01 * (1 - step / steps) * one / (1 - 0.9**step) / (np.sqrt(two / (1 - 0.999**step)) + 1e-8)
    network = Network(mean, scale, *weights, 1.0)
    logits, truth = network.logits(pooled[kept]), labels[kept]
    temperatures = np.geomspace(0.25, 8, 61)
    losses = [np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / t).mean() for t in temperatures]
    return network._replace(temperature=float(temperatures[int(np.argmin(losses))]))


def score_quality(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """The probability of label 1 for each text.

    Takes ``doc_id`` and ``text`` of the documents and ``doc_id`` and ``label``
    (0 or 1, others are ignored) of those to learn from; only the text enters a
    score. Word vectors are counted over all texts, the network is fitted on at
    most about ``most`` labelled ones. A NULL, empty or blank text is scored
    like any other, as one without words. Without any label every score is 0.5.
    Returns ``doc_id`` and ``score``.
    """
    share = documents.sparkSession.sparkContext.broadcast
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    pooled = materialize(texts.mapInArrow(_pool(share(word_vectors(texts))), "doc_id long, pooled array<float>"))
    known = labels.where("label in (0, 1)").select("doc_id", "label")
    every = max(1, -(-known.count() // most))
    sample = known.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(every)) == 0)
    rows = pooled.join(sample, "doc_id").orderBy("doc_id").select("pooled", "label").toPandas()
    if rows.empty:
        return pooled.select("doc_id", F.lit(0.5).alias("score"))
    network = fit(np.stack(rows["pooled"]).astype(np.float64), rows["label"].to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, SIZE).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(network.probabilities(x))], ["doc_id", "score"])

    return pooled.mapInArrow(run, "doc_id long, score double")

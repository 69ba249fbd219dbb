"""Text quality by a small convolutional network over bytes, in numpy.

Learned filters pass over the bytes of the whole text. Their responses are averaged in
overlapping chunks, a second layer judges each chunk, and the strongest response of any chunk
to each of its filters decides: one formula combines these maxima into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmetry.llm import flat
from cellmetry.llm.labelled import held_out, labelled_sample, labelled_texts
from cellmetry.llm.stored import tidied

#: Bytes under a filter, filters, judges of a chunk; a chunk is two steps long and overlaps the next by one.
WIDTH, FILTERS, JUDGES, STEP = 3, 12, 24, 32
#: Labelled rows of each class to begin with at most, passes over them, rows in a batch.
ROWS, PASSES, BATCH = 1500, 10, 25
#: Size of a step when the network goes on to learn from all labelled rows, and tasks that add up what was learned.
RATE, ADDERS = 0.001, 16
#: Bytes that are filtered at a time when texts are scored.
PART = 1 << 16


class Network:
    """The network's weights, with scoring and learning."""

    def __init__(self, seed: int = 7, untrained: bool = False) -> None:
        chance = np.random.default_rng(seed)
        self.weights = {
            "filters": chance.normal(0, 0.4, (WIDTH, 256, FILTERS)), "bias": np.zeros(FILTERS),
            "judges": chance.normal(0, 1.0, (FILTERS, JUDGES)), "judges_bias": np.zeros(JUDGES),
            "last": chance.normal(0, 0.0 if untrained else 0.3, JUDGES), "last_bias": np.zeros(1),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def respond(self, data: np.ndarray) -> np.ndarray:
        """Each filter's response at each byte but the last WIDTH - 1."""
        tables, many = self.weights["filters"], len(data) - WIDTH + 1
        out = tables[0].take(data[:many], 0)
        for k in range(1, WIDTH):
            out += tables[k].take(data[k : k + many], 0)
        out += self.weights["bias"]
        return np.maximum(out, 0, out=out)

    def chunks(self, data: np.ndarray) -> np.ndarray:
        """Mean responses of each chunk of texts laid out by `lay_out`."""
        steps = []
        for k in range(0, len(data) - WIDTH + 1, PART):
            response = self.respond(data[k : k + PART + WIDTH - 1]).reshape(-1, STEP, FILTERS)
            steps.append(np.einsum("csf->cf", response))
        steps = np.concatenate(steps)
        steps[:-1] += steps[1:]
        return steps / np.float32(2 * STEP)

    def forward(self, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(chunk means, judgements, each text's maxima, each text's probability)."""
        mean = self.chunks(data)
        judged = np.tanh(mean @ self.weights["judges"] + self.weights["judges_bias"])
        most = np.maximum.reduceat(judged, first)
        return mean, judged, most, 1 / (1 + np.exp(-(most @ self.weights["last"] + self.weights["last_bias"])))

    def learn(self, texts: list[bytes], labels: np.ndarray, seed: int = 7) -> Network:
        """Fit the weights by Adam on the cross-entropy of the labels."""
        chance, adam = np.random.default_rng(seed), Adam(self)
        total = PASSES * -(-len(texts) // BATCH)
        for _ in range(PASSES):
            order = chance.permutation(len(texts))
            for k in range(0, len(order), BATCH):
                batch = order[k : k + BATCH]
                steps = adam.steps + 1
                adam.step([texts[i] for i in batch], labels[batch], 0.01 * min(1, steps / 50) * (1 - steps / (total + 1)))
        return self

    def slopes(self, texts: list[bytes], labels: np.ndarray, counts: np.ndarray | float = 1.0) -> dict[str, np.ndarray]:
        """Slope of the loss by each weight; only the chunks that hold a maximum have a part in it.

        `counts` says how much each text counts.
        """
        data, first = lay_out(texts)
        mean, judged, most, score = self.forward(data, first)
        off = (counts * (score - labels)).astype(np.float32) / len(texts)
        bounds = np.append(first, len(judged))
        chunk = np.stack([a + judged[a:b].argmax(0) for a, b in zip(bounds[:-1], bounds[1:])])
        back = off[:, None] * self.weights["last"] * (1 - most * most)  # text, judge
        out = {"last": off @ most, "last_bias": off.sum(keepdims=True), "judges_bias": back.sum(0)}
        out["judges"] = np.einsum("tjf,tj->fj", mean[chunk], back)
        pulled = (back[:, :, None] * self.weights["judges"].T[None]).reshape(-1, FILTERS) / np.float32(2 * STEP)
        chunk, own = np.unique(chunk, return_inverse=True)
        together = np.zeros((len(chunk), FILTERS), np.float32)
        np.add.at(together, own.ravel(), pulled)
        at = (chunk[:, None] * STEP + np.arange(2 * STEP)).clip(max=len(data) - WIDTH)
        tables = self.weights["filters"]
        active = sum(tables[k].take(data[at + k], 0) for k in range(WIDTH)) + self.weights["bias"] > 0
        pulled = (active * together[:, None, :]).reshape(-1, FILTERS)
        out["bias"] = pulled.sum(0)
        out["filters"] = np.stack([np.stack([np.bincount(data[at + k].ravel(), pulled[:, f], 256) for f in range(FILTERS)], 1) for k in range(WIDTH)])
        return out

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text."""
        return self.forward(*lay_out(texts))[3].astype(np.float64) if texts else np.zeros(0)


class Adam:
    """Changes a network's weights step by step, each weight by its slopes so far."""

    def __init__(self, network: Network) -> None:
        self.network, self.steps = network, 0
        self.mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in network.weights.items()}

    def step(self, texts: list[bytes], labels: np.ndarray, rate: float, counts: np.ndarray | float = 1.0) -> None:
        """Learn from a few texts; `counts` says how much each counts."""
        self.steps += 1
        mean, square = self.mean, self.square
        for name, g in self.network.slopes(texts, labels, counts).items():
            mean[name] += 0.1 * (g - mean[name])
            square[name] += 0.01 * (g * g - square[name])
            self.network.weights[name] -= np.float32(rate) * (mean[name] / (1 - 0.9**self.steps)) / (np.sqrt(square[name] / (1 - 0.99**self.steps)) + 1e-6)


def lay_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(texts one after the other, each filled up with zeros to whole steps and one more; first chunk of each)."""
    steps = [len(x) // STEP + 2 for x in texts]
    data = b"".join(x.ljust(n * STEP, b"\0") for x, n in zip(texts, steps)) + bytes(WIDTH - 1)
    return np.frombuffer(data, np.uint8), np.cumsum([0, *steps[:-1]])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = ROWS) -> Network:
    """Learn from all labelled rows that are not held out.

    A network that has learned from at most `rows` of each class goes on to learn from all of
    them. Without any such row nothing tells good texts from poor ones, and all score 0.5.
    """
    sample = labelled_sample(docs, labels, label, rows)
    begun = Network(untrained=sample.empty)
    if not sample.empty:
        begun.learn([x.encode() for x in sample["text"]], sample["label"].to_numpy(np.float32))
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter(F.col("label").isin(0, 1))
    good = known.filter(~held_out("doc_id")).agg(F.avg("label")).first()[0] or 0.0
    return learn_on(begun, labelled_texts(docs, known), good)


def learn_on(network: Network, texts: DataFrame, good: float) -> Network:
    """The network after it has learned from all of `texts` (text, label) as well.

    Each task goes on from the given weights with its share of the texts, and the result has the
    mean of their weights. `good` is the share of texts labelled 1; both classes count the same,
    so that the rarer one isn't lost among the other.
    """
    poor_counts, good_counts = 0.5 / max(1 - good, 0.01), 0.5 / max(good, 0.01)
    names, sizes = list(network.weights), [x.size for x in network.weights.values()]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, many, chance = Network(), 0, np.random.default_rng(7)
        own.weights = {k: v.copy() for k, v in network.weights.items()}
        adam = Adam(own)
        for batch in batches:
            label, order = batch.column(1).to_numpy().astype(np.float32), chance.permutation(len(batch))
            for k in range(0, len(order), BATCH):
                rows = order[k : k + BATCH]
                adam.step([batch.column(0)[int(i)].as_py().encode() for i in rows], label[rows], RATE, np.where(label[rows] == 1, good_counts, poor_counts))
            many += len(batch)
        if many:
            yield summed(np.concatenate([own.weights[k].ravel() for k in names]).astype(np.float64) * many, many)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, many = np.zeros(sum(sizes)), 0
        for batch in batches:
            for weights, rows in zip(batch.column(0), batch.column(1).to_pylist()):
                total, many = total + np.frombuffer(weights.as_py()), many + rows
        if many:
            yield summed(total, many)

    def summed(weights: np.ndarray, many: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()), pa.array([many], pa.int64())], ["weights", "many"])

    kind = "weights binary, many long"
    with tidied(texts.sparkSession):
        found = texts.mapInArrow(learn, kind).repartition(ADDERS).mapInArrow(add, kind).collect()
    if found:
        mean = sum(np.frombuffer(bytes(r.weights)) for r in found) / sum(r.many for r in found)
        parts = np.split(mean.astype(np.float32), np.cumsum(sizes)[:-1])
        network.weights = {k: x.reshape(network.weights[k].shape) for k, x in zip(names, parts)}
    return network


def score_quality(docs: DataFrame, network: Network, threshold: float = 0.3) -> DataFrame:
    """Score every whole text.

    Returns doc_id, held_out (whether the row was kept from learning), score (0 to 1, higher for
    better texts) and predicted (1 if the score is at least `threshold`), a row for each row of
    `docs`. A null text is scored as an empty one. Other columns than doc_id and text aren't read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = scores(network, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def scores(network: Network, column: pa.Array) -> np.ndarray:
    """Scores of a column of texts, a slice at a time."""
    texts = flat.texts_of(column)
    parts = [network.score([x.as_py() for x in texts.slice(a, b - a).cast(pa.large_binary())]) for a, b, _, _ in flat.slices(texts, 1 << 20)]
    return np.concatenate(parts) if parts else np.zeros(0)


def keep_good(docs: DataFrame, network: Network, threshold: float = 0.3) -> DataFrame:
    """The rows whose text scores at least `threshold`, with all their columns."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(network, batch.column(at)) >= threshold))

    return docs.mapInArrow(run, docs.schema)

"""Text quality by a byte-level convolutional network, trained and run in numpy.

Learned filters slide over the bytes of the whole text.  Their greatest answers
are taken per chunk; chunks overlap by half, so nothing is cut apart at a border.
A hidden layer judges each chunk, its greatest and mean values over all chunks are
combined into one probability that the text is good.

Null and empty texts are one chunk of zeros, with the score the network gives it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerlake.llm.samples import labelled_texts

REACH = 8  # bytes a filter sees
STRIDE = 2
FILTERS = 24
HIDDEN = 8
HALF = 128  # positions of half a chunk: chunks span 512 bytes and start every 256
SAMPLE_DOCS = 2500  # labelled rows used for training
CODES = (np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1).astype(np.float32)
CODES[0] = 0


class Block:
    """The bytes of a run of texts, each filled up with zeros to whole half chunks."""

    def __init__(self, texts: pa.Array):
        data = [np.frombuffer(t, np.uint8) for t in pc.cast(pc.fill_null(texts, ""), pa.binary()).to_pylist()]
        unit = HALF * STRIDE
        self.halves = np.array([max(2, -(-len(d) // unit)) for d in data], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.halves)])
        self.bytes = np.zeros(int(self.starts[-1]) * unit + REACH, np.uint8)
        for start, d in zip(self.starts, data):
            self.bytes[start * unit:start * unit + len(d)] = d

    def patches(self, first: int, end: int) -> np.ndarray:
        """What the filters see at each position of the given half chunks."""
        part = self.bytes[first * HALF * STRIDE:end * HALF * STRIDE + REACH - STRIDE]
        seen = np.lib.stride_tricks.sliding_window_view(part, REACH)[::STRIDE]
        return CODES[seen].reshape(len(seen), -1)


class QualityModel:
    def __init__(self, seed: int = 2):
        random = np.random.default_rng(seed)
        normal = lambda scale, *shape: random.normal(0, scale, shape).astype(np.float32)
        self.weights = {"filter": normal(0.12, 8 * REACH, FILTERS), "bias": np.zeros(FILTERS, np.float32), "hidden": normal(0.3, FILTERS, HIDDEN),
                        "hidden_bias": np.zeros(HIDDEN, np.float32), "out": normal(0.3, 2 * HIDDEN), "shift": np.ones(1, np.float32)}

    def pool(self, block: Block, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """The greatest answer of each filter per half chunk, and its position."""
        most, at, step = [], [], 64
        for first in range(0, int(block.starts[-1]), step):
            end = min(first + step, int(block.starts[-1]))
            answers = (block.patches(first, end) @ self.weights["filter"]).reshape(end - first, HALF, FILTERS)
            most.append(answers.max(axis=1))
            if where:
                at.append(answers.argmax(axis=1) + np.arange(first, end)[:, None] * HALF)
        return np.concatenate(most), np.concatenate(at) if where else None

    def _judge(self, block: Block, most: np.ndarray) -> tuple:
        w = self.weights
        first = np.delete(np.arange(int(block.starts[-1])), block.starts[1:] - 1)  # a chunk is a half and the next
        begins = block.starts[:-1] - np.arange(len(block.halves))
        pooled = np.maximum(most[first], most[first + 1]) + w["bias"]
        hidden = np.tanh(np.maximum(pooled, 0) @ w["hidden"] + w["hidden_bias"])
        count = (block.halves - 1)[:, None]
        greatest, mean = np.maximum.reduceat(hidden, begins), np.add.reduceat(hidden, begins) / count
        return first, begins, pooled, hidden, np.concatenate([greatest, mean], axis=1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        if not len(texts):
            return np.empty(0)
        block = Block(texts)
        return 1 / (1 + np.exp(-(self._judge(block, self.pool(block)[0])[4] @ self.weights["out"] + self.weights["shift"][0])))

    def train(self, texts: list[str], labels: np.ndarray, passes: int = 8, rate: float = 0.03, seed: int = 6) -> None:
        random, w = np.random.default_rng(seed), self.weights
        seen = {k: np.full_like(v, 1e-8) for k, v in w.items()}
        labels = labels.astype(np.float32)
        balance = np.where(labels == 0, min(4.0, max(1.0, labels.sum() / max(1, (labels == 0).sum()) / 2)), 1)
        for _ in range(passes):
            for part in np.array_split(random.permutation(len(texts)), -(-len(texts) // 32)):
                block = Block(pa.array([texts[i] for i in part], pa.string()))
                most, at = self.pool(block, True)
                first, begins, pooled, hidden, combined = self._judge(block, most)
                error = (1 / (1 + np.exp(-(combined @ w["out"] + w["shift"][0]))) - labels[part]) * balance[part] / len(part)
                to_combined = error[:, None] * w["out"]
                text = np.repeat(np.arange(len(part)), block.halves - 1)
                top = hidden == combined[text, :HIDDEN]
                to_hidden = (top * to_combined[text, :HIDDEN] + to_combined[text, HIDDEN:] / (block.halves - 1)[text][:, None]) * (1 - hidden ** 2)
                to_pooled = (to_hidden @ w["hidden"].T) * (pooled > 0)
                place = np.where(most[first] >= most[first + 1], at[first], at[first + 1])
                rows, inverse = np.unique(place, return_inverse=True)
                to_answers = np.zeros((len(rows), FILTERS), np.float32)
                np.add.at(to_answers, (inverse.reshape(place.shape), np.arange(FILTERS)), to_pooled)
                seen_bytes = block.bytes[(rows * STRIDE)[:, None] + np.arange(REACH)]
                found = {"out": error @ combined, "shift": error.sum(keepdims=True), "hidden": np.maximum(pooled, 0).T @ to_hidden,
                         "hidden_bias": to_hidden.sum(axis=0), "bias": to_pooled.sum(axis=0), "filter": CODES[seen_bytes].reshape(len(rows), -1).T @ to_answers}
                for name, change in found.items():
                    seen[name] += change ** 2
                    w[name] -= (rate * change / np.sqrt(seen[name])).astype(np.float32)


def train_model(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCS) -> QualityModel:
    """Learn from about ``most`` labelled documents, none from the held-out fifth."""
    sample = labelled_texts(docs, labels, "quality", 5, 0, most).toPandas().dropna().sort_values(["doc_id", "label", "text"])
    model = QualityModel()
    if len(sample):
        model.train(list(sample["text"]), sample["label"].to_numpy())
    return model

"""Toxicity of texts by a small bidirectional recurrent network, trained and run in numpy.

A word enters as the sum of its own vector and the mean vector of its character
trigrams, so misspelt words are close to the words they stand for.  Gated
recurrent units read a window of words in both directions, attention pools their
states, and a logistic output gives the window's probability.  Windows overlap by
half and cover the whole text; the text's score is that of its worst window.
Training looks at whole texts too: each step learns from the window that scores
highest in each labelled text.

Null and empty texts, and texts without words, get the score of an empty window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.samples import labelled_texts
from tickerlake.llm.words import Words, blocks, char_grams, mix

WINDOW = 32
STATES = 8
WIDTH = 12
WORD_BUCKETS = 1 << 16
GRAM_BUCKETS = 1 << 13
SAMPLE_DOCS = 4000  # labelled rows used for training
RATE, TABLE_RATE = 0.03, 0.2  # learning rates of the network and of the word and trigram vectors
BETWEEN = r"[^\pL\pN]+"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-x, 30)))


class Block:
    """A run of texts as windows of word codes, with what the input vectors need."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, "utf8", BETWEEN)
        self.texts = len(words)
        self.bucket = (mix(words.hashes()) % np.uint64(WORD_BUCKETS)).astype(np.int64)
        self.gram_word, self.gram = char_grams(words.distinct, (3,), GRAM_BUCKETS)
        grams = np.bincount(self.gram_word, minlength=len(self.bucket))
        self.gram_share = (1 / np.maximum(grams, 1)).astype(np.float32)
        self.gram_starts = np.concatenate([[0], np.cumsum(grams)])
        half, sizes = WINDOW // 2, np.diff(words.offsets)
        count = np.maximum(1, -(-sizes // half) - 1)
        self.text = np.repeat(np.arange(self.texts), count)
        number = np.arange(len(self.text)) - np.repeat(np.cumsum(count) - count, count)
        at = (words.offsets[:-1][self.text] + number * half)[:, None] + np.arange(WINDOW)
        inside = at < words.offsets[1:][self.text][:, None]
        codes = np.append(words.codes, len(self.bucket))
        self.windows = np.where(inside, codes[np.minimum(at, len(codes) - 1)], len(self.bucket))  # the last code means no word


    def part(self, windows: np.ndarray) -> Block:
        """Some windows with only their own words."""
        part, (codes, local) = Block.__new__(Block), np.unique(windows, return_inverse=True)
        real = codes[codes < len(self.bucket)]
        part.bucket, part.gram_share = self.bucket[real], self.gram_share[real]
        sizes = np.diff(self.gram_starts)[real]
        part.gram_word = np.repeat(np.arange(len(real)), sizes)
        part.gram = self.gram[np.arange(len(part.gram_word)) + np.repeat(self.gram_starts[real] - np.cumsum(sizes) + sizes, sizes)]
        part.windows = local.reshape(windows.shape)
        return part


class ToxicityModel:
    """The network's weights, about 3 MB."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        normal = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
        self.weights = {
            "word": np.zeros((WORD_BUCKETS, WIDTH), np.float32), "gram": normal(GRAM_BUCKETS, WIDTH) * np.float32(0.03),
            "input": normal(2, WIDTH, 3 * STATES), "bias": np.zeros((2, 3 * STATES), np.float32), "state": normal(2, STATES, 3 * STATES),
            "attend": normal(2 * STATES), "out": normal(2 * STATES), "shift": np.full(1, -1, np.float32)}

    def inputs(self, block: Block) -> np.ndarray:
        """The vector of each distinct word; zeros for no word."""
        grams = self.weights["gram"][block.gram]
        sums = np.stack([np.bincount(block.gram_word, grams[:, k], len(block.bucket)) for k in range(WIDTH)], axis=1)
        vectors = self.weights["word"][block.bucket] + sums * block.gram_share[:, None]
        return np.concatenate([vectors, np.zeros((1, WIDTH))]).astype(np.float32)

    def forward(self, vectors: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The logit of each window; ``keep`` receives what learning needs."""
        w, states = self.weights, np.zeros((WINDOW, len(windows), 2 * STATES), np.float32)
        for way in (0, 1):
            table = vectors @ w["input"][way] + w["bias"][way]
            gates, update = w["state"][way][:, :2 * STATES], w["state"][way][:, 2 * STATES:]
            state, own = np.zeros((len(windows), STATES), np.float32), slice(way * STATES, (way + 1) * STATES)
            for t in range(WINDOW) if way == 0 else range(WINDOW - 1, -1, -1):
                x = table[windows[:, t]]
                both = _sigmoid(x[:, :2 * STATES] + state @ gates)
                z, r = both[:, :STATES], both[:, STATES:]
                new = np.tanh(x[:, 2 * STATES:] + (r * state) @ update)
                if keep is not None:
                    keep[way, t] = state, z, r, new
                state = state + z * (new - state)
                states[t, :, own] = state
        heat = states @ w["attend"] + np.where(windows.T == len(vectors) - 1, np.float32(-20), np.float32(0))
        share = np.exp(heat - heat.max(axis=0))
        share /= share.sum(axis=0)
        pooled = (share[:, :, None] * states).sum(axis=0)
        if keep is not None:
            keep["states"], keep["share"], keep["pooled"] = states, share, pooled
        return pooled @ w["out"] + w["shift"][0]

    def _gradients(self, block: Block, vectors: np.ndarray, windows: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict[str, tuple]:
        w, keep = self.weights, {}
        error = (_sigmoid(self.forward(vectors, windows, keep)) - labels) * weight / len(labels)
        states, share, pooled = keep["states"], keep["share"], keep["pooled"]
        to_pool = error[:, None] * w["out"]
        to_heat = share * ((states - pooled) * to_pool).sum(axis=2)
        to_states = share[:, :, None] * to_pool + to_heat[:, :, None] * w["attend"]
        out = {"out": error @ pooled, "shift": error.sum(keepdims=True), "attend": (to_heat[:, :, None] * states).sum(axis=(0, 1)),
               "input": np.zeros_like(w["input"]), "bias": np.zeros_like(w["bias"]), "state": np.zeros_like(w["state"])}
        to_vectors = np.zeros_like(vectors)
        for way in (0, 1):
            gates, update = w["state"][way][:, :2 * STATES], w["state"][way][:, 2 * STATES:]
            later = np.zeros((len(windows), STATES), np.float32)
            for t in range(WINDOW - 1, -1, -1) if way == 0 else range(WINDOW):
                state, z, r, new = keep[way, t]
                later = later + to_states[t, :, way * STATES:(way + 1) * STATES]
                to_new = later * z * (1 - new ** 2)
                to_reset = to_new @ update.T
                to_gates = np.concatenate([later * (new - state) * z * (1 - z), to_reset * state * r * (1 - r)], axis=1)
                to_all = np.concatenate([to_gates, to_new], axis=1)
                out["state"][way][:, :2 * STATES] += state.T @ to_gates
                out["state"][way][:, 2 * STATES:] += (r * state).T @ to_new
                out["input"][way] += vectors[windows[:, t]].T @ to_all
                out["bias"][way] += to_all.sum(axis=0)
                np.add.at(to_vectors, windows[:, t], to_all @ w["input"][way].T)
                later = later * (1 - z) + to_reset * r + to_gates @ gates.T
        to_vectors = to_vectors[:-1]
        grams, place = np.unique(block.gram, return_inverse=True)
        to_grams = np.zeros((len(grams), WIDTH), np.float32)
        np.add.at(to_grams, place, (to_vectors * block.gram_share[:, None])[block.gram_word])
        buckets, place = np.unique(block.bucket, return_inverse=True)
        to_words = np.zeros((len(buckets), WIDTH), np.float32)
        np.add.at(to_words, place, to_vectors)
        return {k: (slice(None), v, RATE) for k, v in out.items()} | {"word": (buckets, to_words, TABLE_RATE), "gram": (grams, to_grams, TABLE_RATE)}

    def train(self, texts: list[str], labels: np.ndarray, steps: int = 500, seed: int = 4) -> None:
        """Each pass scores all windows of every text and learns from the highest one of each."""
        block, random = Block(pa.array(texts, pa.string())), np.random.default_rng(seed)
        seen = {k: np.full_like(v, 1e-8) for k, v in self.weights.items()}
        labels = labels.astype(np.float32)
        balance = np.where(labels == 1, min(2.0, max(1.0, (labels == 0).sum() / max(1, labels.sum()) / 2)), 1).astype(np.float32)
        counts = np.bincount(block.text, minlength=block.texts)
        first, batches = np.cumsum(counts) - counts, -(-block.texts // 64)
        for _ in range(max(4, -(-steps // batches))):
            order = np.lexsort((self._window_scores(block), block.text))
            worst = order[first + counts - 1]
            for texts_now in np.array_split(random.permutation(block.texts), batches):
                part = block.part(block.windows[worst[texts_now]])
                found = self._gradients(part, self.inputs(part), part.windows, labels[texts_now], balance[texts_now])
                for name, (rows, change, rate) in found.items():
                    seen[name][rows] += change ** 2
                    self.weights[name][rows] -= (rate * change / np.sqrt(seen[name][rows])).astype(np.float32)

    def _window_scores(self, block: Block) -> np.ndarray:
        vectors = self.inputs(block)
        return np.concatenate([np.empty(0), *(self.forward(vectors, block.windows[i:i + 4096]) for i in range(0, len(block.windows), 4096))])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of each text's worst window."""
        block = Block(texts)
        worst = np.full(block.texts, -np.inf)
        np.maximum.at(worst, block.text, self._window_scores(block))
        return _sigmoid(worst)


def train_model(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCS) -> ToxicityModel:
    """Learn from about ``most`` labelled documents, none from the held-out fifth."""
    sample = labelled_texts(docs, labels, "toxic", 5, 0, most).toPandas().dropna().sort_values(["doc_id", "label", "text"])
    model = ToxicityModel()
    if len(sample):
        model.train(list(sample["text"]), sample["label"].to_numpy())
    return model


def score_texts(docs: DataFrame, model) -> DataFrame:
    """``doc_id, score`` of every whole text, by any model with a ``scores`` method."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # weights of a fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=2_000_000):
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(shared.value.scores(block["text"]).astype(float))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")

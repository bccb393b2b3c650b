"""Language identification word by word with a linear-chain conditional random field.

Every word of a text gets a distribution over languages by forward-backward, so
code-switched texts are handled: the text's language is the one with the largest
expected share of words, and that share is the score.  A word's features are its
byte n-grams with word borders marked (which covers prefixes and suffixes) and
its membership in learned lexicons of frequent words.  Feature weights and the
transitions between neighbouring words' languages are learned together; training
chains are spliced from texts of two languages, so that switches occur in them.

A text that is null or has no letter gets ``und`` and the score 0.  Words without
a letter carry no evidence of their own.  Ties go to the first language by name.
Each text is one chain: it is worked on in parts of ``CHAIN`` words, and messages pass from part to part both ways.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.samples import even_sample, remainder
from tickerlake.llm.words import Words, blocks, char_grams

UNKNOWN = "und"
CHAIN = 48
GRAMS = (1, 2, 3, 4)
BUCKETS = 1 << 16
SAMPLE_DOCS = 1000  # training rows, of which all words count
LEXICON = 300  # most frequent words per language
BLOCK_BYTES = 1_000_000  # of text that a task scores at once; its working arrays take many times that


def forward_backward(scores: np.ndarray, moves: np.ndarray, mask: np.ndarray, enter: np.ndarray | float = 1.0,
                     leave: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities ``(chains, words, labels)`` and expected moves, for chains padded at their end.

    ``enter`` and ``leave`` are the messages from the words before and after each chain.
    """
    chains, length, labels = scores.shape
    heat = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves - moves.max())
    ahead, back = np.empty_like(heat), np.empty_like(heat)
    ahead[:, 0] = heat[:, 0] * enter
    ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
    back[:, -1] = leave
    for t in range(1, length):
        now = (ahead[:, t - 1] @ step) * heat[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        now = (back[:, t + 1] * heat[:, t + 1]) @ step.T
        back[:, t] = np.where(mask[:, t + 1, None], now / now.sum(axis=1, keepdims=True), leave)
    each = ahead * back
    each /= each.sum(axis=2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * step * (heat * back)[:, 1:, None, :] if length > 1 else np.zeros((chains, 0, labels, labels))
    pairs = pairs / np.maximum(pairs.sum(axis=(2, 3), keepdims=True), 1e-300) * mask[:, 1:, None, None]
    return each * mask[:, :, None], pairs.sum(axis=(0, 1))


def passing(scores: np.ndarray, moves: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """``(chains, labels, labels)``: how a message is changed by going through each chain."""
    heat, step = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(moves - moves.max())
    through = np.eye(scores.shape[2], dtype=scores.dtype) * heat[:, :1]
    for t in range(1, scores.shape[1]):
        now = (through @ step) * heat[:, t, None]
        through = np.where(mask[:, t, None, None], now / now.sum(axis=(1, 2), keepdims=True), through)
    return through


def border_messages(through: np.ndarray, moves: np.ndarray, place: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each part of a text hears from the parts before and after it.

    Parts stand in order; ``place`` numbers them within their text and ``last`` marks each text's last one.
    """
    step = np.exp(moves - moves.max()).astype(through.dtype)
    enter, leave = np.ones(through.shape[:2], through.dtype), np.ones(through.shape[:2], through.dtype)
    order = np.argsort(place, kind="stable")
    levels = np.split(order, np.cumsum(np.bincount(place))[:-1])
    for parts in levels[1:]:
        now = (enter[parts - 1][:, None] @ through[parts - 1])[:, 0] @ step
        enter[parts] = now / now.sum(axis=1, keepdims=True)
    for parts in reversed(levels):
        parts = parts[~last[parts]]
        now = (through[parts + 1] @ leave[parts + 1][:, :, None])[:, :, 0] @ step.T
        leave[parts] = now / now.sum(axis=1, keepdims=True)
    return enter, leave


class LanguageModel:
    """The field's weights; small enough to send to every task."""

    def __init__(self, labels: list[str]):
        self.labels = labels
        self.weights = np.zeros((BUCKETS, len(labels)), np.float32)
        self.lexicon: dict[str, int] = {}
        self.lexicon_weights = np.zeros((1, len(labels)), np.float32)
        self.moves = np.zeros((len(labels), len(labels)))

    def _features(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        letters = pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)
        rows, buckets = char_grams(words, GRAMS, BUCKETS)
        known = np.array([self.lexicon.get(w, 0) for w in words.to_pylist()], np.int64)
        scale = letters / np.sqrt(np.maximum(np.bincount(rows, minlength=len(words)), 1))
        return rows, buckets, known, scale

    def word_scores(self, features: tuple) -> np.ndarray:
        rows, buckets, known, scale = features
        sums = np.stack([np.bincount(rows, self.weights[buckets, k], len(scale)) for k in range(len(self.labels))], axis=1)
        return (sums * scale[:, None] + self.lexicon_weights[known] * (scale > 0)[:, None]).astype(np.float32)

    def train(self, texts: list[str], langs: list[str], passes: int = 6, rate: float = 0.3, seed: int = 5) -> None:
        random = np.random.default_rng(seed)
        words = Words(pa.array(texts, pa.string()), "utf8")
        label = np.array([self.labels.index(x) for x in langs], np.int64)
        distinct = words.distinct.to_pylist()
        for k in range(len(self.labels)):
            own = words.codes[np.repeat(label, np.diff(words.offsets)) == k]
            often = np.argsort(-np.bincount(own, minlength=len(distinct)), kind="stable")[:LEXICON]
            for code in often:
                self.lexicon.setdefault(distinct[code], len(self.lexicon) + 1)
        self.lexicon_weights = np.zeros((len(self.lexicon) + 1, len(self.labels)), np.float32)
        half = CHAIN // 2
        pieces = [(a, min(a + half, e), label[i]) for i, (s, e) in enumerate(zip(words.offsets, words.offsets[1:])) for a in range(s, e, half)]
        features = self._features(words.distinct)
        rows, buckets, known, scale = features
        seen = [np.full_like(w, 1e-6, np.float64) for w in (self.weights, self.lexicon_weights, self.moves)]
        order = np.argsort(rows, kind="stable")
        starts = np.searchsorted(rows[order], np.arange(len(distinct) + 1))
        for _ in range(passes):
            pieces = [pieces[i] for i in random.permutation(len(pieces))]
            for part in (pieces[i:i + 1024] for i in range(0, len(pieces), 1024)):
                part += part[:len(part) % 2]
                codes = np.full((len(part) // 2, 2 * half), -1)
                truth = np.zeros_like(codes)
                for n, (a, e, k) in enumerate(part):
                    at = 0 if n % 2 == 0 else int((codes[n // 2] >= 0).sum())
                    codes[n // 2, at:at + e - a], truth[n // 2, at:at + e - a] = words.codes[a:e], k
                mask = codes >= 0
                used, inverse = np.unique(codes[mask], return_inverse=True)
                take = np.concatenate([order[starts[c]:starts[c + 1]] for c in used]) if len(used) else order[:0]
                local = (np.searchsorted(used, rows[take]), buckets[take], known[used], scale[used])
                scores = np.zeros((*codes.shape, len(self.labels)))
                scores[mask] = self.word_scores(local)[inverse]
                each, moved = forward_backward(scores, self.moves, mask)
                error = each[mask]
                error[np.arange(len(error)), truth[mask]] -= 1
                both = mask[:, 1:]
                np.add.at(moved, (truth[:, :-1][both], truth[:, 1:][both]), -1)
                by_word = np.stack([np.bincount(inverse, error[:, k], len(used)) for k in range(len(self.labels))], axis=1)
                by_gram = by_word * local[3][:, None]
                by_bucket = np.stack([np.bincount(local[1], by_gram[local[0], k], BUCKETS) for k in range(len(self.labels))], axis=1)
                by_entry = np.zeros(self.lexicon_weights.shape)
                np.add.at(by_entry, local[2], by_word * (local[3] > 0)[:, None])
                by_entry[0] = 0
                for weights, total, change in zip((self.weights, self.lexicon_weights, self.moves), seen, (by_bucket, by_entry, moved)):
                    total += change ** 2
                    weights -= (rate * change / np.sqrt(total)).astype(weights.dtype)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and its expected share of the words that have letters."""
        words = Words(texts, "utf8")
        features = self._features(words.distinct)
        scores, letters = self.word_scores(features), features[3] > 0
        shares = np.zeros((len(words), len(self.labels)))
        cuts = np.array([(i, a, min(a + CHAIN, e), (a - s) // CHAIN, a + CHAIN >= e) for i, (s, e) in
                         enumerate(zip(words.offsets, words.offsets[1:])) for a in range(s, e, CHAIN)], np.int64).reshape(-1, 5)
        moves, through = self.moves.astype(np.float32), np.empty((len(cuts), len(self.labels), len(self.labels)), np.float32)

        def parts():
            for start in range(0, len(cuts), 4096):
                first, end = cuts[start:start + 4096, 1], cuts[start:start + 4096, 2]
                at = first[:, None] + np.arange(int((end - first).max()))
                mask = at < end[:, None]
                codes = words.codes[np.minimum(at, len(words.codes) - 1)]
                yield slice(start, start + 4096), codes, np.where(mask[:, :, None], scores[codes], 0), mask

        for part, _, heat, mask in parts():
            through[part] = passing(heat, moves, mask)
        enter, leave = border_messages(through, moves, cuts[:, 3], cuts[:, 4] == 1) if len(cuts) else (through, through)
        for part, codes, heat, mask in parts():
            each, _ = forward_backward(heat, moves, mask, enter[part], leave[part])
            np.add.at(shares, cuts[part, 0], (each * letters[codes][:, :, None]).sum(axis=1))
        total = shares.sum(axis=1)
        best = shares.argmax(axis=1)
        score = np.where(total > 0, shares[np.arange(len(best)), best] / np.maximum(total, 1e-9), 0.0) if len(best) else total
        return [self.labels[k] if n > 0 else UNKNOWN for k, n in zip(best, total)], np.clip(score, 0, 1)


def train_model(docs: DataFrame, parts: int = 3, held_out: int = 1, most: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from about ``most`` documents with a known language, none from the held-out part.

    Every language has an even share of them, so that rare ones are learned too.
    """
    known = docs.where(F.col("lang").isNotNull() & (remainder(F.col("doc_id"), parts) != held_out)).select("doc_id", "text", "lang")
    sample = even_sample(known, "lang", most).toPandas().dropna().sort_values(["doc_id", "lang", "text"])
    model = LanguageModel(sorted(set(sample["lang"])))
    if model.labels:
        model.train(list(sample["text"]), list(sample["lang"]))
    return model


def identify(docs: DataFrame, model: LanguageModel, keep: str = "doc_id") -> DataFrame:
    """The column ``keep`` with ``lang_pred`` and ``score`` of every whole text; a struct carries several columns along."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as BUCKETS and LEXICON allow

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "_text", size=BLOCK_BYTES):
            langs, scores = shared.value.predict(block["_text"]) if shared.value.labels else ([UNKNOWN] * len(block), np.zeros(len(block)))
            yield pa.RecordBatch.from_arrays([block[keep], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             [keep, "lang_pred", "score"])

    schema = T.StructType([docs.schema[keep], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.select(keep, F.col("text").alias("_text")).mapInArrow(predict, schema)

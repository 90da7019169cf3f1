"""Text quality by a linear classifier on n-grams scaled by class log-count ratios.

A text is the set of its words and of its runs of one to three word shapes: whether a word is in
capitals, has digits or marks, and repeats the word before. Each n-gram weighs as much as it
tells the classes apart in the training texts (the ratio of its smoothed class counts, in logs).
A hinge-loss model is fitted on these by dual coordinate descent, and a logistic curve, fitted
on texts held back from that, turns its margins into chances.

Fitting uses at most `MAX_SAMPLE` labelled texts, drawn by hash. Null and empty texts have no
n-grams and score what the model gives such a text.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SAMPLE = 20_000
DIMENSIONS = 1 << 18
PENALTY = 1.0
ROUNDS = 20
THRESHOLD = 0.7
SMOOTHING = 1.0


@dataclass(frozen=True)
class Model:
    weights: np.ndarray  # of n-grams, then the bias
    slope: float
    shift: float


def _shape(word: bytes) -> int:
    """Capitals, digits, and the kind of mark a word ends in, if more than one or alone."""
    last = word[-1]
    marks = last if not (last & 0x80 or chr(last).isalnum()) and (len(word) == 1 or word[-2] == last) else 0
    return marks << 2 | (word.isupper() and len(word) > 1) << 1 | any(48 <= b <= 57 for b in word)


class Reader:
    """Turns texts into sets of n-gram numbers, with a memory for words."""

    def __init__(self):
        self.words: dict[bytes, tuple[int, int]] = {}

    def __call__(self, text: bytes) -> np.ndarray:
        words = text.split()
        if not words:
            return np.empty(0, np.int64)
        if len(self.words) > 1_000_000:
            self.words.clear()
        pairs = []
        for w in words:
            if (p := self.words.get(w)) is None:
                p = self.words[w] = (crc32(w.lower()), _shape(w))
            pairs.append(p)
        word, shape = np.array(pairs, np.int64).T
        again = np.concatenate([[False], word[1:] == word[:-1]])
        one = shape * 2 + again + 1
        two = one[1:] * 1_000_003 + one[:-1]
        three = two[1:] * 1_000_003 + one[:-2]
        mixed = [(x + k) * 0x9E3779B1 % 0x7FFFFFFF % DIMENSIONS for k, x in enumerate((word, one, two, three % (1 << 31)))]
        return np.unique(np.concatenate(mixed))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each n-gram: log of its share in good texts over its share in bad ones."""
    counts = [np.bincount(np.concatenate([r for r, g in zip(rows, good, strict=True) if g == side] or [np.empty(0, np.int64)]), minlength=DIMENSIONS) + SMOOTHING for side in (True, False)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def descend(rows: list[np.ndarray], values: list[np.ndarray], good: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of the squared-norm, hinge-loss problem, one dual variable at a time in shuffled order."""
    weights, duals = np.zeros(DIMENSIONS + 1), np.zeros(len(rows))
    sign = np.where(good, 1.0, -1.0)
    # Both classes weigh the same in all.
    most = PENALTY * len(good) / 2 / np.where(good, max(good.sum(), 1), max((~good).sum(), 1))
    norm = np.array([v @ v + 1 for v in values])
    order = np.random.default_rng(0)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slack = sign[i] * (weights[rows[i]] @ values[i] + weights[-1]) - 1
            new = min(max(duals[i] - slack / norm[i], 0.0), most[i])
            if step := (new - duals[i]) * sign[i]:
                weights[rows[i]] += step * values[i]
                weights[-1] += step
                moved = max(moved, abs(step))
                duals[i] = new
        if moved < 1e-3:
            break
    return weights


def curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through margins and classes, by Newton's method."""
    x = np.stack([margins, np.ones(len(margins))], 1)
    # Softened targets keep the curve finite where the classes don't overlap.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + 1e-6 * np.eye(2), x.T @ (target - p))
        at += np.clip(step, -2, 2)
    return float(at[0]), float(at[1])


def _scaled(row: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    value = ratios[row]
    return value / max(np.sqrt(value @ value), 1e-9)


def fit(docs: DataFrame, labels: DataFrame, training: Column) -> Model:
    """Learn from at most `MAX_SAMPLE` labels (doc_id, quality) where `training` holds."""
    usable = labels.where(training & F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "quality").distinct()
    sample = usable.orderBy(F.xxhash64("doc_id"), "quality").limit(MAX_SAMPLE)

    @F.arrow_udf("array<int>")
    def read(texts: pa.Array) -> pa.Array:
        reader = Reader()
        return pa.array([reader(t.as_py() or b"").astype(np.int32) for t in texts.cast(pa.binary())], pa.list_(pa.int32()))

    # The sample is bounded, so it may go to every task.
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    table = known.select("doc_id", "quality", read("text").alias("row")).toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    good = table["quality"].to_numpy() == 1
    rows = [r.values.to_numpy() for r in table["row"]]
    if good.all() or not good.any():
        share = float(good.mean()) if len(good) else 0.5
        return Model(np.zeros(DIMENSIONS + 1, np.float32), 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    held = np.arange(len(rows)) % 5 == 4
    fitted = [r for r, h in zip(rows, held, strict=True) if not h]
    ratios = log_count_ratios(fitted, good[~held])
    weights = descend(fitted, [_scaled(r, ratios) for r in fitted], good[~held])
    margins = np.array([weights[r] @ _scaled(r, ratios) + weights[-1] for r in rows])
    slope, shift = curve(margins[held] if held.any() else margins, good[held] if held.any() else good)
    return Model(np.stack([np.append(ratios, 1.0), weights]).astype(np.float32), slope, shift)


def quality(text: Column, model: Model) -> Column:
    """The chance, from 0 to 1, that a text is of good quality."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        reader, out = Reader(), np.empty(len(texts))
        for k, t in enumerate(texts.cast(pa.binary())):
            row = reader(t.as_py() or b"")
            if model.weights.ndim == 1:
                margin = 0.0
            else:
                ratios, weights = model.weights
                margin = float(weights[row] @ _scaled(row, ratios) + weights[-1])
            out[k] = 1 / (1 + np.exp(-np.clip(model.slope * margin + model.shift, -500, 500)))
        return pa.array(out)

    return scored(text)

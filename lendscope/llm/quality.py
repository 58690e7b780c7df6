"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins.  Boosting visits the features in turns and fits a shallow
tree to what is still unexplained; the trees of one feature add up to a table with a value for
each bin.  The pairs of features that explain most of the rest get tables of their own.  A score
is the sum of the table entries, put through the logistic function.
"""

from __future__ import annotations

from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import as_rows, in_fold, labelled_sample, ship_package, text_or_empty

FEATURES = (
    "length", "word_length", "different_words", "repeated_neighbours", "capitals", "digits", "marks", "symbols",
    "bars", "exclamations", "stops", "line_length", "different_lines",
    "most_marks", "most_capitals",
)
#: Junk may fill only a part of a text, so two features take the worst stretch of so many bytes.
STRETCH = 160
#: The class of each byte: 1 capital, 2 digit, 3 other ASCII mark, 4 symbol, 5 bar, 6 exclamation or question mark, 7 stop.
KINDS = np.zeros(256, np.uint8)
for _kind, _characters in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "\"'()-/:;[]_`", "#$%&*+<=>@\\^{}~", "|", "!?", ".,"), 1):
    KINDS[list(_characters.encode())] = _kind


def features(text: str) -> list[float]:
    """Numbers that describe a whole text, in the order of ``FEATURES``."""
    words, lines = text.split(), text.split("\n")
    n, size = max(1, len(words)), max(1, len(text))
    kinds = KINDS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    counts = np.bincount(kinds, minlength=8)
    stretches = np.pad(kinds, (0, -len(kinds) % STRETCH)).reshape(-1, STRETCH)
    return [
        np.log1p(len(text)), size / n, len(set(words)) / n**0.8, sum(map(eq, words, words[1:])) / n, *(counts[1:8] / n), np.log1p(size / len(lines)),
        len(set(lines)) / len(lines), ((stretches > 2) & (stretches < 7)).sum(1).max(initial=0), (stretches == 1).sum(1).max(initial=0),
    ]


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values of a tree over a table of bins, split along either side where it helps most."""
    best, cut = 1e-6, None
    total = gradient.sum() ** 2 / (weight.sum() + 1)
    for axis in (0, 1) if depth else ():
        g, w = (np.cumsum(x.sum(1 - axis))[:-1] for x in (gradient, weight))
        if len(g):
            gain = g**2 / (w + 1) + (gradient.sum() - g) ** 2 / (weight.sum() - w + 1) - total
            if gain.max() > best:
                best, cut = gain.max(), (axis, int(gain.argmax()) + 1)
    if cut is None:
        return np.full(gradient.shape, gradient.sum() / (weight.sum() + 1))
    halves = [np.split(x, [cut[1]], cut[0]) for x in (gradient, weight)]
    return np.concatenate([_tree(g, w, depth - 1) for g, w in zip(*halves, strict=True)], cut[0])


class AdditiveModel:
    """Tables over single features and over pairs; all bins are found by binary search."""

    def __init__(self, x: np.ndarray, y: np.ndarray, weights: np.ndarray, bins: int = 32, coarse: int = 8, pairs: int = 6, rounds: int = 150, rate: float = 0.1):
        self.fine = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.empty(0) for c in x.T]
        self.rough = [e[:: max(1, bins // coarse)] for e in self.fine]
        self.weights = weights
        share = (y @ weights + 1) / (weights.sum() + 2)
        self.start = float(np.log(share / (1 - share)))
        self.tables: dict[tuple[int, int], np.ndarray] = {}
        if 0 < y.sum() < len(y):
            raw = self._boost(x, y, np.full(len(y), self.start), [(i, i) for i in range(x.shape[1])], rounds, rate)
            gains = {p: self._gain(x, y, raw, p) for p in combinations(range(x.shape[1]), 2)}
            self._boost(x, y, raw, sorted(gains, key=gains.get)[-pairs:], rounds // 3, rate)

    def _bins(self, x: np.ndarray, pair: tuple[int, int]) -> tuple[np.ndarray, tuple[int, int]]:
        """The place of each row in the table of ``pair`` and the table's shape; a single feature has one column."""
        i, j = pair
        if i == j:
            return np.searchsorted(self.fine[i], x[:, i], "right"), (len(self.fine[i]) + 1, 1)
        shape = len(self.rough[i]) + 1, len(self.rough[j]) + 1
        return np.searchsorted(self.rough[i], x[:, i], "right") * shape[1] + np.searchsorted(self.rough[j], x[:, j], "right"), shape

    def _sums(self, at: np.ndarray, shape: tuple[int, int], y: np.ndarray, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-raw))
        return tuple(np.bincount(at, self.weights * v, shape[0] * shape[1]).reshape(shape) for v in (y - p, p * (1 - p)))

    def _gain(self, x: np.ndarray, y: np.ndarray, raw: np.ndarray, pair: tuple[int, int]) -> float:
        gradient, weight = self._sums(*self._bins(x, pair), y, raw)
        return float((_tree(gradient, weight, 2) * gradient).sum())

    def _boost(self, x: np.ndarray, y: np.ndarray, raw: np.ndarray, pairs: list[tuple[int, int]], rounds: int, rate: float) -> np.ndarray:
        places = {p: self._bins(x, p) for p in pairs}
        for p in pairs:
            self.tables[p] = np.zeros(places[p][1])
        for _ in range(rounds):
            for p in pairs:
                at, shape = places[p]
                step = rate * _tree(*self._sums(at, shape, y, raw), 2)
                self.tables[p] += step
                raw = raw + step.ravel()[at]
        return raw

    def score(self, x: np.ndarray) -> np.ndarray:
        raw = np.full(len(x), self.start)
        for pair, table in self.tables.items():
            raw += table.ravel()[self._bins(x, pair)[0]]
        return 1 / (1 + np.exp(-raw))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_features(texts: pa.Array) -> pa.Array:
    """The features of every whole text."""
    found = np.array([features(t) for t in texts.to_pylist()], float).reshape(-1, len(FEATURES))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * len(FEATURES), pa.int32()), pa.array(found.ravel()))


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 10_000, folds: int = 5, held_out: int = 0, threshold: float = 0.3) -> DataFrame:
    """Score every whole text; higher means that ``labels.quality`` is likelier 1.

    The model learns from the texts of about ``sample`` labelled documents of each class at most,
    none of them in fold ``held_out`` of ``folds``; each counts for as many as it stands for.  NULL counts as an
    empty text.  Without labels of both classes all texts get the labels' mean.  Returns ``doc_id, held_out,
    score, predicted`` and, in ``row``, all columns of ``docs`` as they were.
    """
    ship_package(docs.sparkSession)
    known = labelled_sample(labels.where(~in_fold(folds, held_out)), "quality", sample).select(F.col("doc_id").alias("known_id"), "label", "weight")
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(known), F.col("doc_id") == F.col("known_id"))
    rows = sorted(texts.select("doc_id", text_features("text").alias("x"), "label", "weight").collect())
    x, labels_, weights = (np.array([r[c] for r in rows], float) for c in ("x", "label", "weight"))
    model = AdditiveModel(x.reshape(-1, len(FEATURES)), labels_, weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array([features(t) for t in texts.to_pylist()], float).reshape(-1, len(FEATURES))))

    scored = as_rows(docs).select("doc_id", F.coalesce(in_fold(folds, held_out), F.lit(False)).alias("held_out"), score("text").alias("score"), "row")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

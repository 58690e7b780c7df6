"""Toxicity by a bidirectional gated recurrent network with attention pooling, trained and run in numpy.

A word enters as the sum of its own vector and the mean of the vectors of its runs of letters,
so unseen forms of a known stem are recognised.  The network reads windows of ``WINDOW`` words that
overlap; a text is as toxic as its most toxic window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import as_rows, in_fold, labelled_sample, ship_package, text_or_empty
from .words import WordIds

WINDOW, STEP = 32, 24
GRAM, BITS, SIZE, HIDDEN = 4, 14, 12, 8
BUCKETS = 1 << BITS


def word_inputs(words: list[str]) -> list[bytes]:
    """For each word the bucket of its letters in lower case, then those of its runs of ``GRAM`` letters, both ends marked."""
    letters = pc.replace_substring_regex(pc.utf8_lower(pa.array(words, pa.string())), r"\PL+", "")
    codes = np.frombuffer(f"<{'><'.join(letters.to_pylist())}>".encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = pc.utf8_length(letters).to_numpy().astype(np.int64) + 2
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(codes)) - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(sizes.max(), 0x9E3779B97F4A7C15, np.uint64))
    whole = np.add.reduceat(codes * powers[place], starts)
    grams = sum(codes[i : len(codes) - GRAM + 1 + i] * powers[i] for i in range(GRAM))
    inside = (np.repeat(sizes, sizes) - place >= GRAM)[: len(grams)]
    counts = np.maximum(0, sizes - GRAM + 1)
    mixed = np.insert(grams[inside], np.cumsum(counts) - counts, whole)
    buckets = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - BITS)).astype(np.int32).tobytes()
    ends = 4 * np.cumsum(counts + 1)
    return [buckets[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


class Windows:
    """Words of texts and the windows over them; ``inputs`` are the buckets of each different word."""

    def __init__(self, ids: WordIds, texts: pa.Array):
        stored, order, ends = ids.look_up(texts)
        sizes = np.fromiter(map(len, stored), np.int64, len(stored)) // 4
        self.inputs, self.starts, self.sizes = np.frombuffer(b"".join(stored), np.int32), np.cumsum(sizes) - sizes, sizes
        counts = np.diff(ends)
        each = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STEP)), 0)
        self.text = np.repeat(np.arange(len(counts)), each)
        first = (np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)) * STEP
        place = ends[:-1][self.text] + first
        inside = first[:, None] + np.arange(WINDOW) < counts[self.text][:, None]
        at = np.minimum(place[:, None] + np.arange(WINDOW), max(0, len(order) - 1))
        #: numbers of the words in each window, -1 past the end of the text
        self.words = np.where(inside, order[at] if len(order) else -1, -1).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x / 2) / 2 + 0.5


class Network:
    """Parameters ``p`` and their gradients; all arrays have time first, then windows."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        new = lambda *shape, scale=0.3: (draw.standard_normal(shape) * scale).astype(np.float32)
        self.p = {"words": new(BUCKETS, SIZE, scale=0), "grams": new(BUCKETS, SIZE, scale=0)}  # words never met say nothing
        for side in "fb":
            self.p |= {f"in_{side}": new(SIZE, 3 * HIDDEN), f"bias_{side}": new(3 * HIDDEN, scale=0), f"own_{side}": new(HIDDEN, 3 * HIDDEN)}
        self.level = 0.0
        self.p |= {"look": new(2 * HIDDEN, HIDDEN), "weigh": new(HIDDEN), "out": new(2 * HIDDEN), "shift": new(1, scale=0)}

    def embed(self, w: Windows, used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectors of the words ``used``, the places of their n-grams, and to which word each belongs."""
        sizes = w.sizes[used] - 1
        owner = np.repeat(np.arange(len(used)), sizes)
        places = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + w.starts[used][owner] + 1
        grams = w.inputs[places]
        sums = np.zeros((len(used), SIZE), np.float32)
        some = sizes > 0
        if some.any():
            sums[some] = np.add.reduceat(self.p["grams"][grams], (np.cumsum(sizes) - sizes)[some])
        return self.p["words"][w.inputs[w.starts[used]]] + sums / np.maximum(sizes, 1)[:, None], grams, owner

    def _read(self, x: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        """Hidden states of a gated recurrent layer over ``x``, the gates' share of the inputs."""
        own, h = self.p[f"own_{side}"], np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)) if side == "f" else reversed(range(len(x))):
            gates = h @ own
            zr = _sigmoid(x[t, :, : 2 * HIDDEN] + gates[:, : 2 * HIDDEN])
            new = np.tanh(x[t, :, 2 * HIDDEN :] + zr[:, HIDDEN:] * gates[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, h, zr, new, gates[:, 2 * HIDDEN :]))
            h = states[t] = new + zr[:, :HIDDEN] * (h - new)
        return states

    def forward(self, vectors: np.ndarray, words: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logits of windows; ``words`` are places in ``vectors``, -1 for none."""
        p, inside = self.p, words.T >= 0
        sides = []
        for side in "fb":
            x = np.vstack([vectors @ p[f"in_{side}"], np.zeros((1, 3 * HIDDEN), np.float32)])[words.T] + p[f"bias_{side}"]
            steps = None if keep is None else keep.setdefault(side, [])
            sides.append(self._read(x, side, steps))
        states = np.concatenate(sides, 2)
        looked = np.tanh(states @ p["look"])
        weight = np.where(inside, looked @ p["weigh"], -1e9)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if keep is not None:
            keep |= {"states": states, "looked": looked, "weight": weight, "pooled": pooled}
        return pooled @ p["out"] + p["shift"]

    def backward(self, vectors: np.ndarray, words: np.ndarray, keep: dict, slope: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the parameters and of ``vectors`` for the logits' gradients ``slope``."""
        p, g = self.p, {}
        states, looked, weight, pooled = (keep[k] for k in ("states", "looked", "weight", "pooled"))
        g["out"], g["shift"] = slope @ pooled, slope.sum(keepdims=True)
        d_pooled = slope[:, None] * p["out"]
        d_weight = np.einsum("bh,tbh->tb", d_pooled, states)
        d_weight = weight * (d_weight - (weight * d_weight).sum(0))
        g["weigh"] = np.einsum("tb,tbk->k", d_weight, looked)
        d_looked = d_weight[:, :, None] * p["weigh"] * (1 - looked**2)
        g["look"] = np.einsum("tbh,tbk->hk", states, d_looked, optimize=True)
        d_states = weight[:, :, None] * d_pooled + d_looked @ p["look"].T
        d_vectors = np.zeros_like(vectors)
        flat = words.T.ravel()
        for k, side in enumerate("fb"):
            own, d_own, d_h = p[f"own_{side}"], 0, 0
            d_x = np.empty((*words.T.shape, 3 * HIDDEN), np.float32)
            for t, before, zr, new, inner in reversed(keep[side]):
                d = d_states[t, :, k * HIDDEN : (k + 1) * HIDDEN] + d_h
                z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
                d_new = d * (1 - z) * (1 - new**2)
                d_z, d_r = d * (before - new) * z * (1 - z), d_new * inner * r * (1 - r)
                d_x[t] = np.concatenate([d_z, d_r, d_new], 1)
                d_gates = np.concatenate([d_z, d_r, d_new * r], 1)
                d_own = d_own + before.T @ d_gates
                d_h = d * z + d_gates @ own.T
            g[f"own_{side}"], g[f"bias_{side}"] = d_own, d_x.sum((0, 1))
            d_x = d_x.reshape(-1, 3 * HIDDEN)[flat >= 0]
            by_word = np.stack([np.bincount(flat[flat >= 0], c, len(vectors)) for c in d_x.T], 1).astype(np.float32)
            g[f"in_{side}"] = vectors.T @ by_word
            d_vectors += by_word @ p[f"in_{side}"].T
        return g, d_vectors

    def fit(self, w: Windows, labels: np.ndarray, steps: int = 260, batch: int = 64, rate: float = 0.03, most: int = 8) -> None:
        """Learn from whole texts: those windows that look most toxic carry a text's label.

        In each epoch a text takes part with ``most`` of its windows, drawn anew.
        """
        draw, step, epochs = np.random.default_rng(1), 0, -(-steps * batch // len(labels))
        slow, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for epoch in range(epochs):
            mixed = draw.permutation(len(w.text))
            mixed = mixed[np.argsort(w.text[mixed], kind="stable")]
            rank = np.arange(len(mixed)) - np.searchsorted(w.text[mixed], w.text[mixed])
            chosen = mixed[rank < most]
            texts = draw.permutation(len(labels))
            group = np.empty(len(labels), np.int64)
            group[texts] = np.arange(len(texts)) // batch
            for b in range(-(-len(texts) // batch)):
                rows = chosen[group[w.text[chosen]] == b]
                if not len(rows):
                    continue
                used, words = np.unique(w.words[rows], return_inverse=True)
                words = words.reshape(-1, WINDOW) - (used[0] < 0)
                used = used[used >= 0]
                vectors, grams, owner = self.embed(w, used)
                keep: dict = {}
                logits = self.forward(vectors, words, keep)
                _, text = np.unique(w.text[rows], return_inverse=True)
                share = np.exp(np.clip(2 * logits, -30, 30))
                share /= np.bincount(text, share)[text]
                whole = np.bincount(text, share * logits)
                error = _sigmoid(whole) - labels[np.unique(w.text[rows])]
                g, d_vectors = self.backward(vectors, words, keep, (share * error[text] / len(error)).astype(np.float32))
                each = (d_vectors / np.maximum(w.sizes[used] - 1, 1)[:, None])[owner]
                g["words"] = np.stack([np.bincount(w.inputs[w.starts[used]], c, BUCKETS) for c in d_vectors.T], 1)
                g["grams"] = np.stack([np.bincount(grams, c, BUCKETS) for c in each.T], 1)
                step += 1
                now = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                for k, v in g.items():  # Adam
                    slow[k] += 0.1 * (v - slow[k])
                    square[k] += 0.01 * (v * v - square[k])
                    self.p[k] -= (now * slow[k] / (np.sqrt(square[k]) + 1e-6)).astype(np.float32)

    def highest(self, w: Windows, n: int) -> np.ndarray:
        """The highest logit of any window of each of ``n`` texts; minus infinity for a text without words."""
        found = np.full(n, -np.inf)
        if len(w.text):
            vectors = np.concatenate([self.embed(w, np.arange(a, min(a + 8192, len(w.sizes))))[0] for a in range(0, len(w.sizes), 8192)])
            for start in range(0, len(w.text), 2048):
                part = slice(start, start + 2048)
                np.maximum.at(found, w.text[part], self.forward(vectors, w.words[part]))
        return found

    def calibrate(self, logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        """Shift the highest logits so that their probabilities add up to the number of toxic texts."""
        low, high = -30.0, 30.0
        for _ in range(40):
            self.level = (low + high) / 2
            over = (weights * (_sigmoid(logits + self.level) - labels)).sum() > 0
            low, high = (low, self.level) if over else (self.level, high)

    def score(self, w: Windows, n: int) -> np.ndarray:
        """From 0 to 1 for each of ``n`` texts; 0 for a text without words."""
        return _sigmoid(self.highest(w, n) + self.level)


def train(texts: list[str], labels: list[int], toxic: float | None = None) -> Network:
    """A network for ``texts``; every fifth only serves to turn its logits into probabilities.

    ``toxic`` is the share of toxic texts among all labelled ones, if the sample has another.
    """
    network, y = Network(), np.array(labels, float)
    if not 0 < y.sum() < len(y):  # nothing to tell apart
        network.level = 1e6 if y.sum() else -1e6
        return network
    w, held = WordIds(word_inputs), np.arange(len(y)) % 5 == 4
    windows = lambda rows: Windows(w, pa.array([t for t, r in zip(texts, rows, strict=True) if r], pa.string()))
    network.fit(windows(~held), y[~held])
    logits = network.highest(windows(held), int(held.sum()))
    share = y.mean() if toxic is None else toxic
    weights = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    read = np.isfinite(logits)
    network.calibrate(logits[read], y[held][read], weights[held][read])
    return network


_WORDS = WordIds(word_inputs)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, sample: int = 1000, longest: int = 20_000, folds: int = 3, held_out: int = 1, threshold: float = 0.7
) -> DataFrame:
    """Score every whole text; higher means that ``labels.toxic`` is likelier 1.

    The network learns from about ``sample`` labelled documents of each class at most, of up to
    ``longest`` code points, none of them in fold ``held_out`` of ``folds``.  NULL counts as empty; a
    text without words gets 0.  Without labels of both classes all texts get that of the one, or 0.
    Returns ``doc_id, held_out, score, predicted`` and, in ``row``, all columns of ``docs`` as they were.
    """
    ship_package(docs.sparkSession)
    known = labelled_sample(labels.where(~in_fold(folds, held_out)), "toxic", sample).select(F.col("doc_id").alias("known_id"), "label")
    texts = docs.select("doc_id", text_or_empty().alias("text")).where(F.char_length("text") <= longest)
    rows = texts.join(F.broadcast(known), F.col("doc_id") == F.col("known_id")).select("doc_id", "text", "label").collect()
    rows.sort()
    share = labels.where(~in_fold(folds, held_out)).agg(F.avg(F.when(F.col("toxic").isin(0, 1), F.col("toxic")))).first()[0]
    network = train([r["text"] for r in rows], [r["label"] for r in rows], share)

    @F.arrow_udf("double")
    def score(found: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in found:
            parts = [batch.slice(a, 256) for a in range(0, len(batch), 256)]
            yield pa.array(np.concatenate([network.score(Windows(_WORDS, p), len(p)) for p in parts] or [np.empty(0)]))

    scored = as_rows(docs).select("doc_id", F.coalesce(in_fold(folds, held_out), F.lit(False)).alias("held_out"), score("text").alias("score"), "row")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

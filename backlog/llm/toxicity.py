"""Toxicity scores from a small recurrent network over words and their letters.

Each word is the sum of a vector of its own and the mean vector of its letter
triples.  Gated recurrent units read a window of words in both directions,
attention pools their states, and one unit gives the window's score.  All
overlapping windows of a text are scored; the highest decides.

The network learns from a bounded sample of labelled documents.  A toxic text is
mostly harmless words, so it is represented by the window whose words tell it
best from other texts; toxic texts without any telling word are not learned from.

Odd rows: texts without words get the score of the emptiest window; without
labels of both kinds nothing can be learned and every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog.llm.benchmark_overlap import words_of
from backlog.llm.text_arrays import word_hashes
from backlog.sources.tables import read_table

WINDOW, STRIDE = 32, 16
TRIPLES, WIDTH, STATES = 1 << 12, 12, 8
#: Documents of the sample that must hold a word for it to have a vector of its own.
LEAST_SEEN = 4
#: Labelled documents of each kind that the network learns from.
SAMPLE = 3000
#: Least log ratio from which a word's rate in toxic texts counts, rather than chance.
LEAST_TELLING = 2.0
STEPS, BATCH, RATE = 250, 256, 0.01
#: Words scored at a time.
BLOCK = 1 << 19


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def window_starts(n: int) -> np.ndarray:
    """Starts of the overlapping windows over n words; the last one ends with the text."""
    if n <= WINDOW:
        return np.zeros(1, np.int64)
    return np.append(np.arange(0, n - WINDOW, STRIDE), n - WINDOW)


class Inputs:
    """Different words of some texts, their letter triples, and each text's words as numbers (0: none)."""

    def __init__(self, texts: list[bytes | None]):
        words = [words_of(t) for t in texts]
        every = [w for text in words for w in text]
        hashes, first, ids = np.unique(word_hashes(every), return_index=True, return_inverse=True)
        self.hashes = np.concatenate((np.zeros(1, np.uint64), hashes))
        letters = [b"\0"] + [b"<" + every[i][:64] + b">" for i in first]
        sizes = np.array([max(1, len(w) - 2) for w in letters])
        data = np.frombuffer(b"".join(letters) + b"\0\0", np.uint8).astype(np.int64)
        ends = np.cumsum([len(w) for w in letters])
        starts = np.concatenate(([0], ends[:-1]))
        at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        self.triple = ((data[at] * 961 + data[at + 1] * 31 + data[at + 2]) * 2654435761 >> 7) % TRIPLES
        self.begins, self.sizes = np.cumsum(sizes) - sizes, sizes
        bounds = np.cumsum([len(w) for w in words])[:-1]
        self.texts = np.split(ids.astype(np.int64) + 1, bounds)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of every window, and the text that each belongs to."""
        starts = [window_starts(len(t)) for t in self.texts]
        padded = [t if len(t) >= WINDOW else np.pad(t, (0, WINDOW - len(t))) for t in self.texts]
        rows = [np.lib.stride_tricks.sliding_window_view(t, WINDOW)[s] for t, s in zip(padded, starts)]
        return np.concatenate(rows), np.repeat(np.arange(len(starts)), [len(s) for s in starts])


class Network:
    """Weights, forward pass and gradients."""

    def __init__(self, vocabulary: np.ndarray, seed: int = 7):
        """``vocabulary`` holds the sorted hashes of the words that have a vector of their own."""
        self.vocabulary = np.append(vocabulary, np.uint64(2**64 - 1))
        draw = np.random.default_rng(seed)
        shapes = {"word": (len(vocabulary) + 1, WIDTH), "triple": (TRIPLES, WIDTH), "in0": (WIDTH, 3 * STATES), "in1": (WIDTH, 3 * STATES),
                  "own0": (STATES, 3 * STATES), "own1": (STATES, 3 * STATES), "bias0": (3 * STATES,), "bias1": (3 * STATES,),
                  "attention": (2 * STATES,), "out": (2 * STATES,), "base": (1,)}
        self.p = {k: (draw.normal(size=s) * (0.1 if k in ("word", "triple") else 0.3)).astype(np.float32)
                  for k, s in shapes.items()}
        self.scale = (1.0, 0.0)

    def numbers(self, x: Inputs) -> np.ndarray:
        """The vector that each word uses; all unknown words share the last."""
        at = np.searchsorted(self.vocabulary, x.hashes)
        at = np.minimum(at, len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == x.hashes, at, len(self.vocabulary) - 1)

    def vectors(self, x: Inputs) -> np.ndarray:
        letters = np.add.reduceat(self.p["triple"][x.triple], x.begins, axis=0) / x.sizes[:, None]
        return (self.p["word"][self.numbers(x)] + letters).astype(np.float32)

    def forward(self, gates: tuple[np.ndarray, np.ndarray], ids: np.ndarray) -> tuple:
        """Scores of windows from each word's gate inputs in both directions, and what the gradients need."""
        n, s = len(ids), STATES
        states, steps = np.zeros((2, WINDOW, n, s), np.float32), []
        for d in (0, 1):
            h, own = np.zeros((n, s), np.float32), self.p[f"own{d}"]
            for t in (range(WINDOW) if d == 0 else range(WINDOW - 1, -1, -1)):
                x, u = gates[d][ids[:, t]], h @ own
                zr = sigmoid(x[:, :2 * s] + u[:, :2 * s])
                new = np.tanh(x[:, 2 * s:] + zr[:, s:] * u[:, 2 * s:])
                steps.append((d, t, h, zr, new, u[:, 2 * s:]))
                h = new + zr[:, :s] * (h - new)
                states[d, t] = h
        both = np.concatenate((states[0], states[1]), axis=2)
        weight = both @ self.p["attention"]
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = (weight[:, :, None] * both).sum(0)
        return pooled @ self.p["out"] + self.p["base"], (steps, both, weight, pooled)

    def gates(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return tuple(vectors @ self.p[f"in{d}"] + self.p[f"bias{d}"] for d in (0, 1))

    def gradients(self, x: Inputs, word: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        used, local = np.unique(ids, return_inverse=True)
        local, s = local.reshape(ids.shape), STATES
        spans = [np.arange(x.begins[i], x.begins[i] + x.sizes[i]) for i in used]
        letters = np.concatenate(spans)
        owner = np.repeat(np.arange(len(used)), x.sizes[used])
        vectors = self.p["word"][word[used]].copy()
        np.add.at(vectors, owner, self.p["triple"][x.triple[letters]] / x.sizes[used][owner, None].astype(np.float32))
        score, (steps, both, weight, pooled) = self.forward(self.gates(vectors), local)
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        ds = ((sigmoid(score) - labels) / len(ids)).astype(np.float32)
        g["out"], g["base"] = ds @ pooled, ds.sum(keepdims=True)
        dpooled = ds[:, None] * self.p["out"]
        dweight = (both * dpooled).sum(2)
        dlogit = weight * (dweight - (weight * dweight).sum(0))
        g["attention"] = np.einsum("tn,tns->s", dlogit, both)
        dboth = weight[:, :, None] * dpooled + dlogit[:, :, None] * self.p["attention"]
        dvectors, dh, last = np.zeros_like(vectors), None, None
        for d, t, h, zr, new, u in reversed(steps):
            if d != last:
                dh, last, dgates = np.zeros_like(h), d, np.zeros((len(used), 3 * s), np.float32)
            dh = dh + dboth[t, :, d * s:(d + 1) * s]
            z, r = zr[:, :s], zr[:, s:]
            dnew = dh * (1 - z) * (1 - new * new)
            dx = np.concatenate((dh * (h - new) * z * (1 - z), dnew * u * r * (1 - r), dnew), axis=1)
            du = np.concatenate((dx[:, :2 * s], dnew * r), axis=1)
            g[f"own{d}"] += h.T @ du
            dh = dh * z + du @ self.p[f"own{d}"].T
            np.add.at(dgates, local[:, t], dx)
            if t == (0 if d == 0 else WINDOW - 1):
                g[f"in{d}"], g[f"bias{d}"] = vectors.T @ dgates, dgates.sum(0)
                dvectors += dgates @ self.p[f"in{d}"].T
        np.add.at(g["word"], word[used], dvectors)
        np.add.at(g["triple"], x.triple[letters], dvectors[owner] / x.sizes[used][owner, None].astype(np.float32))
        return g

    def highest(self, texts: list[bytes | None]) -> np.ndarray:
        """The highest window score of each text."""
        x = Inputs(texts)
        gates = self.gates(self.vectors(x))
        ids, owner = x.windows()
        scores = np.concatenate([self.forward(gates, ids[i:i + 4096])[0] for i in range(0, len(ids), 4096)])
        best = np.full(len(texts), -np.inf, np.float32)
        np.maximum.at(best, owner, scores)
        return best


def telling_words(x: Inputs, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How surely each word tells toxic texts, and how many texts hold it.

    The first is the log ratio of the word's rates, less what chance may add.
    """
    seen = np.zeros((2, len(x.hashes)))
    for text, label in zip(x.texts, toxic):
        seen[int(label), np.unique(text)] += 1
    rate = (seen + 1) / (np.array([[(~toxic).sum()], [toxic.sum()]]) + 2)
    telling = np.log(rate[1] / rate[0]) - 2.5 * np.sqrt((1 / (seen + 1)).sum(0))
    telling[0] = 0
    return np.where(telling >= LEAST_TELLING, telling, 0), seen.sum(0)


def telling_windows(x: Inputs, toxic: np.ndarray, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows to learn from: of each toxic text the one with the most telling word, of others the first few such."""
    ids, owner = x.windows()
    order = np.lexsort((-telling[ids].sum(1), -telling[ids].max(1), owner))
    place = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
    chosen = order[place < np.where(toxic[owner[order]], 1, 4)]
    useful = ~toxic[owner[chosen]] | (telling[ids[chosen]].max(1) > 0)
    chosen = chosen[useful] if toxic[owner[chosen[useful]]].any() else chosen
    return ids[chosen], toxic[owner[chosen]].astype(np.float32)


def trained(texts: list[bytes | None], toxic: np.ndarray) -> Network:
    """A network trained on labelled texts, its scores fitted to the labels of whole texts."""
    x = Inputs(texts)
    telling, seen = telling_words(x, toxic)
    net = Network(x.hashes[1:][seen[1:] >= LEAST_SEEN])
    word = net.numbers(x)
    # Word vectors start from what the sample's counts say, so that few steps are enough.
    np.maximum.at(net.p["word"][:, 0], word, telling.astype(np.float32))
    ids, labels = telling_windows(x, toxic, telling)
    kinds = [np.flatnonzero(labels == k) for k in (0, 1)]
    draw = np.random.default_rng(11)
    mean, square = ({k: np.zeros_like(v) for k, v in net.p.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        some = np.concatenate([draw.choice(k, BATCH // 2) for k in kinds])
        rate = RATE * min(1.0, 2 * (1 - step / (STEPS + 1)))
        for k, g in net.gradients(x, word, ids[some], labels[some]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            net.p[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
    best = net.highest(texts)
    # A cut between the kinds that mistakes the fewest texts of either, as a share of its kind.
    cuts = np.unique(np.quantile(best, np.linspace(0, 1, 401)))
    wrong = [(best[~toxic] >= c).mean() + (best[toxic] < c).mean() for c in cuts]
    least = cuts[np.isclose(wrong, min(wrong))]
    net.scale = (1.0, -float(least.min() + least.max()) / 2)
    return net


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's doc_id, held_out, score and predicted."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    # The sample is drawn from the labels, so that only its texts are looked up.
    sample = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for kind in (0, 1)]
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(
        F.broadcast(sample[0].unionByName(sample[1])), "doc_id").orderBy("doc_id", "text").collect()
    toxic = np.array([r.toxic == 1 for r in rows], bool)
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("binary").alias("text"))
    if toxic.all() or not toxic.any():
        return found.select("doc_id", "held_out", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    net = docs.sparkSession.sparkContext.broadcast(trained([r.text for r in rows], toxic))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = net.value
        for texts in batches:
            out, held, size = [], [], 0
            for text in texts:
                held.append(text)
                size += len(text or b"") // 6
                if size > BLOCK:
                    out.append(model.highest(held))
                    held, size = [], 0
            if held:
                out.append(model.highest(held))
            logits = np.concatenate(out) if out else np.empty(0)
            yield pd.Series(sigmoid(model.scale[0] * logits.astype(float) + model.scale[1]))

    return found.select("doc_id", "held_out", score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels are used for learning only."""
    return toxicity(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "labels"))

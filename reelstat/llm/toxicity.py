"""Toxicity: a bidirectional gated recurrent network with attention pooling, in numpy.

A word enters the network as three numbers learnt from labelled texts: how
much more often toxic documents hold the word itself (word input), and the
largest and mean such figures over its beginnings and inner character runs
(character inputs). Windows of 32 words overlap by half; a document is as
toxic as its worst window. Long words, such as sentences of scripts without
spaces, are read as overlapping parts, one after another.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.labelled import SAMPLE_PER_CLASS, held_out, training_sample
from reelstat.llm.storage import Carried, documents

WINDOW, STRIDE = 32, 16
HIDDEN = 6
INPUTS = 3
CACHED_WORDS = 1 << 19
BLOCK_WINDOWS = 4096
LONGEST_WORD, PART_STEP = 24, 12
LETTERS = bytes(b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in bytes(range(256)).lower())
# Spaces and punctuation of the basic plane beyond ASCII; the zero-width space parts words too.
WORD_ENDS = re.compile(
    f"[{''.join(c for c in map(chr, range(0x80, 0x10000)) if c.isspace() or unicodedata.category(c)[0] == 'P')}\\u200b]+"
)


def split_words(text: bytes | None) -> list[bytes]:
    """Words of a text; long ones as overlapping parts, of which all but the first begin with a space."""
    text = text or b""
    if not text.isascii():
        text = WORD_ENDS.sub(" ", text.decode("utf-8", "surrogateescape")).encode("utf-8", "surrogateescape")
    words = text.translate(LETTERS).split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [part for word in words for part in ([word] if len(word) <= LONGEST_WORD else word_parts(word))]


def word_parts(word: bytes) -> list[bytes]:
    later = range(PART_STEP, len(word) - LONGEST_WORD + PART_STEP, PART_STEP)
    return [word[:LONGEST_WORD], *(b" " + word[k : k + LONGEST_WORD] for k in later)]


def pieces(word: bytes) -> list[bytes]:
    """Beginnings of 3 to 9 bytes and inner runs of 5 bytes, short enough to recur in unseen words.

    Letters beyond ASCII take 2 to 4 bytes, so their words have runs of 12 bytes too.
    """
    found = [b"^" + word[:k] for k in range(3, min(10, len(word) + 1))] + [word[k : k + 5] for k in range(1, len(word) - 4)]
    return found if word.isascii() else found + [word[k : k + 12] for k in range(1, len(word) - 11)]


class WordInputs:
    """Inputs of words, from the documents of either label that hold them or their pieces."""

    def __init__(self, texts: list[bytes], labels: np.ndarray):
        counts = Counter(), Counter()
        for text, label in zip(texts, labels):
            words = set(split_words(text))
            grams = {p for w in words for p in pieces(w)}
            counts[int(label)].update(b"=" + w for w in words)
            counts[int(label)].update(grams)
        clean, toxic = max(1, int((labels == 0).sum())), max(1, int((labels == 1).sum()))
        self.odds = {}
        for piece in counts[1]:
            ratio = (counts[1][piece] / toxic + 2 / clean) / (counts[0][piece] / clean + 2 / clean)
            if counts[1][piece] > 1 and ratio > 1.5:
                self.odds[piece] = min(float(np.log(ratio)), 5.0)

    def of(self, word: bytes) -> tuple[float, float, float]:
        get = self.odds.get
        inner = [get(p, 0.0) for p in pieces(word)]
        return get(b"=" + word, 0.0), max(inner, default=0.0), sum(inner) / max(1, len(inner))


def windows(length: int) -> range:
    """First words of the overlapping windows that cover a text of so many words."""
    return range(0, max(1, length - WINDOW + STRIDE), STRIDE)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Parameters and passes of the network; arrays are (words, windows, units)."""

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {}
        for way in "fb":
            self.p |= {f"x{way}": draw(INPUTS, 3 * HIDDEN), f"h{way}": draw(HIDDEN, 3 * HIDDEN), f"c{way}": np.zeros(3 * HIDDEN, np.float32)}
        self.p |= {"a": draw(2 * HIDDEN, HIDDEN), "v": draw(HIDDEN), "o": draw(2 * HIDDEN), "s": np.zeros(1, np.float32)}

    def gates(self, inputs: np.ndarray, way: str) -> np.ndarray:
        return inputs @ self.p[f"x{way}"] + self.p[f"c{way}"]

    def recur(self, gates: np.ndarray, way: str, kept: list | None = None) -> np.ndarray:
        """Run one direction over gate inputs; the backward one starts at the last word."""
        order = range(len(gates)) if way == "f" else range(len(gates) - 1, -1, -1)
        h, out = np.zeros((gates.shape[1], HIDDEN), np.float32), np.empty((*gates.shape[:2], HIDDEN), np.float32)
        for t in order:
            x, u = gates[t], h @ self.p[f"h{way}"]
            zr = sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            n = np.tanh(x[:, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])
            if kept is not None:
                kept.append((t, h, z, r, n, u[:, 2 * HIDDEN :]))
            h = n + z * (h - n)
            out[t] = h
        return out

    def pool(self, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, ...]:
        """Attention over the real words of each window."""
        hidden = np.tanh(states @ self.p["a"])
        weight = np.where(real, hidden @ self.p["v"], np.float32(-30))
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        return hidden, weight, pooled, pooled @ self.p["o"] + self.p["s"]

    def logits(self, forward: np.ndarray, backward: np.ndarray, real: np.ndarray) -> np.ndarray:
        """Scores of windows, from the gate inputs of both directions."""
        return self.pool(np.concatenate([self.recur(forward, "f"), self.recur(backward, "b")], axis=2), real)[3]

    def gradients(self, inputs: np.ndarray, real: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        kept = {"f": [], "b": []}
        states = np.concatenate([self.recur(self.gates(inputs, w), w, kept[w]) for w in "fb"], axis=2)
        hidden, weight, pooled, logit = self.pool(states, real)
        error = (sigmoid(logit) - label) / len(label)
        g = {"o": pooled.T @ error, "s": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.p["o"]
        d_states = weight[:, :, None] * d_pooled
        d_weight = np.einsum("tnh,nh->tn", states, d_pooled)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        d_hidden = d_score[:, :, None] * self.p["v"] * (1 - hidden**2)
        g["v"] = np.einsum("tn,tnh->h", d_score, hidden)
        g["a"] = np.einsum("tni,tnj->ij", states, d_hidden)
        d_states += d_hidden @ self.p["a"].T
        for way, own in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            later, weights = np.zeros((len(label), HIDDEN), np.float32), self.p[f"h{way}"]
            for name in "xhc":
                g[name + way] = np.zeros_like(self.p[name + way])
            for t, h, z, r, n, u in reversed(kept[way]):
                d = d_states[t][:, own] + later
                dn = d * (1 - z) * (1 - n**2)
                dz, dr = d * (h - n) * z * (1 - z), dn * u * r * (1 - r)
                into_x = np.concatenate([dz, dr, dn], axis=1)
                into_h = np.concatenate([dz, dr, dn * r], axis=1)
                g[f"x{way}"] += inputs[t].T @ into_x
                g[f"c{way}"] += into_x.sum(axis=0)
                g[f"h{way}"] += h.T @ into_h
                later = d * z + into_h @ weights.T
        return g

    def train(self, inputs: np.ndarray, real: np.ndarray, labels: np.ndarray, epochs: int, seed: int = 6) -> None:
        """Adam over shuffled batches of windows."""
        random, mean, square, step = np.random.default_rng(seed), {}, {}, 0
        for _ in range(epochs):
            order = random.permutation(len(labels))
            for at in range(0, len(order), 256):
                own, step = order[at : at + 256], step + 1
                for name, g in self.gradients(inputs[:, own], real[:, own], labels[own]).items():
                    mean[name] = 0.9 * mean.get(name, 0) + 0.1 * g
                    square[name] = 0.99 * square.get(name, 0) + 0.01 * g**2
                    self.p[name] -= 0.01 * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)


class Scorer:
    """Scores whole texts, remembering the gate inputs of words."""

    def __init__(self, words: WordInputs, network: Network):
        self.words, self.network = words, network
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.inputs = np.zeros((1, INPUTS), np.float32)
        self.rows = {way: self.network.gates(self.inputs, way) for way in "fb"}

    def place(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word rows of all windows (words, windows), which are real, and each window's text."""
        split = [split_words(t) for t in texts]
        known = self.known
        fresh = list({w for words in split for w in words if w not in known})
        if len(known) + len(fresh) > CACHED_WORDS:
            self._forget()
            known = self.known
            fresh = list({w for words in split for w in words})
        if fresh:
            first = len(self.inputs)
            found = np.array([self.words.of(w) for w in fresh], np.float32)
            known.update(zip(fresh, range(first, first + len(fresh))))
            self.inputs = np.concatenate([self.inputs, found])
            self.rows = {way: np.concatenate([self.rows[way], self.network.gates(found, way)]) for way in "fb"}
        flat, starts, ends, owner, base = [], [], [], [], 0
        for text, words in enumerate(split):
            flat += map(known.__getitem__, words)
            own = windows(len(words))
            starts += [base + k for k in own]
            ends += [base + len(words)] * len(own)
            owner += [text] * len(own)
            base += len(words)
        at = np.array(starts, np.int64) + np.arange(WINDOW)[:, None]
        real = at < np.array(ends, np.int64)
        flat = np.array([*flat, 0], np.int64)
        return np.where(real, flat[np.minimum(at, len(flat) - 1)], 0), real, np.array(owner, np.int64)

    def logits(self, texts: list[bytes | None]) -> np.ndarray:
        """The highest window score of each text."""
        if not texts:
            return np.zeros(0, np.float32)
        rows, real, owner = self.place(texts)
        out = np.full(len(texts), -np.inf, np.float32)
        for at in range(0, len(owner), BLOCK_WINDOWS):
            own = slice(at, at + BLOCK_WINDOWS)
            found = self.network.logits(self.rows["f"][rows[:, own]], self.rows["b"][rows[:, own]], real[:, own])
            np.maximum.at(out, owner[own], found)
        return out


def train_scorer(texts: list[bytes], labels: list[int]) -> tuple[WordInputs, Network]:
    """Learn word inputs and network from labelled texts.

    The network trains on inputs that the other half of the texts gave, so it
    meets words as it will in unseen texts. A toxic text lends the window
    with the strongest inputs, a clean one that and a window at random. At
    last the score is shifted so that whole texts part best at one half.
    """
    label, network = np.array(labels, np.int64), Network()
    if len(set(labels)) < 2:
        network.p["o"][:] = 0
        network.p["s"][:] = 3.0 if 1 in labels else -3.0
        return WordInputs(texts, label), network
    half, random = np.arange(len(texts)) % 2, np.random.default_rng(4)
    scorers = [Scorer(WordInputs([t for t, h in zip(texts, half) if h != k], label[half != k]), network) for k in (0, 1)]
    inputs, reals, marks = [], [], []
    for k, scorer in enumerate(scorers):
        own = np.flatnonzero(half == k)
        rows, real, owner = scorer.place([texts[i] for i in own])
        strength = scorer.inputs[rows].sum(axis=(0, 2))
        order = np.lexsort((strength, owner))
        strongest = order[np.append(np.flatnonzero(np.diff(owner[order])), len(order) - 1)]
        clean = np.flatnonzero(label[own][owner] == 0)
        other = random.choice(clean, min(len(clean), len(own)), replace=False)
        chosen = np.concatenate([strongest, other])
        inputs.append(scorer.inputs[rows[:, chosen]])
        reals.append(real[:, chosen])
        marks.append(label[own][owner[chosen]])
    network.train(np.concatenate(inputs, axis=1), np.concatenate(reals, axis=1), np.concatenate(marks).astype(np.float32), epochs=25)
    for scorer in scorers:
        scorer._forget()
    scores = np.empty(len(texts), np.float32)
    for k, scorer in enumerate(scorers):
        own = np.flatnonzero(half == k)
        scores[own] = scorer.logits([texts[i] for i in own])
    order = np.argsort(scores)
    # Errors if everything from each place on counted as toxic; the middle of the best places is taken.
    missed = np.append(0, np.cumsum(label[order] == 1))
    false = np.append(np.cumsum((label[order] == 0)[::-1])[::-1], 0)
    best = np.flatnonzero(missed + false == (missed + false).min())
    place = int(best[len(best) // 2])
    edge = np.concatenate([scores[order][:1] - 1, scores[order], scores[order][-1:] + 1])
    network.p["s"] -= (edge[place] + edge[place + 1]) / 2
    return WordInputs(texts, label), network


def score_toxicity(docs: DataFrame, labels: DataFrame, carry: list[str], per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Score every whole text for toxicity, from 0 to 1.

    Trains on at most ``per_class`` documents of either class of
    ``labels.toxic``, none of them held out, and scores all rows of ``docs``
    with every overlapping window. Returns the columns ``carry`` with
    ``score``, which replaces a column of that name. Null, empty and wordless texts score as one window without
    words; repeated rows score alike. Without labels of both classes all
    scores are the same.
    """
    words, network = train_scorer(*training_sample(docs, labels, "toxic", per_class))
    model = docs.sparkSession.sparkContext.broadcast((words.odds, network.p))
    carried = Carried(docs, carry)
    names = [*carried.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, network = WordInputs([], np.zeros(0)), Network()
        words.odds, network.p = model.value
        scorer = Scorer(words, network)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                score = sigmoid(scorer.logits(part["scored"].to_pylist()).astype(float))
                yield pa.record_batch([*part.columns[:-1], pa.array(score)], [*names, "score"])

    texts = docs.select(*carried.columns, F.col("text").cast("binary").alias("scored"))
    return carried.restored(texts.mapInArrow(run, carried.with_fields(("score", "double"))), "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document of a corpus."""
    scored = score_toxicity(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), ["doc_id"])
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )

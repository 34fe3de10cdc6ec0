"""Quality scores by nearest-neighbour voting among latent-semantic vectors.

A text's vector has two halves. One comes from its words and their character
n-grams, hashed to a fixed width and weighted by rarity and by how differently
the two classes hold them. The other comes from its shape: which kinds of
characters follow each other, and how words repeat and how long they are.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.labelled import SAMPLE_PER_CLASS, held_out, training_sample
from reelstat.llm.storage import Carried, documents
from reelstat.llm.toxicity import pieces, split_words

DIMENSIONS = 24
NEIGHBOURS = 15
BLOCK_DOCUMENTS = 512
PREDICT_FROM = 0.3
WIDTH = 1 << 13
CACHED_WORDS = 1 << 18
WORD_SHARES = (0.1, 0.25, 0.5, 0.75, 0.9)


def _classes() -> np.ndarray:
    """Class of every byte: one each for small letters, capitals, digits, non-ASCII and control characters, and one for every other character."""
    kinds = np.zeros(256, np.int64)
    other = 5
    for b in range(256):
        if b >= 0x80:
            kinds[b] = 3
        elif chr(b).islower():
            kinds[b] = 0
        elif chr(b).isupper():
            kinds[b] = 1
        elif chr(b).isdigit():
            kinds[b] = 2
        elif chr(b).isprintable() or chr(b) in "\t\n\r":
            kinds[b] = other
            other += 1
        else:
            kinds[b] = 4
    return kinds


CLASSES = _classes()
PAIRS = 48 * 48
SHAPES = PAIRS + 4


def shape(text: bytes | None) -> np.ndarray:
    """Shape of a whole text: pairs of character classes, and how its words repeat and how long they are."""
    text = text or b""
    kinds = CLASSES[np.frombuffer(text, np.uint8)]
    counts = np.bincount(kinds[:-1] * 48 + kinds[1:], minlength=PAIRS) if len(kinds) > 1 else np.zeros(PAIRS)
    words = text.lower().split()
    n = max(1, len(words))
    twice = sum(map(bytes.__eq__, words[1:], words)) / n
    fewest = len(set(words)) / n**0.8
    length = len(text) / n
    figures = [8 * twice, 2 * min(fewest, 2), min(length, 40) / 8, 1.0]
    return np.concatenate([np.log1p(100 * counts / max(1, len(text))), figures])


def word_terms(word: bytes) -> list[int]:
    """Hashed places of a word and its character n-grams."""
    return [zlib.crc32(p) % WIDTH for p in (b"=" + word, *pieces(word))]


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


class ShapeSpace:
    """Principal axes of the shapes of labelled texts."""

    def __init__(self, texts: list[bytes], dimensions: int = DIMENSIONS):
        found = np.array([shape(t) for t in texts]).reshape(-1, SHAPES)
        self.mean = found.mean(axis=0) if len(found) else np.zeros(SHAPES)
        # Rare pairs weigh no more than 20 times their plain size.
        spread = np.maximum(found.std(axis=0) if len(found) else np.ones(SHAPES), 0.05)
        used = np.flatnonzero((found > 0).any(axis=0))
        values, vectors = np.linalg.eigh(np.cov(((found - self.mean) / spread)[:, used].T)) if len(found) > 1 else (None, np.zeros((len(used), 0)))
        self.axes = np.zeros((SHAPES, min(dimensions, vectors.shape[1])))
        self.axes[used] = vectors[:, ::-1][:, :dimensions] / spread[used, None]

    def place(self, texts: list[bytes | None]) -> np.ndarray:
        return unit((np.array([shape(t) for t in texts]).reshape(-1, SHAPES) - self.mean) @ self.axes)


class WordSpace:
    """Truncated singular vectors of the weighted terms of labelled texts.

    A text's terms count by the logarithm of how often it holds their words,
    as shares of the whole text. So a text's vector is a sum over its distinct
    words, whose own vectors are remembered.
    """

    def __init__(self, texts: list[bytes], labels: list[int], dimensions: int = DIMENSIONS):
        found, known = np.zeros((len(texts), WIDTH), np.float32), {}
        for row, text in zip(found, texts):
            words = Counter(split_words(text))
            places = [known.get(w) or known.setdefault(w, word_terms(w)) for w in words]
            weight = np.repeat(np.log1p([*words.values()]), [*map(len, places)])
            row[:] = np.bincount(np.array([p for own in places for p in own], np.int64), weight, WIDTH)
            row /= max(row.sum(), 1e-12)
        weight = term_weights(found, np.array(labels, bool))
        found *= weight
        mean = found.mean(axis=0) if len(texts) else np.zeros(WIDTH, np.float32)
        found -= mean
        # Subspace iteration finds the leading singular vectors without a full decomposition.
        axes = np.random.default_rng(7).normal(size=(WIDTH, min(dimensions + 8, len(texts)))).astype(np.float32)
        for _ in range(6 if len(texts) else 0):
            axes = np.linalg.qr(found.T @ (found @ axes))[0]
        turn = np.linalg.svd(found @ axes, full_matrices=False)[2] if len(texts) else np.zeros((0, 0), np.float32)
        axes = (axes @ turn.T)[:, :dimensions]
        self.axes, self.middle = weight[:, None] * axes, mean @ axes
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.rows = np.zeros((0, self.axes.shape[1] + 1), np.float32)

    def _learn(self, words: set[bytes]) -> None:
        fresh = [w for w in words if w not in self.known]
        if len(self.known) + len(fresh) > CACHED_WORDS:
            self._forget()
            fresh = [*words]
        if fresh:
            places = [word_terms(w) for w in fresh]
            sizes = np.array([*map(len, places)])
            flat = np.array([p for own in places for p in own], np.int64)
            sums = np.add.reduceat(self.axes[flat], np.append(0, np.cumsum(sizes)[:-1]), axis=0)
            self.known.update(zip(fresh, range(len(self.rows), len(self.rows) + len(fresh))))
            self.rows = np.concatenate([self.rows, np.column_stack([sums, sizes]).astype(np.float32)])

    def place(self, texts: list[bytes | None]) -> np.ndarray:
        out = np.zeros((len(texts), self.axes.shape[1]), np.float32)
        for at in range(0, len(texts), 64):
            counted = [Counter(split_words(t)) for t in texts[at : at + 64]]
            self._learn(set().union(*counted))
            for k, words in enumerate(counted, at):
                if words:
                    own = np.log1p(np.array([*words.values()], np.float32)) @ self.rows[[*map(self.known.__getitem__, words)]]
                    out[k] = own[:-1] / own[-1] - self.middle
        return unit(out)


def term_weights(found: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Weight of each term: more for rare ones and for those whose means in the two classes lie many standard errors apart."""
    if not label.any() or label.all():
        return np.ones(WIDTH, np.float32)
    spread = found.std(axis=0)
    error = np.maximum(spread, 1e-9) * np.sqrt(1 / label.sum() + 1 / (~label).sum())
    apart = np.abs(found[label].mean(axis=0) - found[~label].mean(axis=0)) / error
    return (apart / np.maximum(spread, 1e-6)).astype(np.float32)


class LatentSpace:
    """Vectors of labelled texts, and how any text is placed among them."""

    def __init__(self, texts: list[bytes], labels: list[int]):
        self.shapes, self.words, self.labels = ShapeSpace(texts), WordSpace(texts, labels), np.array(labels, float)
        shapes = self.shapes.place(texts)
        self.share = self._word_share(texts, shapes)
        self.known = self.join(self.words.place(texts), shapes, self.share)

    @staticmethod
    def join(words: np.ndarray, shapes: np.ndarray, share: float) -> np.ndarray:
        """Vectors whose cosine is the mean of both halves' cosines, that of the words weighing ``share``."""
        return np.hstack([words * share**0.5, shapes * (1 - share) ** 0.5])

    def _word_share(self, texts: list[bytes], shapes: np.ndarray) -> float:
        """The share with which one half of the texts best tells the labels of the other."""
        labels, errors = self.labels, {}
        words = WordSpace(texts[::2], labels[::2]).place(texts)
        for share in WORD_SHARES:
            both = self.join(words, shapes, share)
            errors[share] = ((vote(both[1::2], both[::2], labels[::2]) - labels[1::2]) ** 2).sum()
        return min(errors, key=errors.get)

    def place(self, texts: list[bytes | None]) -> np.ndarray:
        return self.join(self.words.place(texts), self.shapes.place(texts), self.share)


def vote(latent: np.ndarray, known: np.ndarray, labels: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Mean label of each vector's nearest neighbours, weighted by their cosine similarity."""
    if not len(labels):
        return np.full(len(latent), 0.5)
    cosine = latent @ known.T
    k = min(neighbours, len(labels))
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0) ** 8 + 1e-9
    return (weight * labels[near]).sum(axis=1) / weight.sum(axis=1)


def score_quality(docs: DataFrame, labels: DataFrame, carry: list[str], per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Score every whole text for quality, from 0 to 1.

    At most ``per_class`` labelled documents of either class of
    ``labels.quality``, none held out, are broadcast as latent vectors; every
    document is compared with all of them. Returns the columns ``carry`` of
    ``docs`` with ``score``, which replaces a column of that name. Null and empty texts score as a text without
    terms; repeated rows score alike; without labels all scores are one half.
    """
    space = LatentSpace(*training_sample(docs, labels, "quality", per_class))
    space.words._forget()
    model, carried = docs.sparkSession.sparkContext.broadcast(space), Carried(docs, carry)
    names = [*carried.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space = model.value
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_DOCUMENTS):
                part = batch.slice(at, BLOCK_DOCUMENTS)
                score = vote(space.place(part["scored"].to_pylist()), space.known, space.labels).astype(float)
                yield pa.record_batch([*part.columns[:-1], pa.array(score)], [*names, "score"])

    texts = docs.select(*carried.columns, F.col("text").cast("binary").alias("scored"))
    return carried.restored(texts.mapInArrow(run, carried.with_fields(("score", "double"))), "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document of a corpus."""
    scored = score_quality(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), ["doc_id"])
    predicted = (F.col("score") >= PREDICT_FROM).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))

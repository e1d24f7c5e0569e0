"""Toxicity scores from a string-kernel support vector machine with landmarks.

Words are compared by the three-letter subsequences that they share, where
letters may be skipped at a discount, so that an insult written with gaps
("m o r o n", "mo.ron") or with letters put in ("moxron") still resembles the
plain one. A text resembles a landmark word as much as its most similar word
does. The Nystroem method turns the resemblances to a few landmarks into
features in which a linear machine acts as a kernel machine would.

Landmarks and weights are learnt from a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.known_words import take_spans
from podium.llm.word_hashes import hash_spans, slices, text_buffer
from podium.llm.work_tables import WorkTables

# Labelled texts of each class that the model is fitted on, and landmark words.
SAMPLE_PER_CLASS = 3000
LANDMARKS = 32
# Longest beginning of a word that may serve as a landmark, besides whole words, and the shortest landmark.
LONGEST_STEM, SHORTEST = 8, 4
# How many times likelier a landmark is in toxic texts.
LEAST_ODDS = 7
# What a skipped letter leaves of a subsequence's weight, and where its letters may stand.
GAP_DISCOUNT = 0.6
PLACES = ((0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 1, 4), (0, 2, 4), (0, 3, 4))
# Resemblances below this count as none.
LEAST_SIMILARITY = 0.5
SLICE_BYTES = 1 << 20
PENALTY = 1.0

_LETTERS = np.zeros(256, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[[9, 10, 11, 12, 13, 32]] = 32


class Spelling(NamedTuple):
    """Letters of some texts with a space before each word, the words' places, and each word's text."""

    letters: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def spell(data: np.ndarray, rows: np.ndarray) -> Spelling:
    """Words as lower-case letters: digits and signs inside them go, and letters spaced one by one are joined."""
    letters = _LETTERS[data]
    kept = np.flatnonzero(letters)
    letters, first = letters[kept], np.searchsorted(kept, rows)
    space = np.pad(letters == 32, 2, constant_values=True)
    lone = space[:-4] & ~space[1:-3] & space[2:-2] & ~space[3:-1] & space[4:]
    if lone.any():
        kept = np.flatnonzero(~lone)
        letters, first = letters[kept], np.searchsorted(kept, first)
    body = np.zeros(len(letters) + 2, bool)
    body[1:-1] = letters != 32
    cut = np.zeros(len(letters) + 1, bool)
    cut[first] = True
    start = np.flatnonzero(body[1:-1] & (~body[:-2] | cut[:-1]))
    end = np.flatnonzero(body[1:-1] & (~body[2:] | cut[1:])) + 1
    return Spelling(letters, start, end, np.searchsorted(first, start, "right") - 1)


def subsequences(letters: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Three-letter subsequences of the words: each one's word, code and weight. A word's beginning counts as a letter."""
    sizes = end - start + 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    word = np.repeat(np.arange(len(start), dtype=np.int32), sizes)
    left = np.repeat(bounds[1:], sizes) - np.arange(bounds[-1])
    padded = np.ones(bounds[-1] + 4, np.int32)
    inner = np.ones(bounds[-1], bool)
    inner[bounds[:-1]] = False
    padded[: bounds[-1]][inner] = take_spans(letters, start, end)[0]
    found = []
    for first, second, third in PLACES:
        at = np.flatnonzero(left > third)
        code = (padded[at + first] << 16) | (padded[at + second] << 8) | padded[at + third]
        found.append((word[at], code, np.full(len(at), GAP_DISCOUNT ** (third - 2), np.float32)))
    return tuple(np.concatenate(x) for x in zip(*found))


class Landmarks:
    """How much of a few landmark words is found in other words and in texts."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        raw = np.frombuffer("".join(words).encode(), np.uint8)
        end = np.cumsum([len(w.encode()) for w in words])
        word, code, weight = subsequences(raw, np.concatenate([[0], end[:-1]]), end)
        codes, column = np.unique(code, return_inverse=True)
        table = np.zeros((len(codes) + 1, len(words)), np.float32)
        np.maximum.at(table, (column, word), weight)
        self.table = table / (table**2).sum(0)
        self.row = np.full(1 << 24, len(codes), np.int16)
        self.row[codes] = np.arange(len(codes))
        self.most = self.table.max(1)

    def similar(self, letters: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words that resemble some landmark, and their resemblance to each."""
        word, code, weight = subsequences(letters, start, end)
        row = self.row[code]
        near = np.bincount(word, weight * self.most[row], len(start)) >= LEAST_SIMILARITY
        hit = near[word] & (row < len(self.most) - 1)
        word, row, weight = word[hit], row[hit], weight[hit]
        order = np.argsort(word, kind="stable")
        word, row, weight = word[order], row[order], weight[order]
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        rows = word[heads]
        total = np.zeros((len(rows), self.table.shape[1]), np.float32)
        for a in range(0, len(rows), 8192):
            b = min(a + 8192, len(rows))
            last = heads[b] if b < len(rows) else len(word)
            part = weight[heads[a] : last, None] * self.table[row[heads[a] : last]]
            total[a:b] = np.add.reduceat(part, heads[a:b] - heads[a], axis=0)
        total[total < LEAST_SIMILARITY] = 0
        close = total.any(1)
        return rows[close], np.minimum(total[close], 1)

    def resemblance(self, texts: pa.Array) -> np.ndarray:
        """Each text's resemblance to each landmark: that of its most similar word."""
        data, offsets = text_buffer(texts)
        out = np.zeros((len(offsets) - 1, self.table.shape[1]), np.float32)
        i = 0
        while i < len(out):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
            words = spell(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            codes, distinct = pd.factorize(hash_spans(words.letters, words.start, words.end))
            example = np.empty(len(distinct), np.int64)
            example[codes[::-1]] = np.arange(len(codes))[::-1]
            close, values = self.similar(words.letters, words.start[example], words.end[example])
            place = np.full(len(distinct), -1)
            place[close] = np.arange(len(close))
            at = np.flatnonzero(place[codes] >= 0)
            if len(at):
                heads = np.flatnonzero(np.diff(words.row[at], prepend=-1))
                out[i + words.row[at][heads]] = np.maximum.reduceat(values[place[codes[at]]], heads, axis=0)
            i = j
        return out


class Model(NamedTuple):
    """A fitted scorer: the weights apply to a text's resemblance to the landmarks."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float

    def scores(self, resemblance: np.ndarray) -> np.ndarray:
        """Probability of being toxic."""
        return 1 / (1 + np.exp(-np.clip(resemblance @ self.weights + self.bias, -50, 50)))


def choose_landmarks(texts: DataFrame) -> list[str]:
    """Words and beginnings of words that tell toxic texts from others best, none the beginning of another."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.length(w) >= SHORTEST)
    stems = F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(SHORTEST), F.lit(LONGEST_STEM + 1)),
        lambda n: F.when(n > LONGEST_STEM, w).otherwise(F.substring(w, 1, n)),
    ))
    held = texts.select("toxic", F.explode(F.array_distinct(F.flatten(stems))).alias("stem"))
    counts = held.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    totals = texts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    if not totals.toxic or totals.toxic == totals.n:
        return []
    ratio = (F.col("toxic") + 0.5) / (totals.toxic + 1) / ((F.col("n") - F.col("toxic") + 0.5) / (totals.n - totals.toxic + 1))
    gain = F.col("toxic") * F.log(ratio)
    best = counts.where((F.col("toxic") >= 3) & (ratio >= LEAST_ODDS)).orderBy(gain.desc(), F.length("stem").desc(), "stem")
    chosen: list[str] = []
    for (stem,) in best.select("stem").limit(100 * LANDMARKS).collect():
        if len(chosen) < LANDMARKS and not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
    return chosen


def _resemblance(landmarks: list[str]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Landmarks(landmarks)
        for batch in slices(batches):
            values = known.resemblance(batch["text"]).tolist()
            yield pa.record_batch({"toxic": batch["toxic"], "values": pa.array(values, pa.list_(pa.float32()))})

    return rows


def nystroem_map(landmarks: list[str]) -> np.ndarray:
    """Turns resemblances to the landmarks into features whose inner products follow the kernel."""
    among = Landmarks(landmarks).resemblance(pa.array(landmarks))
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    kept = values > 0.01 * values.max()
    return vectors[:, kept] / np.sqrt(values[kept])


def fit_margin(features: np.ndarray, sign: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        inside = sign * (features @ weights) < 1
        held = features[inside]
        new = np.linalg.solve(held.T @ held + np.eye(len(weights)) / PENALTY, held.T @ sign[inside])
        if np.allclose(new, weights, atol=1e-8):
            break
        weights = new
    return weights


def fit_sigmoid(margin: np.ndarray, toxic: np.ndarray, odds: float) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, for texts of which ``odds`` to one are toxic."""
    n = np.array([(toxic == 0).sum(), (toxic == 1).sum()])
    target = np.where(toxic == 1, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
    x, fit = np.stack([margin, np.ones(len(margin))], 1), np.array([2.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -50, 50)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p))
        fit = fit + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-8:
            break
    return float(fit[0]), float(fit[1] + np.log(odds * n[0] / n[1]))


def fit_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a scorer on documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    Up to SAMPLE_PER_CLASS texts of each class are used, picked by a hash of their id. Without texts of
    both classes, or any word that tells them apart, every text gets the share of toxic labels as its score.
    """
    tables = WorkTables(spark, "toxicity")
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    totals = dict(known.groupBy("toxic").count().collect())
    odds = (totals.get(1, 0) + 0.5) / (totals.get(0, 0) + 0.5)
    constant = Model([], np.zeros(0), float(np.log(odds)) if totals else -1.0)
    picked = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS) for c in (0, 1)]
    sample = F.broadcast(picked[0].unionByName(picked[1]))
    texts = tables.save(docs.where("text is not null").select("doc_id", "text").join(sample, "doc_id").select("text", "toxic"))
    landmarks = choose_landmarks(texts)
    if not landmarks:
        return constant
    rows = texts.mapInArrow(_resemblance(landmarks), "toxic int, values array<float>").collect()
    tables.drop(texts)
    toxic, values = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    mapping = nystroem_map(landmarks)
    weights = fit_margin(np.hstack([values @ mapping, np.ones((len(values), 1))]), np.where(toxic == 1, 1.0, -1.0))
    direct, bias = mapping @ weights[:-1], weights[-1]
    slope, offset = fit_sigmoid(values @ direct + bias, toxic, odds)
    return Model(landmarks, slope * direct, slope * float(bias) + offset)


def _scores(model: Model):
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Landmarks(model.landmarks) if model.landmarks else None
        for batch in slices(batches):
            found = known.resemblance(batch["text"]) if known else np.zeros((batch.num_rows, 0))
            yield batch.drop_columns(["text"]).append_column("score", pa.array(model.scores(found), pa.float64()))

    return scores


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every row of ``docs``.

    A null or empty text scores as one that resembles no landmark. Repeated rows each keep a row.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(_scores(model), f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _keep_clean(model: Model):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Landmarks(model.landmarks) if model.landmarks else None
        for batch in slices(batches):
            if known:
                batch = batch.filter(pa.array(model.scores(known.resemblance(batch["text"])) < 0.5))
            yield batch

    return keep


def drop_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` whose text isn't predicted to be toxic."""
    return docs.mapInArrow(_keep_clean(model), docs.schema)

"""Text quality by a generalised additive model with pairwise interactions.

Shallow trees, boosted over one feature after another, add up to one lookup
table per feature; further trees over the pairs of features that explain most of
what is left give two-way tables.  A score is a sum of table entries.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaffer.session import ship_package, table_path

FEATURES = ("log_words", "word_length", "letters", "capitals", "digits", "signs", "bars", "stops", "new_lines",
            "repeats_previous", "distinct_words", "commonest_word", "repeated_lines")
BINS = 32
# Labelled documents that a model is fitted on, at most.
TRAINING_ROWS = 20_000


def features(text: str | None) -> list[float]:
    """Measures of a whole text, in the order of FEATURES; a blank text has zeros."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    size, n = counts.sum(), len(words)
    capitals, digits = counts[65:91].sum(), counts[48:58].sum()
    letters = capitals + counts[97:123].sum() + counts[128:].sum()
    stops = counts[[33, 46, 63]].sum()
    signs = counts[33:127].sum() - capitals - counts[97:123].sum() - digits - counts[[39, 44, 46]].sum()
    seen = Counter(words)
    lines = raw.split(b"\n")
    return [np.log1p(n), (size - counts[32]) / n, letters / size, capitals / size, digits / size, signs / size,
            counts[124] / n, stops / n, counts[10] / n, sum(map(eq, words, words[1:])) / n, len(seen) / n ** 0.8,
            max(seen.values()) / n, 1 - len(set(lines)) / len(lines)]


@dataclass
class AdditiveModel:
    """Bin edges by feature, and the tables that their bins look up."""

    edges: list[np.ndarray]
    base: float
    single: np.ndarray
    pairs: list[tuple[int, int]]
    double: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        at = self.bins(x)
        total = np.full(len(x), self.base)
        for i, table in enumerate(self.single):
            total += table[at[:, i]]
        for (i, j), table in zip(self.pairs, self.double):
            total += table[at[:, i], at[:, j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _sums(index: np.ndarray, grad: np.ndarray, hess: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.bincount(index, grad, size), np.bincount(index, hess, size)


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Newton steps of a tree of ``depth`` splits over ordered bins with these gradient sums."""
    step = np.full(len(g), g.sum() / (h.sum() + 1.0))
    if depth == 0 or len(g) < 2:
        return step
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    right_g, right_h = g.sum() - left_g, h.sum() - left_h
    gain = left_g ** 2 / (left_h + 1) + right_g ** 2 / (right_h + 1)
    cut = int(np.argmax(gain)) + 1
    return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])


def _corners(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Best split of a two-way table into four corners: its gain and the Newton steps."""
    sg, sh = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    parts = []
    for s in (sg, sh):
        a = s[:-1, :-1]
        b, c = s[:-1, -1:] - a, s[-1:, :-1] - a
        parts.append((a, b, c, s[-1, -1] - a - b - c))
    gain = sum(x ** 2 / (y + 1) for x, y in zip(*parts))
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    step = np.empty_like(g)
    for part, rows, cols in zip(range(4), (slice(0, i + 1), slice(0, i + 1), slice(i + 1, None), slice(i + 1, None)),
                                (slice(0, j + 1), slice(j + 1, None), slice(0, j + 1), slice(j + 1, None))):
        step[rows, cols] = parts[0][part][i, j] / (parts[1][part][i, j] + 1)
    return float(gain[i, j]), step


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 60, n_pairs: int = 6,
        rate: float = 0.1) -> AdditiveModel:
    """Fit the tables: cyclic boosting of single features, then of the best pairs.

    Without rows every score is one half; with one label only, scores lie near it.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for c in x.T]
    base = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    model = AdditiveModel(edges, base, np.zeros((x.shape[1], BINS)), [], np.zeros((0, BINS, BINS)))
    if not len(x):
        return model
    at, total = model.bins(x), np.full(len(y), base)

    def gradients() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i in range(x.shape[1]):
            step = rate * _tree(*_sums(at[:, i], *gradients(), BINS), depth=2)
            model.single[i] += step
            total += step[at[:, i]]
    cells = {(i, j): at[:, i] * BINS + at[:, j] for i, j in itertools.combinations(range(x.shape[1]), 2)}
    tables = lambda cell: [s.reshape(BINS, BINS) for s in _sums(cell, *gradients(), BINS * BINS)]
    model.pairs = sorted(cells, key=lambda p: -_corners(*tables(cells[p]))[0])[:n_pairs]
    model.double = np.zeros((len(model.pairs), BINS, BINS))
    for _ in range(pair_rounds):
        for k, pair in enumerate(model.pairs):
            step = rate * _corners(*tables(cells[pair]))[1]
            model.double[k] += step
            total += step.ravel()[cells[pair]]
    return model


def held_out(key: str = "doc_id"):
    """Whether a document is kept from training: one in five, by the CRC-32 of its id as text."""
    return F.crc32(F.col(f"`{key}`").cast("string").cast("binary")) % 5 == 0


def with_features(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``features``, an array in the order of FEATURES."""
    schema = docs.select(*keep, F.lit(None).cast("array<double>").alias("features")).schema

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([features(t.as_py()) for t in batch[text]], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in keep), rows], [*keep, "features"])

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(measure, schema)


def fit_on_labels(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
                  most: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on up to ``most`` labelled documents outside the held-out fifth, chosen by a hash of their ids."""
    ship_package(docs.sparkSession)
    marked = labels.select(key, label).where(~held_out(key) & F.col(label).isNotNull())
    marked = marked.orderBy(F.xxhash64(key), key).limit(most)
    rows = docs.select(key, text).join(F.broadcast(marked), key)  # at most `most` rows of two numbers
    rows = with_features(rows, text, [label]).toPandas()
    x = np.array(rows["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit(x, rows[label].to_numpy(dtype=float))


def score_documents(docs: DataFrame, model: AdditiveModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability of label 1 of every whole text; a column already of that name is replaced."""
    ship_package(docs.sparkSession)
    docs = docs.drop(score)
    schema = docs.select("*", F.lit(0.0).alias(score)).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([features(t.as_py()) for t in batch[text]], dtype=float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(x))], [*batch.schema.names, score])

    return docs.mapInArrow(add, schema)


def document_quality(spark: SparkSession, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, from a model fitted on the labelled ones."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    model = fit_on_labels(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    # Only the id and the score leave the stage.
    scored = score_documents(docs, model).select("doc_id", "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))

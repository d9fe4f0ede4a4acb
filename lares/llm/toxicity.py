"""Severity of toxic language by cumulative-link ordinal regression.

A text's features are its words and their beginnings, of which only those
count that labelled toxic texts show more often than clean ones. One weight per
feature serves all ordered thresholds: ``P(grade > j) = sigmoid(w x - t_j)``.
The expected severity is the sum of these probabilities. The model is fitted on
a bounded sample of labelled rows; every text is scored whole.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
STEMS = (4, 6)

# Labelled rows per class that a model is fitted on.
SAMPLE_PER_CLASS = 4000

# Expected severity from which on a text counts as toxic.
REJECT_FROM = 0.3

CACHE_ENTRIES = 500_000


def features_of(token: str) -> set[str]:
    """The words within a token, and their first letters marked by a star."""
    found = set()
    for word in WORD.findall(token):
        found.add(word)
        found.update(word[:n] + "*" for n in STEMS if len(word) > n)
    return found


def text_features(text: str | None) -> set[str]:
    found: set[str] = set()
    for token in set((text or "").lower().split()):
        found |= features_of(token)
    return found


@dataclass
class OrdinalModel:
    """Feature weights shared by all thresholds, and the ascending thresholds."""

    weights: dict[str, float]
    thresholds: list[float]

    def severity(self, score: float) -> float:
        """Expected grade for a sum of weights."""
        return float(sum(1 / (1 + np.exp(np.clip(t - score, -50, 50))) for t in self.thresholds))


class _Weights(dict):
    """Weighted features of each token seen by this worker; most have none."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, token: str) -> frozenset[str] | None:
        found = frozenset(f for f in features_of(token) if f in self.weights) or None
        if len(self) > CACHE_ENTRIES:
            self.clear()
        self[token] = found
        return found


def select_features(texts: list[str | None], toxic: np.ndarray, least: int = 3, ratio: float = 8.0) -> dict[str, int]:
    """Features in at least ``least`` toxic texts and ``ratio`` times as common there as in clean ones."""
    bad: Counter[str] = Counter()
    for text in itertools.compress(texts, toxic):
        bad.update(text_features(text))
    bad = Counter({f: n for f, n in bad.items() if n >= least})
    clean: Counter[str] = Counter()
    for text in itertools.compress(texts, ~toxic):
        clean.update(text_features(text) & bad.keys())
    n_bad, n_clean = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    kept = [f for f, n in bad.items() if n / n_bad >= ratio * (clean[f] + 0.5) / n_clean]
    return {f: k for k, f in enumerate(sorted(kept))}


def severity_grades(hits: np.ndarray, toxic: np.ndarray, levels: int = 3) -> np.ndarray:
    """Grades 0 (clean) to ``levels`` for labels that only say toxic or not.

    Toxic texts are split into equal parts by how many hostile features they show.
    """
    grades = np.zeros(len(toxic), int)
    if toxic.any():
        cuts = np.quantile(hits[toxic], np.arange(1, levels) / levels)
        grades[toxic] = 1 + np.searchsorted(cuts, hits[toxic], side="left")
    return np.unique(grades, return_inverse=True)[1] if toxic.any() and not toxic.all() else grades


def fit_ordinal(
    rows: np.ndarray, columns: np.ndarray, n_columns: int, grades: np.ndarray, weight: np.ndarray,
    penalty: float = 1e-3, steps: int = 400, rate: float = 0.05,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds for sparse 0/1 features, by Adam on the penalized likelihood."""
    top = int(grades.max())
    n = len(grades)
    share = weight / weight.sum()
    # First threshold, logarithms of the gaps between thresholds, feature weights.
    p = np.concatenate([[1.0], np.zeros(top - 1), np.zeros(n_columns)])
    m, v = np.zeros_like(p), np.zeros_like(p)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -40, 40)))
    for step in range(1, steps + 1):
        gaps = np.exp(p[1:top])
        t = p[0] + np.concatenate([[0.0], np.cumsum(gaps)])
        w = p[top:]
        score = np.bincount(rows, w[columns], n)
        edges = np.concatenate([[-np.inf], t, [np.inf]])
        high, low = sigmoid(edges[grades + 1] - score), sigmoid(edges[grades] - score)
        high, low = np.where(grades == top, 1.0, high), np.where(grades == 0, 0.0, low)
        chance = np.maximum(high - low, 1e-12)
        by_score = -share * (high + low - 1)
        by_edge = np.zeros(top + 2)
        np.add.at(by_edge, grades + 1, -share * high * (1 - high) / chance)
        np.add.at(by_edge, grades, share * low * (1 - low) / chance)
        by_t = by_edge[1:-1]
        later = np.cumsum(by_t[::-1])[::-1]
        g = np.concatenate([[later[0]], later[1:] * gaps, np.bincount(columns, by_score[rows], n_columns) + penalty * w])
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return p[top:], p[0] + np.concatenate([[0.0], np.cumsum(np.exp(p[1:top]))])


def fit_texts(texts: list[str | None], toxic: np.ndarray, weight: np.ndarray | None = None) -> OrdinalModel:
    """Fit a model on texts and 0/1 labels; one class alone gives a model that never rejects."""
    toxic = np.asarray(toxic).astype(bool)
    names = select_features(texts, toxic)
    if not names:
        return OrdinalModel({}, [40.0])
    pairs = [(k, names[f]) for k, text in enumerate(texts) for f in text_features(text) & names.keys()]
    rows, columns = np.array(pairs).T
    grades = severity_grades(np.bincount(rows, minlength=len(texts)), toxic)
    weight = np.ones(len(texts)) if weight is None else weight
    w, t = fit_ordinal(rows, columns, len(names), grades, weight)
    return OrdinalModel({f: float(w[k]) for f, k in names.items()}, t.tolist())


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> OrdinalModel:
    """Fit on at most ``per_class`` toxic and as many clean labelled documents.

    Rows with a null id, label or text are left out; rows count by their class's
    size, so the sample's balance does not shift the thresholds.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    parts = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    sample = docs.where("text is not null").select("doc_id", "text").join(
        F.broadcast(parts[0].union(parts[1])), "doc_id"
    )
    rows = sample.select("text", "toxic").toPandas()
    toxic = rows["toxic"].to_numpy()
    drawn = np.maximum(1, np.bincount(toxic.astype(int), minlength=2))
    weight = np.array([sizes.get(0, 0), sizes.get(1, 0)]) / drawn
    return fit_texts(rows["text"].tolist(), toxic, weight[toxic.astype(int)])


def severity(text: Column, model: OrdinalModel) -> Column:
    """Expected severity of a text column. A null or empty text scores like one without features."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = _Weights(model.weights)
        for texts in batches:
            out = []
            for text in texts:
                found: set[str] = set()
                for hit in filter(None, map(table.__getitem__, set((text or "").lower().split()))):
                    found |= hit
                out.append(model.severity(sum(model.weights[f] for f in found)))
            yield pd.Series(out, dtype="float64")

    return score(text)


def score_severity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """doc_id, expected severity and whether it reaches REJECT_FROM, for every row."""
    scored = docs.select("doc_id", severity(F.col("text"), model).alias("severity"))
    return scored.withColumn("toxic", F.col("severity") >= REJECT_FROM)


def drop_toxic(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """The rows of ``docs`` whose expected severity stays below REJECT_FROM, unchanged."""
    return docs.where(severity(F.col("text"), model) < REJECT_FROM)

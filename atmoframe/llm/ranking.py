"""Rank documents by quality with a Bradley-Terry model learnt from pairs of good and bad ones."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmoframe.llm.text import slices, text_buffer, word_hashes

#: The score that parts kept from rejected documents.
CUT = 0.3

#: Kind of each byte: 0 other, 1 capital, 2 small letter, 3 digit, 4 space, 5 line end, 6 .,;:'" and brackets, 7 symbol.
KINDS = np.array([1 if 65 <= b <= 90 else 2 if 97 <= b <= 122 or b >= 128 else 3 if 48 <= b <= 57 else 5 if b == 10
                  else 4 if b == 32 else 6 if chr(b) in ".,;:'\"()-?" else 7 if 33 <= b < 127 else 0 for b in range(256)])


def features(texts: pa.Array) -> np.ndarray:
    """Shares of capitals, digits, punctuation, symbols, line ends and repeated words, and the lengths, of each text."""
    raw, at = text_buffer(texts)
    n, sizes = len(texts), np.diff(at)
    kinds = np.bincount(np.repeat(np.arange(n) * 8, sizes) + KINDS[raw], minlength=8 * n).reshape(n, 8)
    words, first = word_hashes(texts)
    counts = np.diff(first)
    doc = np.repeat(np.arange(n), counts)
    again = np.bincount(doc[1:][(words[1:] == words[:-1]) & (doc[1:] == doc[:-1])], minlength=n)
    order = np.lexsort((words, doc))
    kept = np.bincount(doc[order][1:][(words[order][1:] == words[order][:-1]) & (doc[order][1:] == doc[order][:-1])], minlength=n)
    letters, some = np.maximum(kinds[:, 1] + kinds[:, 2], 1), np.maximum(counts, 1)
    return np.stack((
        np.log1p(counts), np.log1p(sizes / some), kinds[:, 1] / letters, kinds[:, 3] / np.maximum(sizes, 1),
        np.minimum(kinds[:, 6] / some, 2), np.minimum(kinds[:, 7] / some, 2), np.minimum(kinds[:, 5] / some, 1), again / some,
        kept / some, np.maximum(np.log1p(50) - np.log1p(counts), 0)), 1)


@dataclass(frozen=True)
class Ranking:
    """Weights of standardised features, and the worth of a document at the cut."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def worth(self, x: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j->i", (x - self.mean) / self.scale, self.weights)

    def score(self, text: Column) -> Column:
        """A text's chance, from 0 to 1, to be the better one beside a document at the cut, which itself has 0.3."""
        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            batch = pa.RecordBatch.from_arrays([texts], ["text"])
            worth = np.concatenate([self.worth(features(t)) for _, t in slices([batch])] or [np.zeros(0)])
            return pa.array(1 / (1 + np.exp(np.clip(self.cut - worth, -500, 500)) * (1 - CUT) / CUT))

        return scored(text)


def fit_pairs(x: np.ndarray, good: np.ndarray, pairs: int = 50_000, steps: int = 400, seed: int = 11) -> Ranking:
    """Fit weights so that in pairs of a good and a bad document the good one is worth more, by logistic loss.

    The loss is that of the differences of features.  The cut is the quantile of the worths, in steps of a
    thousandth, that parts good and bad documents best.
    """
    mean, scale = x.mean(0), x.std(0) + 1e-9
    draw = np.random.default_rng(seed)
    z = (x - mean) / scale
    better, worse = (draw.choice(np.flatnonzero(good == g), pairs) for g in (True, False))
    apart = z[better] - z[worse]
    weights = speed = np.zeros(x.shape[1])
    for _ in range(steps):
        miss = 1 / (1 + np.exp(np.clip(np.einsum("ij,j->i", apart, weights), -500, 500)))
        speed = 0.9 * speed + 0.1 * (np.einsum("ij,i->j", apart, miss) / pairs - 1e-3 * weights)
        weights = weights + 2.0 * speed
    worth = np.einsum("ij,j->i", z, weights)
    cuts = np.quantile(worth, np.linspace(0, 1, 1001))
    right = [((worth >= c) == good).mean() for c in cuts]
    best = np.flatnonzero(np.array(right) == max(right))
    return Ranking(mean, scale, weights, float(cuts[best[len(best) // 2]]))


def learn(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> Ranking:
    """Learn the ranking from labelled documents: ``labels`` has doc_id and quality, 1 for good and 0 for bad.

    At most ``most`` labels are used, chosen by a hash of the id; their features go to the driver, ten numbers each.
    Labels without a document or with another value are left out.  Without both kinds of label, every text is kept.
    """
    chosen = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    @F.arrow_udf("array<double>")
    def described(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array([row for _, t in slices([batch]) for row in features(t).tolist()], pa.list_(pa.float64()))

    rows = texts.select("doc_id", "quality", described("text").alias("x")).toArrow().sort_by([("doc_id", "ascending")])
    good = np.asarray(rows.column("quality")) == 1
    if not good.any() or good.all():
        width = features(pa.array([""])).shape[1]
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), -1.0)
    return fit_pairs(np.array(rows.column("x").to_pylist()), good)

"""Text quality by positive-unlabelled learning.

The training data are texts known to be good and texts of unknown quality.  The
unlabelled texts hold a share of good ones, the class prior, which is estimated
first.  With it, the risk on the unseen bad texts follows from the two samples; it
is kept from going negative while a small network minimises it.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of each kind that training uses at most; all rows are scored.
MAX_TRAINING_ROWS = 20_000
_PUNCTUATION = [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]


def features(text: str | None) -> np.ndarray:
    """Shape of a text: rates of punctuation, capitals, word lengths, repetition and lines.

    Nothing here depends on particular words, so it works across languages.  Null is empty.
    """
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size, letters = max(1, len(data)), counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum()
    words = data.split()
    n = max(1, len(words))
    lines = data.split(b"\n")
    again = sum(map(bytes.__eq__, words, words[1:]))
    shares = [letters / size, counts[65:91].sum() / max(1, letters), counts[128:].sum() / size,
              again / n, len(set(words)) / n ** 0.8, len(set(lines)) / len(lines),
              np.log1p(len(words)) / 10, min(20, letters / n) / 10, np.log1p(size / len(lines)) / 10]
    marks = np.array([*counts[_PUNCTUATION], counts[48:58].sum(), counts[10], counts[32]])
    return np.concatenate([shares, np.sqrt(marks / size)]).astype(np.float32)


@dataclass
class Network:
    """One hidden layer; a positive output means good."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -4, 4)
        return np.maximum(z @ self.hidden + self.bias, 0) @ self.out + self.out_bias[0]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def train(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 1500,
          width: int = 24, seed: int = 7) -> Network:
    """Minimises the non-negative unbiased risk for the prior; without one, tells the two samples apart.

    With logistic loss: ``prior * E_p[l(+)] + max(0, E_u[l(-)] - prior * E_p[l(-)])``.
    """
    rng = np.random.default_rng(seed)
    everything = np.concatenate([positive, unlabelled])
    d = everything.shape[1]
    net = Network(everything.mean(0), everything.std(0) + 1e-3, rng.normal(0, d ** -0.5, (d, width)),
                  np.zeros(width), np.zeros(width), np.zeros(1))
    weights = [net.hidden, net.bias, net.out, net.out_bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        p, u = (s[rng.integers(0, len(s), min(len(s), 1024))] for s in (positive, unlabelled))
        x = np.clip((np.concatenate([p, u]) - net.mean) / net.scale, -4, 4)
        active = np.maximum(x @ net.hidden + net.bias, 0)
        good = _sigmoid(active @ net.out + net.out_bias[0])  # the slope of l(-); that of l(+) is good - 1
        slope = np.empty(len(x))
        if prior is None:
            slope[:len(p)], slope[len(p):] = (good[:len(p)] - 1) / len(p), good[len(p):] / len(u)
        else:
            loss = -np.log(np.maximum(1 - good, 1e-12))
            if loss[len(p):].mean() - prior * loss[:len(p)].mean() >= 0:
                slope[:len(p)] = prior * (good[:len(p)] - 1 - good[:len(p)]) / len(p)
                slope[len(p):] = good[len(p):] / len(u)
            else:  # overfitted: step back on the part that went negative
                slope[:len(p)], slope[len(p):] = prior * good[:len(p)] / len(p), -good[len(p):] / len(u)
        back = np.outer(slope, net.out) * (active > 0)
        slopes = [x.T @ back + 1e-4 * net.hidden, back.sum(0), active.T @ slope + 1e-4 * net.out,
                  np.array([slope.sum()])]
        for w, g, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled ones.

    Above any threshold of a classifier that tells the samples apart, the unlabelled
    share is at least the prior times the positive share; the tightest such bound is the
    estimate.  The positives are split, so that it is not read off training rows.
    """
    half = len(positive) // 2
    net = train(positive[:half], unlabelled, None, steps=500)
    known, mixed = np.sort(net(positive[half:])), np.sort(net(unlabelled))
    above = lambda scores, t: 1 - np.searchsorted(scores, t) / len(scores)
    margin = lambda n: np.sqrt(np.log(20) / (2 * n))
    cuts = np.quantile(known, np.linspace(0, 0.9, 91))
    bounds = [(above(mixed, t) + margin(len(mixed))) / max(above(known, t) - margin(len(known)), 1e-3) for t in cuts]
    best = cuts[int(np.argmin(bounds))]
    return float(np.clip(above(mixed, best) / above(known, best), 0.01, 0.99))


def crc_remainder(id_col: str, divisor: int) -> Column:
    """A split that stays the same at every size: crc32 of the id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def fit_quality(docs: DataFrame, good: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                max_rows: int = MAX_TRAINING_ROWS) -> Network | None:
    """Learns from the texts whose ids are in ``good`` and from a sample of all texts.

    Of either kind at most ``max_rows`` rows are used, chosen by a hash of the id; only
    their features reach the driver.  Without any good text there is nothing to learn
    and the result is None.  Null ids and ids without a document are ignored.
    """
    shape = F.udf(lambda text: features(text).tolist(), "array<float>", useArrow=True)
    order = F.xxhash64("id", F.lit("sample"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def sample(ids: DataFrame) -> np.ndarray:
        # the ids are chosen first, so only the chosen rows' texts are looked at
        chosen = ids.filter("id is not null").distinct().orderBy(order, "id").limit(max_rows)
        rows = texts.join(F.broadcast(chosen), "id").select("id", shape("text").alias("x")).collect()
        return np.array([r.x for r in sorted(rows, key=lambda r: zlib.crc32(b"%d" % r.id))], np.float32)

    positive = sample(texts.select("id").join(good.select(F.col(id_col).alias("id")), "id", "left_semi"))
    if len(positive) < 2:
        return None
    unlabelled = sample(texts.select("id"))
    return train(positive, unlabelled, class_prior(positive, unlabelled))


def quality_score(model: Network | None, text_col: str = "text") -> Column:
    """How likely each text is good, from 0 to 1; 0.5 for all if there is no model.

    Null and empty texts are scored by their shape like any other.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None or not len(texts):
            return pd.Series(0.5, index=texts.index)
        return pd.Series(_sigmoid(model(np.stack([features(t) for t in texts])).astype(float)), index=texts.index)

    return score(F.col(text_col))

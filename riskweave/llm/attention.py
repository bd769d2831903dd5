"""A small causal self-attention model over subword ids, trained and run in numpy.

Ids fall into classes: the most frequent ids have their own, the rest share classes
by frequency.  The model predicts the next id's class; within a class an id has its
share of the counts.  So the output layer stays small for any vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

CLASSES, WIDTH = 96, 16
CONTEXT, NEW = 32, 28  # ids in a window, and how many of them are new after a text's first window
_WINDOWS_AT_ONCE, _WINDOWS_A_STEP = 128, 64  # in scoring and in training
_CAUSAL = np.tril(np.ones((CONTEXT, CONTEXT), np.float32))


def classes_of(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each id, and the log share of the id within its class (counts plus one)."""
    order, own = np.argsort(-counts, kind="stable"), CLASSES * 2 // 3
    kind = np.empty(len(counts), np.int64)
    kind[order[:own]] = np.arange(min(own, len(counts)))
    mass = np.cumsum(counts[order[own:]] + 1.0)
    if len(mass):
        kind[order[own:]] = own + np.minimum((CLASSES - own) * mass / (mass[-1] + 1), CLASSES - own - 1).astype(np.int64)
    sizes = np.bincount(kind, counts + 1.0, CLASSES)
    return kind, np.log((counts + 1.0) / sizes[kind]).astype(np.float32)


def windows(length: int) -> np.ndarray:
    """Starts of the overlapping windows that cover a text of so many ids."""
    return np.arange(0, max(1, length - (CONTEXT - NEW)), NEW)


@dataclass
class Attention:
    """Parameters: class and place vectors, queries/keys/values, output, and a table for the last class."""

    kind: np.ndarray
    share: np.ndarray
    weights: list[np.ndarray]

    def look(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        """What each place of the windows ``x`` (classes) gathers from those up to it, last; and what training needs."""
        vectors, places, qkv, _, _ = self.weights
        e = vectors.take(x, axis=0)
        e += places
        q, k, v = np.split((e.reshape(-1, WIDTH) @ qkv).reshape(*x.shape, 3 * WIDTH), 3, axis=2)
        q, k = np.clip(q, -4, 4), np.clip(k, -4, 4)  # keeps the exponentials below finite
        a = np.matmul(q, k.transpose(0, 2, 1)) * np.float32(WIDTH ** -0.5)
        np.exp(a, out=a)
        a *= _CAUSAL
        weight = a @ np.ones((CONTEXT, 1), a.dtype)
        return e, q, k, v, a, weight, e + np.matmul(a, v) / weight

    def odds(self, h: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Odds of each class after places that gathered ``h`` and hold the classes ``x``."""
        _, _, _, out, table = self.weights
        logits = table.take(x, axis=0)
        logits += h @ out
        return np.exp(np.minimum(logits, 60, out=logits), out=logits)

    def log_probabilities(self, texts: list[np.ndarray], start_id: int) -> Iterator[np.ndarray]:
        """Natural log probability of each id of each text, every id scored once, in its latest window."""
        lengths = np.array([len(t) for t in texts])
        begins = np.cumsum([0, *(lengths + 1)])[:-1]
        ids = np.concatenate([np.append(start_id, t) for t in texts]).astype(np.int64)
        kinds = self.kind[ids]
        starts = [windows(n) for n in lengths]
        at = np.concatenate([b + s for b, s in zip(begins, starts)])
        end = np.repeat(begins + lengths, [len(s) for s in starts])
        first = np.concatenate([s == 0 for s in starts])
        result = np.zeros(len(ids), np.float32)
        place = np.arange(CONTEXT)
        for i in range(0, len(at), _WINDOWS_AT_ONCE):
            part = slice(i, i + _WINDOWS_AT_ONCE)
            here = at[part, None] + place
            scored = (here < end[part, None]) & (first[part, None] | (place >= CONTEXT - NEW))
            here = np.minimum(here, end[part, None] - 1)
            x = kinds[here]
            odds, target = self.odds(self.look(x)[-1][scored], x[scored]), here[scored] + 1
            total = odds @ np.ones(CLASSES, odds.dtype)
            result[target] = np.log(odds[np.arange(len(target)), kinds[target]] / total + 1e-30)
        result += self.share[ids]
        for b, n in zip(begins, lengths):
            yield result[b + 1:b + 1 + n]


def untrained(counts: np.ndarray, pairs: Callable[[np.ndarray], np.ndarray], seed: int = 3) -> Attention:
    """The model before training: it predicts a class from the one before it.

    ``counts`` are those of the ids to predict; ``pairs`` gets the class of each id and
    returns how often each class follows each other one, as one row.
    """
    rng = np.random.default_rng(seed)
    kind, share = classes_of(counts)
    after = pairs(kind).reshape(CLASSES, CLASSES)
    prior = np.bincount(kind, counts + 1.0, CLASSES)
    table = np.log((after + 20 * prior / prior.sum() + 1e-3) / (after.sum(1, keepdims=True) + 20 + 1e-3 * CLASSES))
    shapes = [(CLASSES, WIDTH), (CONTEXT, WIDTH), (WIDTH, 3 * WIDTH), (WIDTH, CLASSES)]
    weights = [rng.normal(0, s, shape).astype(np.float32) for s, shape in zip((0.5, 0.1, 0.25, 0.02), shapes)]
    return Attention(kind, share, [*weights, table.astype(np.float32)])


def train(texts: list[np.ndarray], learnt: list[np.ndarray], vocabulary: int, steps: int = 0, seed: int = 3,
          model: Attention | None = None, rate: float = 0.005) -> Attention:
    """Fits the model by Adam to texts, going on from ``model`` if there is one.

    ``learnt`` marks the ids that it learns to predict; the others are only read, as is
    the first of each text.  Every window with such an id is used before one is used
    again, and all are used at least once, in no fewer than ``steps`` steps.
    """
    rng, lengths = np.random.default_rng(seed), np.array([len(t) for t in texts])
    ids, marks = np.concatenate(texts).astype(np.int64), np.concatenate(learnt).astype(bool)
    begins = np.cumsum(lengths) - lengths
    marks[begins] = False
    if model is None:
        at = np.flatnonzero(marks)
        model = untrained(np.bincount(ids[at], minlength=vocabulary), lambda kind: np.bincount(
            kind[ids[at - 1]] * CLASSES + kind[ids[at]], minlength=CLASSES ** 2), seed)
    model = Attention(model.kind, model.share, [w.copy() for w in model.weights])
    starts = [windows(n - 1) for n in lengths]
    at = np.repeat(begins, [len(s) for s in starts]) + np.concatenate(starts)
    last = np.repeat(begins + lengths, [len(s) for s in starts])[:, None] - 1
    new = np.where(np.concatenate(starts) == 0, 0, CONTEXT - NEW)[:, None]  # earlier places belong to the window before
    here, place = at[:, None] + np.arange(CONTEXT), np.arange(CONTEXT)
    following = np.minimum(here + 1, last)
    scored = (here < last) & (place >= new) & marks[following]
    used = np.flatnonzero(scored.any(axis=1))
    if not len(used):
        return model
    x, y, scored = model.kind[ids[np.minimum(here, last)[used]]], model.kind[ids[following[used]]], scored[used]
    steps = max(steps, -(-len(used) // _WINDOWS_A_STEP))
    order = np.concatenate([rng.permutation(len(used)) for _ in range(-(-steps * _WINDOWS_A_STEP // len(used)))])
    first, second = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    for step in range(1, steps + 1):
        some = order[(step - 1) * _WINDOWS_A_STEP:step * _WINDOWS_A_STEP]
        for w, g, m, v in zip(model.weights, _slopes(model, x[some], y[some], scored[some]), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def _slopes(model: Attention, x: np.ndarray, y: np.ndarray, learnt: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean loss over the marked places for each parameter array."""
    _, _, qkv, out, _ = model.weights
    e, q, k, v, a, weight, h = model.look(x)
    a /= weight
    at, one = np.nonzero(learnt), np.eye(CLASSES, dtype=np.float32)
    p = model.odds(h[at], x[at])
    p /= p.sum(axis=1, keepdims=True)
    p[np.arange(len(p)), y[at]] -= 1
    p /= max(1, len(p))
    d_table, d_out, d_h = one[x[at]].T @ p, h[at].T @ p, np.zeros_like(h)
    d_h[at] = p @ out.T
    d_a = np.matmul(d_h, v.transpose(0, 2, 1))
    d_s = a * (d_a - (d_a * a).sum(axis=2, keepdims=True)) * np.float32(WIDTH ** -0.5)
    d_qkv = np.concatenate([np.matmul(d_s, k), np.matmul(d_s.transpose(0, 2, 1), q),
                            np.matmul(a.transpose(0, 2, 1), d_h)], axis=2)
    d_e = d_h + d_qkv @ qkv.T
    d_vectors = one[x.ravel()].T @ d_e.reshape(-1, WIDTH)
    return [d_vectors, d_e.sum(axis=0), e.reshape(-1, WIDTH).T @ d_qkv.reshape(-1, 3 * WIDTH), d_out, d_table]

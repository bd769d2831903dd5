"""Repeated byte strings, against brute force on made-up texts."""

import random

import numpy as np
import pytest

from riskweave.llm import suffix_levels
from riskweave.llm.suffix_levels import CONTESTED, SuffixLevels, _compare_runs, _to_send, repeated_bytes, runs_of


def brute_force(texts, size=50):
    data = {i: (t or "").encode() for i, t in texts.items()}
    first = {}
    for i in sorted(data):
        for at in range(len(data[i]) - size + 1):
            first.setdefault(data[i][at:at + size], i)
    result = {}
    for i, t in data.items():
        gone = np.zeros(len(t), bool)
        for at in range(len(t) - size + 1):
            if first[t[at:at + size]] < i:
                gone[at:at + size] = True
        spans = sum(g and (not k or not gone[k - 1]) for k, g in enumerate(gone))
        result[i] = (len(t), int(gone.sum()), spans, bytes(b for b, g in zip(t, gone) if not g))
    return result


@pytest.mark.parametrize("crowded, piece", [(2000, 2 ** 21), (2, 100)])
def test_removed_bytes_match_brute_force(documents, monkeypatch, crowded, piece):
    for name, value in (("CROWDED", crowded), ("PIECE", piece), ("BATCH", 300)):
        monkeypatch.setattr(suffix_levels, name, value)
    pick = random.Random(11)
    fresh = lambda n: "".join(pick.choice("abcdé \n\0中") for _ in range(n))
    quote = fresh(90)
    texts = [None, "", "a" * 49, "a" * 300, "a" * 120, "ab" * 90, fresh(49)]
    for _ in range(120):
        kind = pick.random()
        if kind < 0.3 and len(texts) > 12:  # a copy with one changed letter
            copy = list(texts[pick.randrange(7, len(texts))])
            copy[pick.randrange(len(copy))] = "#"
            texts.append("".join(copy))
        elif kind < 0.8:  # the quote, whole or in part, among other text
            texts.append(fresh(pick.randint(0, 60)) + quote[pick.randint(0, 30):pick.randint(50, 90)] + fresh(pick.randint(0, 60)))
        else:
            texts.append(fresh(pick.randint(1, 400)))
    ids = dict(zip(pick.sample(range(-5000, 5000), len(texts)), texts))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_bytes(documents(ids)).collect()}
    assert got == brute_force(ids)
    assert sum(spans > 0 for _, _, spans, _ in got.values()) > 40


def test_anchors_in_most_documents(documents):
    pick = random.Random(3)
    fresh = lambda n: "".join(pick.choice("abcdefgh") for _ in range(n))
    ids = {i: fresh(30) + "the same 40 bytes stand in each document" + fresh(8 + i % 3) + "#" * (i % 7) for i in range(2000)}
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_bytes(documents(ids)).collect()}
    assert got == brute_force(ids)


def test_odd_tables(spark, documents):
    text = "".join(map(chr, range(40, 120)))
    assert repeated_bytes(documents([])).count() == 0
    rows = spark.createDataFrame([(1, text, 7), (1, text, 7), (None, text, 7), (2, text, 7)], "doc_id long, text string, n_bytes long")
    assert sorted((r.doc_id or 0, r.n_removed) for r in repeated_bytes(rows).collect()) == [(0, 0), (1, 0), (1, 0), (2, 80)]


def test_every_window_lies_in_one_run():
    text = random.Random(5).randbytes(5000)
    runs = runs_of(text, 50)
    assert (np.concatenate([np.arange(r["first"], r["first"] + r["windows"]) for r in runs]) == np.arange(4951)).all()


@pytest.mark.parametrize("shared, compared", [(30, False), (50, True)])
def test_only_runs_that_may_share_a_window_are_compared(shared, compared):
    pick = random.Random(7)
    phrase = pick.randbytes(shared)
    sent = [_to_send(doc, pick.randbytes(200) + phrase + pick.randbytes(200), 50)[1] for doc in range(40)]
    docs, answers = _compare_runs(np.concatenate(sent), np.zeros(0, np.uint64))
    assert set(docs[answers["kind"] == CONTESTED]) == (set(range(40)) if compared else set())


def test_levels_grow_geometrically():
    index, pick = SuffixLevels(50), np.random.default_rng(2)
    for doc in range(16):
        text = pick.integers(0, 255, 1049, dtype=np.uint8)
        assert not index.add(text, np.arange(1000), np.full(1000, doc)).any()
    assert [len(level) for level, _ in index.levels] == [16000]
    assert index.add(text, np.arange(1000), np.full(1000, 99)).all()

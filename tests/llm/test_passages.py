"""Passages of earlier documents, against brute force on made-up texts."""

import random
import re

import pytest

from riskweave.llm.substring_dedup import SuffixAutomaton, repeated_passages


def brute_force(texts, size):
    words = {i: re.findall("[^\x20\x09-\x0d]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][at:at + size]), i)
    result = {}
    for i, w in words.items():
        gone = {at + k for at in range(len(w) - size + 1) if first[tuple(w[at:at + size])] < i for k in range(size)}
        result[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return result


@pytest.mark.parametrize("most_runs", [4_000, 3])
def test_removed_words_match_brute_force(documents, monkeypatch, most_runs):
    monkeypatch.setattr("riskweave.llm.substring_dedup.MOST_RUNS", most_runs)
    pick = random.Random(6)
    fresh = lambda n: [pick.choice("abcdefghijklmnopqrst") * pick.randint(1, 4) for _ in range(n)]
    quote, texts = fresh(70), [None, "", "a b", "x " * 300, "x " * 80, "x " * 49]
    for _ in range(40):
        kind = pick.random()
        if kind < 0.3 and len(texts) > 12:  # a copy with one changed word
            copy = texts[pick.randrange(8, len(texts))].split(" ")
            copy[pick.randrange(len(copy))] = "new"
            texts.append("\n ".join(copy))
        elif kind < 0.7:  # the quote, whole or in part, among other words
            texts.append(" ".join(fresh(pick.randint(0, 60)) + quote[:pick.randint(45, 70)] + fresh(pick.randint(0, 60))))
        else:
            texts.append(" ".join(fresh(pick.randint(1, 200))))
    ids = dict(zip(pick.sample(range(10_000), len(texts)), texts))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_passages(documents(ids)).collect()}
    assert got == brute_force(ids, 50)
    assert sum(n > 0 for _, n, _ in got.values()) > 12


def test_odd_tables(spark, documents):
    text = " ".join(map(str, range(60)))
    assert repeated_passages(documents([])).count() == 0
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in repeated_passages(rows).collect()) == [(0, 0), (1, 0), (1, 0), (2, 60)]


def test_automaton_knows_the_first_document_of_every_sequence():
    pick = random.Random(9)
    for _ in range(200):
        texts = [[pick.randint(0, 2) for _ in range(pick.randint(1, 12))] for _ in range(4)]
        order = pick.sample(range(4), 4)
        automaton = SuffixAutomaton()
        for doc in order[:3]:
            automaton.add(texts[doc], doc)
        automaton.finish()
        for text in texts:
            for size in (1, 2, 3, 5):
                want = [min((d for d in order[:3] if any(texts[d][j:j + size] == text[i:i + size]
                                                         for j in range(len(texts[d]) - size + 1))), default=None)
                        for i in range(len(text) - size + 1)]
                assert list(automaton.first_documents(text, size)) == want

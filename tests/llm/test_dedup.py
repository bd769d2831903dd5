"""Exact and near duplicates against brute force."""

import hashlib
import random
import re

import xxhash

from riskweave.llm.components import connected_components
from riskweave.llm.exact_dedup import exact_duplicates
from riskweave.llm.simhash import covering_masks, fingerprint, near_duplicates

SPACE = "[\x20\x09-\x0d]+"


def test_exact_duplicates_match_brute_force(spark, documents):
    texts = ["a b", "a  b", "a\tb", "a\n \nb", None, "", " ", "  ", "x" * 300 + "1", "x" * 300 + "2", "é b", "a b",
             "a b ", "A b", "a b", "long " * 50_000, "long  " * 50_000]
    docs = documents({100 - i: t for i, t in enumerate(texts)}).withColumn("keep_id", docs_column())
    norm = {100 - i: re.sub(SPACE, " ", t or "") for i, t in enumerate(texts)}
    for hash_all in (True, False):
        got = {r.doc_id: r for r in exact_duplicates(docs, hash_all=hash_all).collect()}
        assert set(got) == set(norm)
        for i, text in norm.items():
            group = [j for j, t in norm.items() if t == text]
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(group), len(group), i == min(group))
            digest = hashlib.sha256(text.encode()).hexdigest()
            assert got[i].text_sha256 == digest or not hash_all and len(group) == 1 and got[i].text_sha256 is None


def docs_column():
    from pyspark.sql import functions as F
    return F.lit("a column whose name the result also uses")


def test_exact_duplicates_of_odd_tables(spark, documents):
    assert exact_duplicates(documents([])).count() == 0
    twice = documents(["a", "b"]).union(documents(["a", "b"]))
    assert sorted((r.doc_id, r.group_size, r.kept) for r in exact_duplicates(twice).collect()) == \
        [(0, 2, True), (0, 2, True), (1, 2, True), (1, 2, True)]
    nulls = spark.createDataFrame([(None, "a"), (3, "a"), (None, "b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in exact_duplicates(nulls).collect()) == \
        [(0, 0, True), (0, 3, False), (3, 3, True)]


def slow_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(ids, linked):
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {i: find(i) for i in ids}


def test_masks_cover_every_choice_of_bits():
    masks, pick = covering_masks(3), random.Random(5)
    assert len(masks) == 15
    for _ in range(20_000):
        changed = sum(1 << i for i in pick.sample(range(64), 3))
        assert any(not m & changed for m in masks)


def test_near_duplicates_match_brute_force(documents, monkeypatch):
    pick = random.Random(1)
    words = ["w%d" % i for i in range(400)]
    texts = [None, "", " \n", "One", "one", "one TWO", "É a b", "x " * 3000]
    for _ in range(12):
        base = [pick.choice(words) for _ in range(200)]
        for _ in range(12):
            copy = list(base)
            copy[pick.randrange(200)] = pick.choice(words)
            texts.append(" ".join(copy))
    ids = {1000 - 3 * i: t for i, t in enumerate(texts)}
    prints = {i: slow_fingerprint(t) for i, t in ids.items()}
    assert prints == {i: fingerprint(t) for i, t in ids.items()}
    want = roots(ids, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert 12 < len(set(want.values())) < len(ids) - 20
    for crowded in (200, 2):  # the second divides nearly every bucket
        monkeypatch.setattr("riskweave.llm.simhash.CROWDED", crowded)
        got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(documents(ids)).collect()}
        assert got == {i: (f"{prints[i]:016x}", want[i]) for i in ids}
    assert near_duplicates(documents([])).count() == 0


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(i, 100) for i in range(101, 160)] + [(100, 101), (130, 100)]
    odd = [(7, 7), (900, 900), (None, 3), (300, 299), (300, 299)]
    links = spark.createDataFrame(chain + star + odd, "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {299: 299, 300: 299}

"""The quality model on made-up good and bad texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.llm.quality import class_prior, features, fit_quality, quality_score


def text(pick, good):
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(1, 9))) for _ in range(pick.randint(5, 90))]
    if good:
        return " ".join(words).capitalize() + "."
    return pick.choice([" | ".join(words), " ".join(w + "!!" for w in words).upper(), " ".join([words[0]] * 40)])


@pytest.fixture(scope="module")
def sample():
    pick = random.Random(4)
    return {i: (text(pick, good), good) for i in range(1200) for good in [pick.random() < 0.7]}


def test_held_out_texts_are_told_apart(spark, documents, sample):
    docs = documents({i: t for i, (t, _) in sample.items()})
    good = spark.createDataFrame([(i,) for i, (_, g) in sample.items() if g and i % 3] + [(None,), (99_999,)], "doc_id long")
    model = fit_quality(docs, good)
    odd = documents({-1: None, -2: "", -3: "word " * 100_000, -4: "\x00\ud7ff é"})
    got = {r.doc_id: r.s for r in docs.union(odd).select("doc_id", quality_score(model).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == len(sample) + 4
    held = [(got[i] >= 0.7) == g for i, (_, g) in sample.items() if not i % 3]
    assert np.mean(held) > 0.95


def test_the_prior_is_near_the_true_share(sample):
    x = np.stack([features(t) for t, _ in sample.values()])
    is_good = np.array([g for _, g in sample.values()])
    assert abs(class_prior(x[is_good][::2], x) - is_good.mean()) < 0.06


def test_without_good_texts_there_is_no_model(documents, spark):
    docs = documents(["a", "b"])
    assert fit_quality(docs, spark.createDataFrame([], "doc_id long")) is None
    assert [r.s for r in docs.select(quality_score(None).alias("s")).collect()] == [0.5, 0.5]
    assert documents([]).select(F.count(quality_score(None))).first()[0] == 0

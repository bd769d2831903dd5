"""Hard negatives, against brute force on made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.llm.hard_negatives import block_scores, hard_negatives, pack_planes, subset_sums, unpack_planes

SCHEMA = "vec_id long, embedding array<float>, label int, score long"


def brute_force(rows):
    known = {i: ([math.floor(256 * x) for x in np.float32(v).astype(float).tolist()], label) for i, v, label in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    product = lambda a, b: sum(x * y for x, y in zip(known[a][0], known[b][0]))
    found = set()
    for anchor in (i for i in known if i % 5 == 0):
        ranked = sorted((-product(anchor, i), i) for i in known if i != anchor)
        for p, positive in [x for x in ranked if known[x[1]][1] == known[anchor][1]][:5]:
            hard = [(s, i) for s, i in ranked if known[i][1] != known[anchor][1] and 50 * -p <= 100 * -s <= 95 * -p][:3]
            found |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize("block", [8192, 7])
def test_matches_brute_force(spark, block):
    pick = random.Random(13)
    rows = [(i, [pick.gauss(0, 1) for _ in range(11)], pick.choice([1, 1, 2, 3])) for i in range(160)]
    rows += [(1000 + i, rows[i][1], rows[i][2] % 3 + 1) for i in range(0, 60, 3)]  # ties
    rows += [(2000, None, 1), (2005, [1.0] * 11, None), (2010, [math.nan] * 11, 1), (2015, [None] * 11, 1),
             (2020, [math.inf] * 11, 1), (2025, [0.0] * 11, 2), (2030, [], 3)]
    table = spark.createDataFrame([(*r, 7) for r in rows], SCHEMA)
    got = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 5 == 0, anchors_per_pass=block).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)
    assert len(got) > 100


def test_tables_without_anchors_or_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.lit(True)).count() == 0
    lone = spark.createDataFrame([(5, [1.0], 1, 0), (5, [1.0], 1, 0)], SCHEMA)  # a repeated row is no positive of itself
    assert hard_negatives(lone, F.lit(True)).count() == 0


def test_subset_sums_give_the_inner_product():
    values = np.random.default_rng(1).integers(-300, 300, (20, 16))
    packed = pack_planes(values, 10)
    assert (unpack_planes(packed, 10) == values).all()
    sums, planes = subset_sums(values[0]), packed[3].reshape(10, 2)
    looked_up = sum((-1 if p == 9 else 1) * sum(int(sums[g, planes[p, g]]) for g in range(2)) * 2 ** p for p in range(10))
    assert looked_up == values[0] @ values[3]


@pytest.mark.parametrize("planes", [1, 10, 20])
def test_one_look_up_scores_a_block_of_anchors(planes):
    values = np.random.default_rng(2).integers(-2 ** (planes - 1), 2 ** (planes - 1), (30, 24))
    found = block_scores(pack_planes(values, planes), planes, values[:7])
    assert (found == values @ values[:7].T).all()
    assert found.itemsize == (8 if planes == 20 else 4)  # wider only for scores that need it
    assert block_scores(pack_planes(values, planes)[:0], planes, values[:7]).shape == (0, 7)


def test_repeated_rows_take_a_place_each(spark):
    rows = [(5, [1.0], 1, 0)] * 2 + [(6, [1.0], 1, 0)] * 2 + [(7, [0.75], 2, 0)] * 2 + [(5, [0.5], 2, 0), (8, [0.5], None, 0)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in hard_negatives(table, F.col("vec_id") == 5).collect())
    product = 256 * 256
    assert got == sorted([(5, 6, 1, 7, product, product * 3 // 4), (5, 6, 2, 7, product, product * 3 // 4),
                          (5, 6, 3, 5, product, product // 2)] * 2)

"""Near duplicates by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits.  Each bit position gets a non-zero vector of
``radius + 1`` bits, and each non-zero vector ``v`` of that length gives a mask: the
positions whose vectors have an odd number of ones in common with ``v``.  Whatever
``radius`` positions two fingerprints differ in, some ``v`` is orthogonal to all of
their vectors, so the two agree under that mask: no pair within the radius is missed.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.components import connected_components
from riskweave.session import ensure_checkpoint_dir

BITS = 64
#: Buckets with more fingerprints than this are divided by further masks.
CROWDED = 200
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """SimHash of a text: bit i is one if it is set in over half of the shingles' XXH64 hashes (seed 42).

    A-Z are lower-cased; words are runs without ASCII white space; repeated shingles
    count each time.  A text with fewer words is one shingle; one without words (or
    null) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    spans = zip(starts, ends[words_per_shingle - 1:]) if len(words) >= words_per_shingle else [(0, ends[-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], 42) for a, b in spans], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[at:at + _HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one is blind to any ``radius`` chosen bit positions."""
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2)
            for v in range(1, 2 ** (radius + 1))]


def _further_masks(mask: int, radius: int) -> list[int]:
    """Divides the positions outside ``mask`` into blocks, of which ``radius`` differences leave half untouched.

    At most half of these positions stay free under each mask, about 16 of them for a radius
    of 3, so a bucket divided this way holds a bounded number of different fingerprints.
    """
    free = [i for i in range(BITS) if not mask >> i & 1]
    blocks = [sum(1 << i for i in free[b::2 * radius]) for b in range(2 * radius)]
    return [mask | sum(chosen) for chosen in combinations(blocks, radius)]


def _signed(x: int) -> int:
    return x - 2 ** 64 if x >= 2 ** 63 else x


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = 3, radius: int = 3) -> DataFrame:
    """For each row of ``docs``: its id, fingerprint (16 hex digits) and ``component_id``.

    Fingerprints that differ in at most ``radius`` (at least 1) bits are linked; the
    component id is the smallest document id that links lead to.  Empty and null texts
    have fingerprint zero and link like any other.  Rows with a null id get a
    component but never name one, unless their component has no other id (then null).
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, words_per_shingle)) for t in texts], dtype="int64")

    marked = docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col)).alias("fp")).checkpoint()
    nodes = marked.groupBy("fp").agg(F.min("id").alias("node")).checkpoint()
    components = connected_components(_links(nodes.filter("node is not null"), radius))
    named = (nodes.join(components.withColumnRenamed("id", "node"), "node", "left")
             .select("fp", F.coalesce("component", "node").alias("component_id"))
             .repartition(partitions))  # dealt anew, so that the join below can split a common fingerprint
    return (marked.join(named, "fp", "left")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def _links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between different fingerprints that connect all pairs within the radius.

    Within a bucket the links form a spanning forest, not all pairs.
    """
    masks = covering_masks(radius)
    tables = F.array(*[F.struct(F.lit(t).alias("table"), F.lit(_signed(m)).alias("mask"))
                       for t, m in enumerate(masks)])
    keyed = (nodes.select("node", "fp", F.explode(tables).alias("t"))
             .select("node", "fp", "t.table", F.col("fp").bitwiseAND(F.col("t.mask")).alias("key")))
    partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = (keyed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
              .repartition(partitions))
    members = keyed.join(shared, ["table", "key"])
    further = F.array(*[F.array(*[F.lit(_signed(m)) for m in _further_masks(mask, radius)]) for mask in masks])
    plain = members.filter(F.col("size") <= CROWDED).select("table", F.lit(-1).alias("part"), "key", "node", "fp")
    divided = (members.filter(F.col("size") > CROWDED)
               .select("table", "node", "fp", F.posexplode(further[F.col("table")]).alias("part", "mask"))
               .select("table", "part", F.col("fp").bitwiseAND(F.col("mask")).alias("key"), "node", "fp"))
    return (plain.unionByName(divided).groupBy("table", "part", "key")
            .applyInArrow(lambda bucket: _forest(bucket, radius), "a long, b long").distinct())


def _forest(bucket: pa.Table, radius: int) -> pa.Table:
    """A spanning forest of the bucket's fingerprints under "differs in at most ``radius`` bits"."""
    node = bucket["node"].to_numpy()
    fp = bucket["fp"].to_numpy().view(np.uint64)
    left = np.arange(len(fp))
    a, b = [], []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(fp[left] ^ fp[at]) <= radius
            found, left = left[near], left[~near]
            a += [node[at]] * len(found)
            b += node[found].tolist()
            reached += found.tolist()
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

"""Hard negatives for contrastive training: rows of another label that score almost like the positives.

Scores are exact integer inner products, looked up instead of multiplied.  Candidates are
kept as packed bit planes: one byte holds the same bit of eight components.  For an anchor,
a table per group of eight components lists the sums of all 256 subsets of its values, so a
candidate's score is the sum of the looked-up subset sums, each shifted by its plane.

Anchors are taken in blocks of a fixed size.  Each block goes to the tasks with the job, and
every task keeps only the best rows per anchor of the part of the table that it reads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.session import shuffle_partitions, written

#: Anchors scored in one pass over the table; a block takes some ten bytes for each component and anchor.
ANCHORS_PER_PASS = 8192
#: Scaled components have to be smaller, so that scores of up to 8,000 components are exact.
LARGEST = 2 ** 20
#: Anchors whose scores are looked up together.
ANCHORS_AT_ONCE = 64
#: The band of scores, in hundredths, that holds all of them.
ANY_SCORE = (-2 ** 62, 2 ** 62)


def pack_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Two's complement bit planes of a matrix of integers: per row, ``planes`` times one byte for eight components."""
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % 8)))
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").reshape(len(values), -1)


def unpack_planes(packed: np.ndarray, planes: int) -> np.ndarray:
    """The integers of packed rows; the highest plane counts as negative."""
    bits = np.unpackbits(packed.reshape(len(packed), planes, -1), axis=2, bitorder="little").astype(np.int64)
    return np.tensordot(bits, _weights(planes), axes=(1, 0))


def _weights(planes: int) -> np.ndarray:
    weights = 1 << np.arange(planes)
    weights[-1] *= -1
    return weights


def subset_sums(anchor: np.ndarray) -> np.ndarray:
    """For each group of eight components, the sum of every subset of them."""
    subsets = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    return anchor.reshape(-1, 8) @ subsets.T.astype(np.int64)


def block_scores(packed: np.ndarray, planes: int, anchors: np.ndarray) -> np.ndarray:
    """Scores of packed rows (down) with the integers of anchors (across).

    The anchors' subset sums lie side by side, so each byte of a row is looked up once for all anchors.
    """
    narrow = anchors.shape[1] << 2 * planes - 2 < 2 ** 31
    sums = subset_sums(anchors).reshape(len(anchors), -1, 256).transpose(1, 2, 0)
    sums = np.ascontiguousarray(sums, np.int32 if narrow else np.int64)
    places = np.ascontiguousarray(packed.T).reshape(planes, len(sums), -1)
    total = np.zeros((len(packed), len(anchors)), sums.dtype)
    for plane in reversed(range(planes)):
        total *= 2
        for group, place in zip(sums, places[plane]):
            total += group.take(place, axis=0)
        if plane == planes - 1:  # the highest plane counts as negative
            total *= -1
    return total


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by smaller id."""
    if len(scores) > 4 * n:
        least = np.partition(scores, len(scores) - n)[len(scores) - n]
        among = np.flatnonzero(scores >= least)
        return among[np.lexsort((ids[among], -scores[among]))[:n]]
    return np.lexsort((ids, -scores))[:n]


_FOUND = "anchor_id long, slot int, id long, score long"


def _search(packed: DataFrame, anchors: dict, planes: int, keep: int, bands: dict | None) -> DataFrame:
    """Per anchor, the best rows of its label, or the best of other labels in each of its score bands."""
    slots = dict.fromkeys(anchors, [ANY_SCORE]) if bands is None else bands
    wanted = sorted(slots, key=lambda a: anchors[a][0])  # blocks then have few labels
    blocks = [wanted[i:i + ANCHORS_AT_ONCE] for i in range(0, len(wanted), ANCHORS_AT_ONCE)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        lows = {a: [low for low, _ in slots[a]] for a in wanted}  # raised once better rows are kept
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            rows = np.frombuffer(b"".join(batch["planes"].to_pylist()), np.uint8).reshape(len(ids), -1)
            for block in blocks:
                own = {anchors[a][0] for a in block}
                if bands is None:
                    among = np.flatnonzero(np.isin(labels, [*own]))
                else:
                    among = np.flatnonzero(labels != min(own)) if len(own) == 1 else np.arange(len(ids))
                found = block_scores(rows[among], planes, np.stack([anchors[a][1] for a in block]))
                useful = found >= np.array([-(-min(lows[a]) // 100) for a in block])
                for column, anchor in enumerate(block):
                    at = np.flatnonzero(useful[:, column])
                    at = at[(labels[among[at]] == anchors[anchor][0]) == (bands is None)]
                    if bands is None:
                        at = at[ids[among[at]] != anchor]
                    if not len(at):
                        continue
                    hits, others = found[at, column].astype(np.int64), ids[among[at]]
                    for slot, (_, high) in enumerate(slots[anchor]):
                        fits = (100 * hits >= lows[anchor][slot]) & (100 * hits <= high)
                        if fits.any():
                            s, i = hits[fits], others[fits]
                            if (anchor, slot) in kept:
                                s, i = np.append(kept[anchor, slot][0], s), np.append(kept[anchor, slot][1], i)
                            best = _best(s, i, keep)
                            kept[anchor, slot] = s[best], i[best]
                            if len(best) == keep:
                                lows[anchor][slot] = 100 * int(s[best[-1]])
        if kept:
            sizes = [len(s) for s, _ in kept.values()]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat([a for a, _ in kept], sizes), pa.int64()), pa.array(np.repeat([k for _, k in kept], sizes), pa.int32()),
                pa.array(np.concatenate([i for _, i in kept.values()])), pa.array(np.concatenate([s for s, _ in kept.values()]))],
                names=["anchor_id", "slot", "id", "score"])

    best_first = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return (packed.mapInArrow(search, _FOUND).withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= keep))


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", scale: int = 256, positives: int = 5, negatives: int = 3,
                   band: tuple[int, int] = (50, 95), anchors_per_pass: int = ANCHORS_PER_PASS) -> DataFrame:
    """The hardest rows of other labels for each anchor and each of its best rows of the same label.

    Each component x counts as the integer ``floor(scale * x)``; a score is the inner product with the
    anchor.  An anchor's positives are its ``positives`` highest-scoring rows of its label.  For each, the
    result has the first ``negatives`` rows of other labels whose scores lie within ``band`` percent of the
    positive's: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.  Higher scores
    come first, ties by smaller id.

    Rows take no part if their id, label or vector is null, if a component is null or not finite, or if a
    scaled component is 2^20 or more.  Shorter vectors count as followed by zeros.  Rows that repeat an id
    are never each other's positives, and an anchor's repeated rows count once.
    """
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)) & ~F.isnan(x))
    usable = (rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(sound, F.lit(False)))
              .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                      F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), scaled.alias("values")))
    size = usable.agg(F.max(F.size("values")).alias("width"), F.max(F.array_max(F.transform(
        "values", lambda v: F.greatest(v, -v - 1)))).alias("most")).first()
    width, planes = max(size["width"] or 0, 1), int(size["most"] or 0).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["values"]
            sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            matrix = np.zeros((len(sizes), width), np.int64)
            matrix[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
            packed = [bytes(row) for row in pack_planes(matrix, planes)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], batch["is_anchor"], pa.array(packed, pa.binary())],
                                             names=["id", "label", "is_anchor", "planes"])

    packed = written(usable.repartition(shuffle_partitions(rows))
                     .mapInArrow(pack, "id long, label long, is_anchor boolean, planes binary"), "bit-planes")
    anchors = packed.filter("is_anchor").groupBy("id").agg(F.min(F.struct("label", "planes")).alias("row"))
    passes = -(-anchors.count() // anchors_per_pass)
    found = []
    for part in range(passes):
        block = {r["id"]: (r["row"]["label"], unpack_planes(np.frombuffer(r["row"]["planes"], np.uint8)[None], planes)[0])
                 for r in anchors.filter(F.pmod(F.xxhash64("id"), F.lit(passes)) == part).collect()}
        alike = written(_search(packed, block, planes, positives, None)
                        .select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"),
                                F.col("score").alias("positive_score")), "positives")
        bands: dict[int, list] = {}
        for row in alike.orderBy("anchor_id", "slot").collect():
            bands.setdefault(row["anchor_id"], []).append((band[0] * row["positive_score"], band[1] * row["positive_score"]))
        found.append(_search(packed, block, planes, negatives, bands)
                     .join(alike, ["anchor_id", "slot"])
                     .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                             F.col("score").alias("negative_score")))
        if passes > 1:
            found[-1] = written(found[-1], "negatives")
    if not found:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score long, negative_score long")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result

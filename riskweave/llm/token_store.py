"""A compressed store of token ids: bit-plane shuffled blocks with a chunk index.

Ids of documents in ascending order form one long sequence.  It is stored in
records of consecutive whole documents.  Inside a record, each fixed-size block of
ids is transposed into its four byte planes (the upper ones are nearly constant)
and every plane is compressed with zstandard; the index holds the compressed
sizes, so one block can be read without the others.  Records are rows of Parquet
files, which Spark commits as a whole, so a lost executor leaves no partial store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.token_ids import encoder

BLOCK_IDS = 1 << 16
#: Ids after which a record ends; a longer document is a record of its own.
RECORD_IDS = 1 << 20
PLANES = 4
SCHEMA = ("shard long, first long, doc_ids array<long>, doc_tokens array<long>, "
          "plane_sizes array<int>, planes binary")


def shuffle_planes(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Compresses ids block by block and plane by plane; gives the planes' sizes and their bytes."""
    compressor = zstandard.ZstdCompressor(level=3)
    planes = [compressor.compress(np.ascontiguousarray(plane))
              for at in range(0, len(ids), BLOCK_IDS)
              for plane in ids[at:at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, PLANES).T]
    return [len(p) for p in planes], b"".join(planes)


def restore_ids(plane_sizes: list[int], planes: bytes, blocks: slice = slice(None)) -> np.ndarray:
    """The ids of the chosen blocks (all by default)."""
    ends = np.cumsum([0, *plane_sizes])
    decompressor = zstandard.ZstdDecompressor()
    found = [np.zeros(0, "<u4")]
    for block in range(len(plane_sizes) // PLANES)[blocks]:
        parts = [np.frombuffer(decompressor.decompress(planes[ends[i]:ends[i + 1]]), np.uint8)
                 for i in range(block * PLANES, (block + 1) * PLANES)]
        found.append(np.ascontiguousarray(np.stack(parts, axis=1)).view("<u4").ravel())
    return np.concatenate(found)


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 2) -> None:
    """Encodes every whole text (null: empty), each followed by ``end_id``, and writes the store to a new folder.

    Documents are stored in ascending id order, null ids first; rows that repeat an id
    are all stored, in an order of their texts.  An empty table gives a store without records.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_path), end_id.to_bytes(4, "little")
        shard, first, ids, parts = TaskContext.get().partitionId(), 0, [], []

        def record() -> pa.RecordBatch:
            sizes, planes = shuffle_planes(np.frombuffer(b"".join(parts), "<u4"))
            row = {"shard": shard, "first": first, "doc_ids": ids, "doc_tokens": [len(p) // 4 for p in parts],
                   "plane_sizes": sizes, "planes": planes}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                ids.append(doc_id)
                parts.append(encode(text.as_py() or "") + end)
                held += len(parts[-1]) // 4
                if held >= RECORD_IDS:
                    yield record()
                    first, held, ids, parts = first + held, 0, [], []
        if ids:
            yield record()

    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(records, SCHEMA).write.option("compression", "none").parquet(path))


_ARROW = pa.schema([("shard", pa.int64()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("doc_tokens", pa.list_(pa.int64())), ("plane_sizes", pa.list_(pa.int32())),
                    ("planes", pa.binary())])


def read_token_store(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per stored document: its id, ``start`` in the whole sequence, ``n_tokens`` and ``ids`` (binary)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, first, doc_ids, tokens, sizes, planes = (c[row].as_py() for c in batch.columns)
                ids = restore_ids(sizes, planes).tobytes()
                ends = np.cumsum([0, *tokens])
                texts = [ids[4 * a:4 * b] for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(tokens), pa.int64()), pa.array(doc_ids, pa.int64()),
                     pa.array(first + ends[:-1], pa.int64()), pa.array(tokens, pa.int64()),
                     pa.array(texts, pa.binary())],
                    names=["shard", "id", "start", "n_tokens", "ids"])

    store = spark.read.schema(SCHEMA).parquet(path)
    totals = (store.groupBy("shard").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x))
                                         .alias("total")).orderBy("shard").collect())  # one number per written file
    before = dict(zip((r.shard for r in totals), np.cumsum([0, *(r.total for r in totals)]).tolist()))
    offsets = spark.createDataFrame(list(before.items()), "shard long, before long")
    rows = store.mapInArrow(documents, "shard long, id long, start long, n_tokens long, ids binary")
    return (rows.join(F.broadcast(offsets), "shard")  # as many rows as files
            .select(F.col("id").alias(id_col), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))

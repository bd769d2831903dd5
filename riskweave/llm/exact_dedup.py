"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Only DataFrame functions are used.  The first pass over the texts reduces them
to a length and the hash of a prefix.  Pairs of these that occur once belong
to texts without a copy; the others are marked in a bitmap of fixed size, which
every task gets, so the second pass tells from its own rows which texts need
their whole content hashed and grouped.  Two texts may share a mark by chance;
that costs a needless hash, never a wrong group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.session import ensure_checkpoint_dir

#: Characters whose hash tells texts of one length apart before whole texts are read.
PREFIX_CHARS = 128
#: Size of the bitmap of repeated (length, prefix) pairs: 2^23 bits, 1 MB, whatever the input.
BITMAP_BITS = 1 << 23
_BITS_PER_ROW = 32768  # of Spark's bitmap functions


def normalised(text: Column) -> Column:
    """The text (null: empty) with each run of ASCII white space as one space."""
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"  # single spaces stay as they are
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     hash_all: bool = False) -> DataFrame:
    """For each row of ``docs``: its id, the id that stays of its group of equal texts, and the group's size.

    Texts are equal when their :func:`normalised` forms are.  The smallest id of a
    group stays (``kept``).  ``text_sha256`` is the hex digest of the normalised text;
    texts that the first two steps prove unique have none unless ``hash_all``.
    Null texts count as empty.  Rows that repeat an id are all counted and share its
    decision; a null id never stands for a group that has another.  An empty table
    gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    mark = F.pmod(F.xxhash64(F.length("text"), F.xxhash64(F.substring("text", 1, PREFIX_CHARS))),
                  F.lit(BITMAP_BITS)) + 1
    texts = texts.withColumn("mark", mark)

    repeated = texts.groupBy("mark").count().filter("count > 1")
    bitmap = (repeated.groupBy(F.bitmap_bucket_number("mark").alias("bitmap_row"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits")))
    position = F.bitmap_bit_position("mark")
    byte = F.conv(F.hex(F.substring(F.col("bits"), (position / 8).cast("int") + 1, F.lit(1))), 16, 10)
    suspect = F.coalesce(F.getbit(byte.cast("long"), (position % 8).cast("int")) == 1, F.lit(False))
    digest = F.sha2("text", 256)
    hashed = (texts.withColumn("bitmap_row", F.bitmap_bucket_number("mark"))
              .join(F.broadcast(bitmap), "bitmap_row", "left")
              .withColumn("suspect", suspect)
              .select("id", "suspect", (digest if hash_all else F.when(F.col("suspect"), digest)).alias("text_sha256"))
              .checkpoint())

    suspects = hashed.filter("suspect")
    groups = (suspects.groupBy("text_sha256")
              .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .filter("group_size > 1")
              .repartition(_partitions(docs)))  # dealt anew, so that the join below can split a large group
    copies = (suspects.join(groups, "text_sha256", "left")
              .select("id", F.coalesce("keep_id", "id").alias("keep_id"),
                      F.coalesce("group_size", F.lit(1)).alias("group_size"), "text_sha256"))
    single = hashed.filter("not suspect").select("id", F.col("id").alias("keep_id"),
                                                 F.lit(1).cast("long").alias("group_size"), "text_sha256")
    return (copies.unionByName(single)
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

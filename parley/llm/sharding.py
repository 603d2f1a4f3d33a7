"""Deal documents into shards of nearly equal size with sampled splitters.

Keys are hashes of the text, so equal texts lie side by side. A sample in which
a document's chance follows its size gives splitters that cut the key space into
ranges of about equal bytes. Ranges that still hold too much, such as those of a
text with very many copies, are subdivided by document. Sizes are then summed
within the ranges, and each shard takes an equal stretch of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import pin

RANGES = 64
SAMPLE = 6_400  # expected sampled keys, 100 for each range
RANGE_ROWS = 2_000_000  # rows that one task numbers at most


def _range_of(key: Column, splitters: list[int], first: int = 0) -> Column:
    """The number of splitters at or below ``key``, found by bisection."""
    if not splitters:
        return F.lit(first)
    middle = len(splitters) // 2
    return F.when(key < splitters[middle], _range_of(key, splitters[:middle], first)).otherwise(
        _range_of(key, splitters[middle + 1:], first + middle + 1))


def shard_documents(docs: DataFrame, shards: int = 8, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) per row of ``docs``.

    ``size`` is the UTF-8 bytes of the text and one more (null: 1). Shard sizes
    differ by about one document at most. Equal texts share a shard unless a
    shard's end falls among them. ``slot`` numbers a shard's rows from 0. Rows
    that agree in id and text may swap slots between runs; all else is repeatable.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = pin(docs.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")))
    total = rows.agg(F.sum("size")).first()[0] or 1

    chance = F.pmod(F.xxhash64("id", "key", F.lit(17)), F.lit(1 << 31)) / float(1 << 31)
    sample = sorted(r[0] for r in rows.where(chance < F.col("size") * (SAMPLE / total)).select("key").collect())
    splitters = sorted({sample[len(sample) * i // RANGES] for i in range(1, RANGES)}) if sample else []
    ranged = rows.withColumn("range", _range_of(F.col("key"), splitters))

    filled = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("rows"))
    room = F.least(F.greatest(F.avg("rows").over(Window.partitionBy()), F.lit(1.0)), F.lit(float(RANGE_ROWS)))
    parts = filled.select("range", F.ceil(F.col("rows") / (1.5 * room)).alias("parts"))
    cells = ranged.join(F.broadcast(parts), "range") \
        .withColumn("part", F.pmod(F.xxhash64("id", F.lit(3)), F.col("parts")))

    # One row per range and part: few at any data size.
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.groupBy("range", "part").agg(F.sum("size").alias("bytes")) \
        .select("range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("range", "part").orderBy("key", "id")
    place = F.col("start") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    placed = pin(cells.join(F.broadcast(starts), ["range", "part"])
                 .withColumn("row", F.row_number().over(within))
                 .withColumn("shard", F.least(F.floor(place * shards / total), F.lit(shards - 1)).cast("int"))
                 .select("id", "size", "text_crc32", "range", "part", "row", "shard"))

    earlier = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "range", "part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first")) \
        .select("shard", "range", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(F.broadcast(offsets), ["shard", "range", "part"]).select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("row") + F.col("shift")).alias("slot"))


def byte_balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    dealt = shard_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))

"""Draw the documents that look most like a target collection.

Words fall into hashed buckets. A bucket's gain compares how common it is in the
target with how common it is in the documents; a document's weight is the sum of
its words' gains. Gumbel noise, fixed by seed and id, turns the weights into
scores whose highest values are a sample without replacement in proportion to
the exponential of the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from .units import by_size, text_buffer

BUCKETS = 10_000
PERCENT = 10
MIN_WORDS = 20
SEED = 2024

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True
NO_ID = (1 << 63) - 2  # the place of rows without an id
Key = tuple[int, int]


def word_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word of all texts in order; those of text i are ``[first[i]:first[i + 1]]``.

    Words are runs of ASCII letters and digits and of all non-ASCII characters,
    with A-Z lower-cased. Each distinct word of the batch is hashed once.
    """
    data, offsets = text_buffer(texts)
    data = _LOWER[data]
    inside = _IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kept = np.ascontiguousarray(data[inside])
    bounds = np.append(np.cumsum(inside)[starts] - 1, len(kept)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(kept)]) \
        .dictionary_encode()
    hashed = np.fromiter((zlib.crc32(w) % buckets for w in words.dictionary.to_pylist()), np.int64, len(words.dictionary))
    return hashed[words.indices.to_numpy()], np.searchsorted(starts, offsets)


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many words of the only column of ``texts`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in by_size(batch.column(0)):
                total += np.bincount(word_buckets(part, buckets)[0], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    found = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of smoothed frequencies, rounded down."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """(id, n_features, weight, score) of each row of ``docs[id, text]``."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for part in by_size(batch["text"]):
                found, first = word_buckets(part, len(gains))
                running = np.concatenate([[0], np.cumsum(gains[found])])
                counts.append(np.diff(first))
                weights.append(np.diff(running[first]))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.concatenate(counts)), pa.array(np.concatenate(weights))], ["id", "n_features", "weight"])

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))
    return docs.mapInArrow(sums, "id long, n_features long, weight long").withColumn("score", F.col("weight") + noise)


def _middle(medians: list[tuple[Key, int]]) -> Key:
    """The median of ``medians``, each counting as often as the keys it stands for."""
    half, seen = sum(n for _, n in medians) / 2, 0
    for key, n in sorted(medians):
        seen += n
        if seen >= half:
            return key
    raise ValueError("no keys")


def cutoff(scored: DataFrame, k: int) -> Key:
    """The k-th (-score, id) in ascending order of ``scored[score, id]``, for k from 1 to the number of rows.

    Every partition sends the median of its remaining keys. The median of these,
    weighted by how many keys remain in each partition, has at least a quarter of
    all remaining keys on either side. Counting the keys below it tells which
    side holds the k-th; the other is discarded. One pass counts and finds the
    next medians of both sides, so each round is one job without a shuffle that
    returns a row per partition. Files sorted by score let later rounds skip
    most of what they hold.
    """
    def split(low: Key | None, pivot: Key | None, high: Key | None):
        def before(a: np.ndarray, b: np.ndarray, key: Key) -> np.ndarray:
            return (a < key[0]) | ((a == key[0]) & (b < key[1]))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [np.zeros((2, 0), np.int64)]
            for batch in batches:
                a, b = -batch["score"].to_numpy(), batch["id"].to_numpy()
                inside = np.ones(len(a), bool) if high is None else before(a, b, high)
                if low is not None:
                    inside &= ~before(a, b, (low[0], low[1] + 1))
                parts.append(np.stack([a[inside], b[inside]]))
            a, b = np.concatenate(parts, axis=1)
            if not len(a):
                return
            order = np.lexsort((b, a))
            a, b = a[order], b[order]
            below = int(before(a, b, pivot).sum()) if pivot else 0
            above = below + (int(((a == pivot[0]) & (b == pivot[1])).sum()) if pivot else 0)
            under, over = max(below - 1, 0) // 2, min((above + len(a)) // 2, len(a) - 1)
            yield pa.RecordBatch.from_pydict({
                "below": [below], "equal": [above - below], "above": [len(a) - above],
                "below_a": [a[under]], "below_b": [b[under]], "above_a": [a[over]], "above_b": [b[over]]})
        return run

    fields = "below long, equal long, above long, below_a long, below_b long, above_a long, above_b long"
    low = pivot = high = None
    while True:
        rest = scored if low is None else scored.where(F.col("score") <= -low[0])
        rest = rest if high is None else rest.where(F.col("score") >= -high[0])
        found = rest.select("score", "id").mapInArrow(split(low, pivot, high), fields).collect()
        below, equal = sum(r.below for r in found), sum(r.equal for r in found)
        if below < k <= below + equal:
            return pivot
        if k <= below:
            high, medians = pivot, [((r.below_a, r.below_b), r.below) for r in found if r.below]
        else:
            k -= below + equal
            low, medians = pivot, [((r.above_a, r.above_b), r.above) for r in found if r.above]
        pivot = _middle(medians)


def _ranked(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with their 1-based ``rank`` in ``order``, sorted in ranges by as many tasks as needed."""
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("part", F.spark_partition_id().cast("long"))
                    .withColumn("row", F.monotonically_increasing_id() - F.shiftleft(F.col("part"), 33)), "ranked")
    # One row per partition of the sort.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return placed.join(F.broadcast(starts), "part").withColumn("rank", F.col("start") + F.col("row") + 1) \
        .select(*rows.columns, "rank")


def resample(docs: DataFrame, target: DataFrame, *, percent: int = PERCENT, min_words: int = MIN_WORDS,
             buckets: int = BUCKETS, seed: int = SEED, id_column: str = "doc_id", text_column: str = "text",
             target_column: str = "text") -> DataFrame:
    """(id, n_features, weight, score, rank) per row of ``docs``; rank is null for rows not drawn.

    Drawn are ``percent`` percent, rounded down, of the rows with at least
    ``min_words`` words: those with the highest scores, ties to the smaller id,
    rows without an id last. Ids are integers. Null and empty texts have no words
    and weight 0. Repeated rows take part each time. An empty target makes rare
    words weigh more; an empty ``docs`` gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    gains = bucket_gains(bucket_counts(texts.select("text"), buckets), bucket_counts(target.select(target_column), buckets))
    scored = stored(weigh(texts, gains, seed).sortWithinPartitions("score"), "scored")
    place = F.coalesce("id", F.lit(NO_ID))
    able = scored.where(F.col("n_features") >= min_words)
    quota = able.count() * percent // 100
    best = F.lit(False)
    if quota:
        score, last = cutoff(able.withColumn("id", place), quota)
        best = (F.col("n_features") >= min_words) & (
            (F.col("score") > -score) | ((F.col("score") == -score) & (place <= last)))
    # Rows that share id and score may exceed the quota together; the last of them stay undrawn.
    drawn = _ranked(scored.where(best), F.desc("score"), F.asc_nulls_last("id"), F.asc("n_features"), F.asc("weight")) \
        .withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank")))
    return drawn.unionByName(scored.where(~best).withColumn("rank", F.lit(None).cast("long"))) \
        .withColumnRenamed("id", id_column)


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents scored by likeness to the benchmark texts; a tenth of those long enough are drawn."""
    return resample(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))

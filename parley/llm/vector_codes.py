"""Compress vectors into a few bytes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are trained on all vectors, in whole numbers, so that results are
exact and do not depend on how the rows are spread over tasks. Tasks assign
their vectors and send sums by codebook entry; only those sums, whose number is
that of the codebook's own numbers, meet on the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 1 << 26  # scaled components beyond this count as this, so that squared distances fit a long
_AT_ONCE = 1024  # vectors searched together; bounds a task's memory


class SliceIndex:
    """Exact nearest codebook entries, found by cutting slices and intersecting them.

    Every dimension keeps the entries' coordinates in order and, for each prefix
    of that order, a bit mask of the entries in it. The entries within a radius
    of a vector along one dimension are the difference of two such masks. The
    slices of all dimensions, ANDed, leave the entries in the cube around the
    vector. Their distances are computed in full. A best distance within the
    radius is final; otherwise the radius grows to the best distance found, or
    doubles where the cube was empty.
    """

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, dimensions = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.coordinates = np.ascontiguousarray(np.take_along_axis(entries, order, axis=0).T)
        number = np.arange(count)
        own = np.zeros((count, -(-count // 64)), np.uint64)
        own[number, number // 64] = np.uint64(1) << (number % 64).astype(np.uint64)
        self.prefixes = np.zeros((dimensions, count + 1, own.shape[1]), np.uint64)
        self.prefixes[:, 1:] = np.bitwise_or.accumulate(own[order.T], axis=1)
        self.radius = 1
        if count > 1:
            # Half the middle distance from an entry to the nearest other one: about the reach of one entry.
            apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
            near = np.where(apart > 0, apart, np.iinfo(np.int64).max).min(axis=1)
            self.radius += int(np.sqrt(float(np.median(near)))) // 2

    def within(self, vectors: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Whether entry j differs from vector i by at most ``radius[i]`` in every dimension."""
        masks = np.full((len(vectors), self.prefixes.shape[2]), ~np.uint64(0))
        for values, coordinates, prefixes in zip(vectors.T, self.coordinates, self.prefixes):
            below = np.searchsorted(coordinates, values - radius, side="left")
            upto = np.searchsorted(coordinates, values + radius, side="right")
            masks &= prefixes[upto] ^ prefixes[below]
        return np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, count=len(self.entries), bitorder="little") == 1

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each vector (ties: the lowest number) and its squared distance."""
        entry, distance = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        if not vectors.shape[1]:
            return entry, distance
        for begin in range(0, len(vectors), _AT_ONCE):
            left = np.arange(begin, min(begin + _AT_ONCE, len(vectors)))
            radius = np.full(len(left), self.radius, np.int64)
            while len(left):
                row, candidate = np.nonzero(self.within(vectors[left], radius))
                squared = ((vectors[left[row]] - self.entries[candidate]) ** 2).sum(axis=1)
                found, first = np.unique(row, return_index=True)
                best = np.minimum.reduceat(squared, first) if len(first) else squared
                radius *= 2
                open_ = np.ones(len(left), bool)
                if len(found):
                    # Pairs are in order of row and candidate: of equal distances, the first has the lowest number.
                    tied = np.flatnonzero(squared == np.repeat(best, np.diff(np.append(first, len(row)))))
                    entry[left[found]] = candidate[tied[np.unique(row[tied], return_index=True)[1]]]
                    distance[left[found]] = best
                    open_[found] = best > (radius[found] // 2) ** 2
                    radius[found] = np.sqrt(best.astype(float)).astype(np.int64) + 2
                left, radius = left[open_], radius[open_]
        return entry, distance


def _components(batch: pa.RecordBatch, width: int, parts: int) -> np.ndarray:
    """The scaled components of a batch by row, part and position; short last parts end in zeros."""
    flat = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(batch.num_rows, width)
    return np.pad(rows, ((0, 0), (0, -width % parts))).reshape(batch.num_rows, parts, -1)


def _entry_sums(rows: DataFrame, width: int, codebooks: np.ndarray) -> np.ndarray:
    """By part and entry: the components' sums over all vectors nearest to the entry, then their number."""
    parts, entries, length = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [SliceIndex(book) for book in codebooks]
        total = np.zeros((parts, entries, length + 1), np.int64)
        for batch in batches:
            vectors = _components(batch, width, parts)
            for part, index in enumerate(indexes):
                entry, _ = index.nearest(vectors[:, part])
                np.add.at(total[part], entry, np.pad(vectors[:, part], ((0, 0), (0, 1)), constant_values=1))
        flat = total.ravel()
        place = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(flat[place])], ["place", "total"])

    found = rows.select("vector").mapInArrow(sums, "place long, total long") \
        .groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    total = np.zeros(parts * entries * (length + 1), np.int64)
    total[found["place"].to_numpy(np.int64)] = found["total"].to_numpy(np.int64)
    return total.reshape(parts, entries, length + 1)


def train_codebooks(rows: DataFrame, width: int, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks by part, entry and position, begun with the vectors of the smallest ids."""
    start = rows.orderBy(F.asc_nulls_last("id"), "vector").select("vector").limit(entries).toArrow()
    codebooks = np.concatenate([_components(b, width, parts) for b in start.to_batches()]).transpose(1, 0, 2)
    for _ in range(rounds):
        total = _entry_sums(rows, width, codebooks)
        count = total[:, :, -1:]
        codebooks = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), codebooks)
    return codebooks


def compress_vectors(vectors: DataFrame, *, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     id_column: str = "vec_id", vector_column: str = "embedding",
                     label_column: str = "label") -> DataFrame:
    """(id, code, error, label_error, codebooks_sha256) per usable row of ``vectors``.

    ``code`` has two hexadecimal digits per part; ``error`` is the squared
    distance between the scaled vector and what its code stands for, and
    ``label_error`` its sum over the rows of an equal label (nulls together;
    null where the sum exceeds a long).

    Left out are null vectors, those with a null or non-finite component, and
    those whose length differs from the commonest one. Repeated rows count and
    return each time. Rows without an id come last when codebooks are begun. An
    empty table gives an empty result. Up to 256 entries fit the code's digits.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("of_label"),
                          F.col(vector_column).cast("array<double>").alias("vector")) \
        .where("forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))")
    lengths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths["width"] if lengths else 0
    rows = rows.where(F.size("vector") == width)
    codebooks = train_codebooks(rows, width, parts, entries, rounds) if lengths else np.zeros((parts, 0, 0), np.int64)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [SliceIndex(book) for book in codebooks]
        for batch in batches:
            split = _components(batch, width, parts)
            entry, distance = zip(*(index.nearest(split[:, part]) for part, index in enumerate(indexes)))
            digits = np.stack(entry, axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["of_label"], pa.array([row.tobytes().hex() for row in digits], pa.string()),
                 pa.array(np.sum(distance, axis=0))], ["id", "of_label", "code", "error"])

    kinds = rows.schema
    coded = stored(rows.mapInArrow(
        encode, f"id {kinds['id'].dataType.simpleString()}, of_label {kinds['of_label'].dataType.simpleString()}, "
                "code string, error long"), "vector-codes")
    sums = coded.groupBy(F.col("of_label").alias("label_of")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(sums, F.col("of_label").eqNullSafe(F.col("label_of"))).select(
        F.col("id").alias(id_column), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte codes of all embeddings, with the error they make."""
    return compress_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))

"""Link embeddings that point in nearly the same direction.

Vectors are normalised and hashed by p-stable projections for Euclidean
distance: each table quantises several random projections into one bucket key.
Vectors of a label that share a bucket in any table are compared exactly, in
double precision. Identical vectors are one head with a count of copies. A
bucket with many heads is split into blocks, and each pair of blocks is a task
of bounded size that returns counts and local components, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import pin
from .components import connected_components
from .grouped import sorted_groups

# At cosine 0.98 (distance 0.2) a projection agrees with odds of 0.90, a table
# with 0.28, so all tables miss a link with odds of about one in 80,000. Raise
# `projections` and `tables` together for very large labels.
TABLES, PROJECTIONS, CELL = 34, 12, 1.6
BLOCK = 1_000


def bucket_keys(unit: np.ndarray, tables: int, projections: int, cell: float) -> np.ndarray:
    """The quantised projections of each unit vector, mixed into one key per table."""
    random = np.random.default_rng(unit.shape[1])
    directions = random.standard_normal((unit.shape[1], tables * projections))
    cells = np.floor((unit @ directions + random.uniform(0, cell, tables * projections)) / cell).astype(np.int64)
    keys = np.zeros((len(unit), tables), np.uint64) + np.arange(1, tables + 1, dtype=np.uint64)
    for step in cells.reshape(len(unit), tables, projections).transpose(2, 0, 1):
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + step.view(np.uint64)
    return (keys ^ (keys >> np.uint64(32))).view(np.int64)


def _units(rows: list[list[float]]) -> np.ndarray:
    found = np.array(rows, np.float64)
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _hashed(heads: DataFrame, tables: int, projections: int, cell: float) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).to_numpy()
            for length in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == length))
                unit = _units(part["embedding"].to_pylist())
                keys = bucket_keys(unit, tables, projections, cell)
                ends = pa.array(np.arange(len(part) + 1) * tables, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["head"], part["copies"], part["label"], pa.array([u.tobytes() for u in unit], pa.binary()),
                     pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))], ["head", "copies", "label", "unit", "tables"])

    label = heads.schema["label"].dataType.simpleString()
    return heads.mapInArrow(hashed, f"head long, copies long, label {label}, unit binary, tables array<long>")


def _compare(group: pa.Table, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """(heads, linked copies, local component) of one bucket block, counting each
    pair only in the first table where its vectors meet."""
    sizes = {len(u) for u in group["unit"].to_pylist()}
    if len(group) < 2 or len(sizes) > 1:
        return None
    unit = np.frombuffer(b"".join(group["unit"].to_pylist()), np.float64).reshape(len(group), -1)
    heads, copies = group["head"].to_numpy(), group["copies"].to_numpy()
    a, b = np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
    block, low, high = (group[c].to_numpy() for c in ("block", "low", "high"))
    if low[0] != high[0]:
        across = block[a] != block[b]
        a, b = a[across], b[across]
    if not len(a):
        return None
    table = group["table"][0].as_py()
    tables = np.array(group["tables"].to_pylist(), np.int64)
    met = np.concatenate([(tables[x] == tables[y]).argmax(axis=1) for x, y in zip(
        np.array_split(a, len(a) // 50_000 + 1), np.array_split(b, len(a) // 50_000 + 1))]) == table
    a, b = a[met], b[met]
    if not len(a):
        return None
    linked = np.bincount(a, copies[b], len(heads)) + np.bincount(b, copies[a], len(heads))
    root = heads.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        if (root == before).all():
            break
    used = linked > 0
    return heads[used], linked[used].astype(np.int64), root[used]


def linked_vectors(vectors: DataFrame, *, cosine: float = 0.98, tables: int = TABLES, projections: int = PROJECTIONS,
                   cell: float = CELL, block: int = BLOCK, id_column: str = "vec_id",
                   vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) per row of ``vectors``.

    Two vectors are linked when their labels are equal, their lengths are equal
    and their cosine is at least ``cosine``. A null label or vector, a zero
    vector, and one with a null or non-finite component link with nothing. Each
    repeated row counts as a vector of its own. ``component_id`` is the smallest id reachable through links.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("embedding"),
                          F.col(label_column).alias("label"))
    usable = F.expr("label IS NOT NULL AND id IS NOT NULL AND size(embedding) > 0"
                    " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
                    " AND exists(embedding, x -> x != 0)")
    heads = pin(rows.where(usable).groupBy("label", "embedding").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("head", F.monotonically_increasing_id()))
    hashed = pin(_hashed(heads, tables, projections, cell))

    keyed = hashed.select("head", "label", F.posexplode("tables").alias("table", "key"))
    buckets = keyed.groupBy("label", "table", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = keyed.join(buckets, ["label", "table", "key"]) \
        .withColumn("blocks", F.ceil(F.col("n") / block).cast("int")) \
        .withColumn("block", F.pmod(F.xxhash64("head"), "blocks").cast("int")) \
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("head", "label", "table", "key", "block", F.least("block", "with").alias("low"),
                F.greatest("block", "with").alias("high"))
    order = ["label", "table", "key", "low", "high"]
    grouped = members.join(hashed.drop("label"), "head").repartition(*order).sortWithinPartitions(*order)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, order):
            if (found := _compare(group, cosine)) is not None:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["head", "n", "root"])

    found = pin(grouped.mapInArrow(compare, "head long, n long, root long"))
    groups = connected_components(found.select(F.col("head").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("head").agg(F.sum("n").alias("n"))

    linked = heads.join(counted, "head", "left").join(groups.withColumnRenamed("node", "head"), "head", "left") \
        .withColumn("component", F.coalesce("component", "head"))
    smallest = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    linked = linked.join(smallest, "component").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), "component_id")
    known = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    own = known.where("usable").join(linked, ["label", "embedding"]).select("id", "n_links", "component_id")
    rest = known.where("NOT usable").select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return own.unionByName(rest).select(
        F.col("id").alias(id_column), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of nearly equal embeddings within each label."""
    return linked_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))

"""Find near-duplicate documents with min-max hashing.

Each document is its set of word shingles. Under every permutation both the
smallest and the largest hash of the set are kept, which gives two signature
values for one evaluation and estimates similarity with less variance than two
separate minima. Bands of six values (three permutations) make bucket keys;
documents that share a bucket are candidates, and a link counts only after an
exact comparison of the two full sets.

Groups of copies never expand into all their pairs:

* documents with equal sets are one representative from the start;
* in each bucket, every member is first compared with the bucket's smallest
  member only; linked members form components, fairly similar ones a family;
* then members outside their family's largest component are compared with the
  whole family, in blocks of bounded size that return links to components, not
  pairs. Families with a single component need no such step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import pin
from .components import connected_components
from .grouped import sorted_groups
from .units import SPACES, by_size, split_units

BANDS = 40
BAND_PERMUTATIONS = 3  # six values a band: at similarity 0.8 all bands miss with odds of 5 in a million
FAMILY_PERCENT = 40  # far above the similarity of unrelated texts, far below that of copies
MEMBERS = 250  # documents of a family on either side of one comparison
_BLOCK = 50_000  # shingles hashed at a time, so that they stay in the processor's cache
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are split at ASCII white space and compared with A-Z in lower case. A
    text with fewer words than ``width`` has its whole word sequence as one
    shingle, a text without words has none.
    """
    units = split_units(texts)
    words = [word.strip(SPACES).lower() for word in units.vocabulary.to_pylist()]
    known = np.fromiter((xxhash.xxh3_64_intdigest(w) if w else 0 for w in words), np.uint64, len(words))
    filled = np.fromiter(map(bool, words), bool, len(words))[units.codes]
    first = np.concatenate([[0], np.cumsum(filled)])[units.first]
    hashes = known[units.codes[filled]]
    chained = _mixed(hashes)
    for step in range(1, width):
        chained = _mixed(chained[:-1] * _MIX + hashes[step:]) if len(chained) > 1 else chained[:0]
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(chained[a:b - width + 1]))
        elif b > a:
            whole = xxhash.xxh3_64_intdigest(hashes[a:b].tobytes())
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def signatures(sets: list[np.ndarray], bands: int, permutations: int) -> np.ndarray:
    """One bucket key per set and band, from the extremes under each permutation."""
    factors = np.random.default_rng(7).integers(1, 1 << 31, (bands * permutations, 2), np.uint32) * np.uint32(2) + np.uint32(1)
    sizes = np.array([len(s) for s in sets], np.int64)
    keys = np.zeros((len(sets), bands), np.uint64)
    begin = 0
    while begin < len(sets):
        end = max(begin + 1, int(np.searchsorted(np.cumsum(sizes[begin:]), _BLOCK, side="right")) + begin)
        hashes = (np.concatenate(sets[begin:end]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum(sizes[begin:end]) - sizes[begin:end]
        for row, (factor, shift) in enumerate(factors):
            ranked = hashes * factor + shift
            band = row // permutations
            for extreme in (np.minimum.reduceat(ranked, starts), np.maximum.reduceat(ranked, starts)):
                keys[begin:end, band] = _mixed(keys[begin:end, band] * _MIX + extreme + np.uint64(band + 1))
        begin = end
    return keys


def _sign(docs: DataFrame, width: int, bands: int, permutations: int) -> DataFrame:
    """(id, n_shingles, set_a, set_b, bands): a 128-bit digest of the set and its bucket keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in by_size(batch["text"]):
                sets = shingle_sets(texts, width)
                sizes = np.array([len(s) for s in sets], np.int64)
                digests = [np.frombuffer(xxhash.xxh3_128_digest(s.tobytes()), np.int64) for s in sets]
                filled = [s for s in sets if len(s)]
                keys = signatures(filled, bands, permutations).view(np.int64)
                ends = np.concatenate([[0], np.cumsum(sizes > 0)]) * bands
                yield pa.RecordBatch.from_arrays([
                    batch["id"].slice(done, len(texts)), pa.array(sizes),
                    pa.array([int(d[0]) for d in digests], pa.int64()), pa.array([int(d[1]) for d in digests], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel())),
                ], ["id", "n_shingles", "set_a", "set_b", "bands"])
                done += len(texts)

    return docs.mapInArrow(sign, "id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in by_size(batch["text"]):
                found = [s.tobytes() for s in shingle_sets(texts, width)]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(done, len(texts)), pa.array(found, pa.binary())], ["id", "shingles"])
                done += len(texts)

    return docs.mapInArrow(sets, "id long, shingles binary")


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs[a, b]`` with ``common`` and ``union``, the exact sizes over their full sets."""

    @F.arrow_udf("struct<common:long,union:long>")
    def overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        common, union = [], []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            place = np.searchsorted(b, a)
            common.append(int(np.count_nonzero(b[np.minimum(place, len(b) - 1)] == a)))
            union.append(len(a) + len(b) - common[-1])
        return pa.StructArray.from_arrays([pa.array(common, pa.int64()), pa.array(union, pa.int64())], ["common", "union"])

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").withColumn("both", overlap("left", "right")).select("a", "b", "both.*")


def _rest_of_families(parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) from documents outside their family's main component to other components.

    ``parts[family, head, component]``. Both sides are dealt into blocks, so one
    task compares at most ``MEMBERS`` documents with ``MEMBERS`` others.
    """
    main = parts.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("family").agg(
        F.max(F.struct("n", "component"))["component"].alias("main"), F.max("n").alias("largest"), F.sum("n").alias("n"))
    main = main.where("largest < n").select(
        "family", "main", F.ceil(F.col("n") / MEMBERS).cast("int").alias("wide"),
        F.ceil((F.col("n") - F.col("largest")) / MEMBERS).cast("int").alias("high"))
    rows = parts.join(main, "family").withColumn("dealt", F.xxhash64("head"))

    def side(rows: DataFrame, asks: bool, own: str, other: str) -> DataFrame:
        row, column = ("own", "met") if asks else ("met", "own")
        return rows.withColumn("own", F.pmod("dealt", own).cast("int")) \
            .withColumn("met", F.explode(F.sequence(F.lit(0), F.col(other) - 1))) \
            .select("family", F.col(row).alias("row"), F.col(column).alias("column"), F.lit(asks).alias("asks"),
                    F.col("head").alias("id"), "component")

    order = ["family", "row", "column"]
    blocks = side(rows.where("component != main"), True, "high", "wide").unionByName(side(rows, False, "wide", "high")) \
        .join(sets, "id").repartition(*order).sortWithinPartitions(*order)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, order):
            asks = group["asks"].to_numpy()
            found = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
            ids, component = group["id"].to_numpy(), group["component"].to_numpy()
            met = np.flatnonzero(~asks)
            if not len(met) or len(met) == len(asks):
                continue
            sizes = np.array([len(found[i]) for i in met])
            values, owner = np.concatenate([found[i] for i in met]), np.repeat(np.arange(len(met)), sizes)
            order_ = np.argsort(values, kind="stable")
            values, owner = values[order_], owner[order_]
            links = set()
            for i in np.flatnonzero(asks):
                low, high = np.searchsorted(values, found[i], "left"), np.searchsorted(values, found[i], "right")
                n = high - low
                place = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
                common = np.bincount(owner[place], minlength=len(met))
                linked = 100 * common >= percent * (len(found[i]) + sizes - common)
                links |= {(int(ids[i]), c) for c in np.unique(component[met[linked]]).tolist()}
            if links:
                a, b = zip(*sorted(links))
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return blocks.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, *, width: int = 5, percent: int = 80, bands: int = BANDS,
                    band_permutations: int = BAND_PERMUTATIONS, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) per row of ``docs``.

    Documents are linked when the Jaccard similarity of their ``width``-word
    shingle sets is at least ``percent`` hundredths; ``component_id`` is the
    smallest id reachable through links and ``kept`` marks that document.
    Texts without words (null, empty, blank) link with nothing. Rows that repeat
    an id belong to one node and get one component. A null id never is a
    component's id; such a row follows its copies, else its component is null.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    signed = pin(_sign(docs, width, bands, band_permutations))
    same = ["set_a", "set_b", "n_shingles"]
    heads = pin(signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*same)
                .agg(F.min("id").alias("head"), F.first("bands").alias("bands")))

    keyed = heads.select("head", F.explode("bands").alias("key"))
    buckets = keyed.groupBy("key").agg(F.min("head").alias("lead"), F.max("head").alias("last")).where("lead < last")
    shared = pin(keyed.join(buckets.select("key", "lead"), "key"))

    candidates = shared.select(F.col("head").alias("id")).distinct()
    sets = pin(_full_sets(docs.join(candidates, "id", "left_semi"), width).distinct())

    stars = shared.where("head != lead").select(F.col("lead").alias("a"), F.col("head").alias("b")).distinct()
    # An id that occurs with several texts ties the groups of those texts together.
    owners = signed.where("n_shingles > 0").join(heads.select(*same, "head"), same).select("id", "head")
    torn = owners.groupBy("id").agg(F.min("head").alias("low"), F.max("head").alias("high")).where("low < high")
    repeats = owners.join(torn.select("id", "low"), "id").select(F.col("head").alias("a"), F.col("low").alias("b"))
    measured = pin(_measured(stars, sets))
    first = connected_components(measured.where(f"100 * common >= {percent} * union"))
    families = connected_components(measured.where(f"100 * common >= {FAMILY_PERCENT} * union"))
    parts = pin(families.select(F.col("node").alias("head"), F.col("component").alias("family"))
                .join(first.withColumnRenamed("node", "head"), "head", "left")
                .withColumn("component", F.coalesce("component", "head")))
    links = _rest_of_families(parts, sets, percent) \
        .unionByName(first.select(F.col("node").alias("a"), F.col("component").alias("b"))) \
        .unionByName(repeats)
    groups = connected_components(links)

    result = signed.select("id", *same).join(heads.select(*same, "head"), same, "left") \
        .join(groups.withColumnRenamed("node", "head"), "head", "left") \
        .withColumn("component_id", F.coalesce("component", "head", "id"))
    return result.select(F.col("id").alias(id_column), "n_shingles", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by their two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), width=2)

"""Score text quality by how well known good and known bad text compress it.

Two zstandard dictionaries are filled with labelled text of either kind. A text
is compressed with both, in blocks so that the dictionaries reach all of it; the
difference of the two sizes over their sum says which kind it resembles. A
logistic curve, fitted on labelled text that is in neither dictionary, turns the
difference into the probability of a good label.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 512
DICTIONARY_BYTES = 65_536
LEVEL = 3
SAMPLE_ROWS = 1_200  # labelled rows of each class that training reads at most
SAMPLE_CHARS = 20_000  # longer texts are left out of training


def _blocks(data: bytes) -> list[bytes]:
    return [data[a:a + BLOCK_BYTES] for a in range(0, len(data), BLOCK_BYTES)]


def _prepared(content: bytes) -> zstandard.ZstdCompressionDict:
    prepared = zstandard.ZstdCompressionDict(content)
    prepared.precompute_compress(level=LEVEL)
    return prepared


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary; with too little text to train on, the text itself."""
    blocks = [block for text in texts for block in _blocks(text.encode())]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:].rjust(8, b" ")


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0

    def differences(self, texts: list[str | None]) -> np.ndarray:
        """(bad size - good size) / (both sizes) of each text; 0 for an empty one."""
        good, bad = (zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_checksum=False, dict_data=d)
                     for d in map(_prepared, (self.good, self.bad)))
        found = np.zeros(len(texts))
        for i, text in enumerate(texts):
            data = (text or "").encode()
            if data:
                blocks = _blocks(data)
                a, b = (sum(len(c.compress(x)) for x in blocks) for c in (good, bad))
                found[i] = (b - a) / (a + b)
        return found

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.differences(texts) + self.offset, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a small ridge."""
    scale = x.std() or 1.0
    rows, weights = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        bend = (rows * (p * (1 - p))[:, None]).T @ rows + np.eye(2) * 0.05
        weights -= np.linalg.solve(bend, rows.T @ (p - y) + 0.05 * weights)
    return float(weights[0] / scale), float(weights[1])


def fit_quality(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """A model from at most ``sample_rows`` labelled rows of each class.

    ``labels[id, label]`` holds 1 for good and 0 for bad; other labels are
    ignored. Rows are chosen by a hash of the id. Half of them fill the
    dictionaries, half calibrate. Without both classes every score is 0.5.
    """
    labels = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")) \
        .where("id IS NOT NULL").dropDuplicates(["id"])
    order = F.xxhash64("id", F.lit(5))
    chosen = labels.where("label = 0").orderBy(order, "id").limit(sample_rows).unionByName(
        labels.where("label = 1").orderBy(order, "id").limit(sample_rows))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")) \
        .join(F.broadcast(chosen), "id").where(F.length("text").between(1, SAMPLE_CHARS)) \
        .select("id", "label", "text").toPandas().drop_duplicates("id")
    texts = texts.iloc[np.argsort([zlib.crc32(str(i).encode()) for i in texts["id"]], kind="stable")]
    parts = {label: texts.loc[texts["label"] == label, "text"].tolist() for label in (0, 1)}
    if min(map(len, parts.values())) < 2:
        return QualityModel(b" " * 8, b" " * 8)
    model = QualityModel(_dictionary(parts[1][::2]), _dictionary(parts[0][::2]))
    rest = [(t, label) for label in (0, 1) for t in parts[label][1::2]]
    model.slope, model.offset = _logistic(model.differences([t for t, _ in rest]), np.array([y for _, y in rest], float))
    return model


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability of a good label for each text, empty and null ones included."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.scores(texts.to_pylist()), pa.float64())

    return score(text)


def held_out(identifier: Column) -> Column:
    """Whether an id belongs to the fifth of all ids that training never sees."""
    return F.crc32(identifier.cast("string").cast("binary")) % 5 == 0


def quality_report(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """A quality score for every document; a fifth of the labels is held out."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))

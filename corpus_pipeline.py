"""Turn raw documents into packed training windows, stage by stage.

Stages, in order: drop documents that the quality classifier rejects, keep one
document of each near-duplicate group, mask personal data, mix the sources to
their target weights, and pack what is left. Every stage reads what the one
before has written, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.compression_quality import fit_quality, held_out, quality_score
from parley.llm.minmax_dedup import near_duplicates
from parley.llm.mixing import mix_documents
from parley.llm.packing import packed_pieces
from parley.llm.pii import personal_data
from parley.session import scratch_dir, stored

MIN_QUALITY = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score, learned from the ``labels`` table, is at least ``MIN_QUALITY``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(quality_score(model, F.col("text")) >= MIN_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    # Ids may be missing or repeat, so each row gets a number of its own, written once.
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    kept = near_duplicates(numbered, id_column="_row").where("kept").select("_row")
    return numbered.join(kept, "_row", "left_semi").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their text replaced by its kind in brackets."""
    masked = F.when(F.col("text").isNotNull(), personal_data(F.col("text"))["masked"])
    return docs.withColumns({"text": masked, "n_chars": F.length(masked).cast("long")}).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; one taken in part counts from half its words on."""
    taken = mix_documents(docs).where("size > 0") \
        .select("doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("times")).where("times > 0") \
        .groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("times").alias("times"))
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id"))) \
        .withColumn("pass_number", F.explode(F.sequence(F.lit(1), F.col("times")))).select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in windows of 2048 token ids."""
    return packed_pieces(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; stage results lie in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)

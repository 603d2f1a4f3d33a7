"""Rule-based quality verdicts that also weigh how a document's host does overall.

Each document is measured in one pass over its text, with Spark expressions
only. Failures are counted by host, each host's failure rate is shrunk towards
the typical rate by a beta prior fitted to all hosts, and a host whose shrunk
rate stays high takes its remaining documents with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import pin
from .words import has_word, words_of

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_FAILURE = 0.6


def measure(docs: DataFrame, text: Column, *keep: Column) -> DataFrame:
    """``keep`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    n_repeat_words counts the words that lie in a three-word window occurring at
    least twice. Windows are sorted by their hash, with their position beside it,
    so that equal ones are neighbours.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), has_word)
    rows = docs.select(
        *keep, words_of(text).alias("words"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"))
    names = [c for c in rows.columns if c not in ("words", "lines", "n_symbols")]
    rows = rows.select(
        *names, "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""CASE WHEN size(words) > 3 THEN sort_array(transform(sequence(0, size(words) - 3), i ->
            struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS hash, i AS place)))
            ELSE CAST(array() AS array<struct<hash:bigint,place:int>>) END""").alias("windows"))
    rows = rows.withColumn("twice", F.expr("""sort_array(filter(transform(windows, (w, i) ->
        CASE WHEN (i > 0 AND w.hash = windows[greatest(i - 1, 0)].hash)
            OR (i < size(windows) - 1 AND w.hash = windows[least(i + 1, size(windows) - 1)].hash)
        THEN w.place END), p -> p IS NOT NULL))"""))
    return rows.select(
        *names, "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.expr("""CASE WHEN size(twice) = 0 THEN 0L ELSE 3L + aggregate(transform(twice, (p, i) ->
            CASE WHEN i > 0 THEN least(3L, CAST(p - twice[i - 1] AS BIGINT)) ELSE 0L END), 0L, (n, x) -> n + x) END""").alias("n_repeat_words"))


def host_verdicts(measured: DataFrame, max_failure: float) -> DataFrame:
    """(host, n, failed, failure_rate, host_kept), the rate shrunk by an empirical beta prior.

    The prior has the mean and spread of the hosts' own rates (method of
    moments), so a host with few documents is judged mostly by its peers.
    """
    hosts = measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    rate = F.col("failed") / F.col("n")
    mean, spread = hosts.agg(F.avg(rate), F.var_samp(rate)).first()
    mean, spread = mean or 0.0, max(spread or 0.0, 1e-4)
    weight = max(2.0, mean * (1 - mean) / spread - 1)
    shrunk = (F.col("failed") + mean * weight) / (F.col("n") + weight)
    return hosts.withColumn("failure_rate", shrunk) \
        .select("host", "n", "failed", "failure_rate", (F.col("failure_rate") <= max_failure).alias("host_kept"))


def apply_rules(docs: DataFrame, *, min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT,
                max_host_failure: float = MAX_HOST_FAILURE, id_column: str = "doc_id", text_column: str = "text",
                host_column: str = "source") -> DataFrame:
    """Per row: id, the measures, base_failed, host_failure_rate and kept.

    A document fails when it has under ``min_words`` words or over
    ``max_repeat_percent`` percent of them in repeated windows; it is kept when
    neither it nor its host fails. Null and blank texts have no words and fail.
    Rows with a null host form one host; repeated rows each count.
    """
    measured = measure(docs, F.col(text_column), F.col(id_column).alias("id"), F.col(host_column).alias("host"))
    measured = pin(measured.withColumn("base_failed", (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))))
    hosts = host_verdicts(measured, max_host_failure).select(F.col("host").alias("of"), "failure_rate", "host_kept")
    return measured.join(hosts, F.col("host").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.col("host_kept")).alias("kept"),
        F.col("failure_rate").alias("host_failure_rate"))


def host_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdicts of all documents, with their source as host."""
    return apply_rules(spark.read.parquet(f"{root}/documents.parquet"))

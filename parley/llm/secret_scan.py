"""Find credentials in text: known notations first, then strings that look random.

A string looks random where the Shannon entropy of its characters is high for
the kind of characters it consists of. The entropy is taken in a window that
slides over the string, so a random stretch counts however much ordinary text is
attached to it. Everything is written in Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kind -> (pattern, its group whose length counts, least length).
NOTATIONS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}+", 0, 20),
    "hex": (r"[0-9a-f]{24,}+", 0, 24),
}
RANDOM = "entropy"
KINDS = (*NOTATIONS, RANDOM)

WINDOW = 20
# Whole runs of characters that keys and tokens are written in.
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}+"
# Character class -> least bits per character of some window; the first class that fits the whole string decides.
CLASSES = {r"[0-9A-Fa-f]+": 3.1, r"[A-Za-z]+": 4.1, r".+": 3.85}
# Strings that may look random but are no secrets: numbers, words joined by signs, UUIDs, and what a notation above lists.
ALLOWED = (
    r"[0-9+/_=-]+",
    r"[A-Za-z]?[a-z]*([+/_=-]+[A-Za-z]?[a-z]*)+",
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"[0-9a-f]{24,}",
    r"AKIA[A-Z0-9]{16,}",
)

_FIRST, _SLOTS = 43, 80  # characters of candidates lie from "+" (43) to "z" (122)
_STEP = 4_096  # window places scanned at a time, so that a very long string needs little memory
_BLOCK = 1_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _running_totals(numbers: Column) -> Column:
    """The sums of the first 1, 2, ... elements. Blocks keep the cost of appending low in long arrays."""
    def totals(array: Column) -> Column:
        return F.aggregate(array, F.array(F.lit(0)), lambda done, n: F.array_append(done, F.element_at(done, -1) + n))

    blocks = F.transform(F.sequence(F.lit(0), F.size(numbers) - 1, F.lit(_BLOCK)),
                         lambda at: totals(F.slice(numbers, at + 1, F.lit(_BLOCK))))
    return _let(blocks, lambda inner: _let(
        totals(F.transform(inner, lambda block: F.element_at(block, -1))),
        lambda before: F.flatten(F.transform(inner, lambda block, i: F.transform(
            F.slice(block, F.lit(2), F.size(block)), lambda total: total + before[i])))))


def _matches(text: Column, pattern: str, group: int, least: int, kind: int) -> Column:
    """Matches whose ``group`` has ``least`` characters: array of (start, kind, end, value), in code points."""
    expression = F.lit(pattern)
    found = F.regexp_extract_all(text, expression, F.lit(0))
    counted = F.regexp_extract_all(text, expression, F.lit(group))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string,counted:int>>")

    def place(values: Column) -> Column:
        between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
        ends = _running_totals(F.zip_with(between, values, lambda gap, value: F.length(gap) + F.length(value)))
        spans = F.zip_with(values, ends, lambda value, end: F.struct(
            (end - F.length(value)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), value.alias("value")))
        return F.zip_with(spans, counted, lambda span, part: F.struct(
            span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"),
            span["value"].alias("value"), F.length(part).alias("counted")))

    placed = F.when(F.rlike(text, expression), _let(found, place)).otherwise(none)
    return F.filter(placed, lambda span: span["counted"] >= least)


def _log_sum(count: Column) -> Column:
    """count * log2(count) for counts up to the window's length, looked up."""
    return F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])[count]


def peak_entropy(value: Column) -> Column:
    """The highest entropy, in bits per character, of any window of ``WINDOW`` characters of a candidate string.

    The scan keeps how often each character occurs in the window. Moving on by
    one place changes two of these counts, and the entropy by their terms alone.
    """
    def scan(codes: Column) -> Column:
        def move(state: Column, at: Column) -> Column:
            enters = codes[at]
            leaves = F.when(at >= WINDOW, codes[F.greatest(at - WINDOW, F.lit(0))]).otherwise(-1)
            more = state["counts"][enters]
            less = F.when(leaves >= 0, state["counts"][F.greatest(leaves, F.lit(0))]).otherwise(0)
            change = F.when(enters == leaves, 0.0).otherwise(
                _log_sum(more + 1) - _log_sum(more) + _log_sum(F.greatest(less - 1, F.lit(0))) - _log_sum(less))
            return F.struct(
                F.transform(state["counts"], lambda n, code: n + F.when(code == enters, 1).otherwise(0)
                            - F.when(code == leaves, 1).otherwise(0)).alias("counts"),
                (state["sum"] + change).alias("sum"),
                # Before this step the sum is that of a whole window from here on.
                F.when(at >= WINDOW, F.least(state["least"], state["sum"])).otherwise(state["least"]).alias("least"))

        start = F.struct(F.array_repeat(F.lit(0), _SLOTS).alias("counts"), F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, move,
                           lambda state: math.log2(WINDOW) - F.least(state["least"], state["sum"]) / WINDOW)

    places = F.sequence(F.lit(1), F.length(value) - WINDOW + 1, F.lit(_STEP))
    return F.array_max(F.transform(places, lambda at: _let(
        F.transform(F.split(F.substring(value, at, F.lit(_STEP + WINDOW - 1)), ""), lambda c: F.ascii(c) - _FIRST), scan)))


def _looks_random(value: Column, allowed: tuple[str, ...]) -> Column:
    needed = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES.items()):
        needed = F.when(F.rlike(value, F.lit(f"^(?:{pattern})$")), F.lit(bits)).otherwise(needed)
    suppressed = F.rlike(value, F.lit("^(?:" + "|".join(f"(?:{pattern})" for pattern in allowed) + ")$"))
    return F.when(suppressed, False).otherwise(peak_entropy(value) >= needed)


def secret_spans(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """array<struct<start, kind, end, value>> in order; ``kind`` is a place in ``KINDS``, offsets are code points.

    Null and empty texts have no spans. A random string within an assignment is
    listed beside the assignment. ``allowed`` holds patterns of whole strings
    that never count as random; known notations are listed all the same.
    """
    text = F.coalesce(text, F.lit(""))
    spans = [_matches(text, pattern, group, least, number)
             for number, (pattern, group, least) in enumerate(NOTATIONS.values())]
    candidates = _matches(text, CANDIDATE, 0, WINDOW, KINDS.index(RANDOM))
    spans.append(F.filter(candidates, lambda span: _looks_random(span["value"], allowed)))
    return F.transform(F.sort_array(F.concat(*spans)), lambda span: span.dropFields("counted"))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts, a digest and the list of secrets in every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("spans"))
    names = F.array(*map(F.lit, KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def count(number: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long")

    counts = [count(number).alias(f"n_{kind}") for number, kind in enumerate(NOTATIONS)]
    return found.select("doc_id", *counts,
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"] < len(NOTATIONS))), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))

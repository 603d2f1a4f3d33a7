"""Mix overlapping sources to token quotas with as little repetition as possible.

Documents are summed by membership pattern (the set of sources they belong to),
which leaves a small table. A min-cost flow routes each pattern's words to its
sources' quotas; using words a second or third time costs more than using fresh
ones, so repetition falls where sources are short. What the flow draws from a
pattern becomes whole passes over its documents and a seeded selection for the
rest, cut inside the last document so that the quota is met exactly.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import pin
from .words import words_of

PASS_COSTS = (0, 1, 3)  # of using a word for the first, second and third time
SLICES = 1_024  # per pattern; only the slice where the selection ends is ordered row by row


def capped_targets(sizes: dict, total: float | None = None, weights: tuple[int, ...] = (1, 2, 3),
                   most: float = 3.0) -> dict:
    """Shares of ``total`` by cycling ``weights`` over sources in code-point order (null last).

    A target stops at ``most`` times its source's size; the excess is shared anew
    by weight among the others until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = float(sum(sizes.values()) if total is None else total), list(order), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if share * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: share * weight[s] for s in open_}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
        open_ = [s for s in open_ if s not in full]
    return targets


def route(patterns: dict[tuple, int], quotas: dict, costs: tuple[int, ...] = PASS_COSTS) -> dict[tuple, int]:
    """Words to draw from each pattern: a min-cost flow by shortest augmenting paths.

    Arcs run from the start to every pattern (one arc a pass, each as wide as the
    pattern), on to the pattern's sources, and to the end as wide as each quota.
    A quota that its patterns cannot fill is filled as far as they go.
    """
    graph: dict = {}

    def arc(a, b, room: int, cost: int) -> None:
        forth, back = [b, room, cost, None], [a, 0, -cost, None]
        forth[3], back[3] = back, forth
        graph.setdefault(a, []).append(forth)
        graph.setdefault(b, []).append(back)

    passes = {}
    for pattern, size in patterns.items():
        for cost in costs:
            arc("start", ("pattern", pattern), size, cost)
        passes[pattern] = graph["start"][-len(costs):]
        for source in pattern:
            arc(("pattern", pattern), ("source", source), len(costs) * size, 0)
    for source, quota in quotas.items():
        arc(("source", source), "end", quota, 0)
    height = dict.fromkeys(graph, 0)
    while "start" in graph:
        near, came, queue, tie = {"start": 0}, {}, [(0, 0, "start")], 0
        while queue:
            far, _, node = heapq.heappop(queue)
            if far > near[node]:
                continue
            for step in graph[node]:
                reached = far + step[2] + height[node] - height[step[0]]
                if step[1] > 0 and reached < near.get(step[0], float("inf")):
                    near[step[0]], came[step[0]] = reached, step
                    tie += 1
                    heapq.heappush(queue, (reached, tie, step[0]))
        if "end" not in near:
            break
        longest = max(near.values())
        for node in height:
            height[node] += near.get(node, longest)
        path, node = [], "end"
        while node != "start":
            path.append(came[node])
            node = came[node][3][0]
        flow = min(step[1] for step in path)
        for step in path:
            step[1] -= flow
            step[3][1] += flow
    return {pattern: sum(step[3][1] for step in steps) for pattern, steps in passes.items()}


def draw_documents(sized: DataFrame, quotas: dict, seed: int = 0) -> DataFrame:
    """``sized[id, size, sources]`` with ``taken``: the words the mix takes of each row.

    ``quotas`` maps sources to words. A row is taken up to once per pass of
    ``PASS_COSTS``; at most one row per pattern is taken in part. Which rows are
    taken depends on id, text size and ``seed`` only. Rows without sources or
    words give nothing. The table of patterns is small and planned on the driver.
    """
    spark = sized.sparkSession
    rows = sized.withColumns({
        "pattern": F.to_json(F.struct(F.array_sort(F.array_distinct("sources")).alias("s")), {"ignoreNullFields": "false"}),
        "draw": F.xxhash64("id", "size", F.lit(seed))})
    rows = rows.withColumn("slice", F.pmod(F.col("draw"), F.lit(SLICES)).cast("int"))
    sums = rows.groupBy("pattern", "slice").agg(F.sum("size").alias("words"))
    names = {r.pattern: tuple(json.loads(r.pattern).get("s") or ()) for r in sums.select("pattern").distinct().collect()}
    totals = {r.pattern: r.words for r in sums.groupBy("pattern").agg(F.sum("words").alias("words")).collect()}
    drawn = route({names[p]: n for p, n in totals.items() if n}, {s: round(q) for s, q in quotas.items()})
    plan = [(p, *divmod(drawn.get(names[p], 0), n)) if n else (p, 0, 0) for p, n in totals.items()]
    plan = spark.createDataFrame(plan, "pattern string, passes long, rest long")

    before = Window.partitionBy("pattern").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sums.join(F.broadcast(plan), "pattern") \
        .withColumn("room", F.col("rest") - F.coalesce(F.sum("words").over(before), F.lit(0)))
    rows = rows.join(slices.select("pattern", "slice", "words", "passes", "room"), ["pattern", "slice"])
    columns = [c for c in sized.columns]
    ends = (F.col("room") > 0) & (F.col("room") < F.col("words"))
    earlier = Window.partitionBy("pattern", "slice").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    cut = rows.where(ends).withColumn("left", F.col("room") - F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    cut = cut.withColumn("more", F.greatest(F.lit(0), F.least("size", "left")))
    full = rows.where(~ends).withColumn("more", F.when(F.col("room") >= F.col("words"), F.col("size")).otherwise(0))
    taken = (F.col("passes") * F.col("size") + F.col("more")).cast("long").alias("taken")
    return full.select(*columns, taken).unionByName(cut.select(*columns, taken))


def mix_documents(docs: DataFrame, *, weights: tuple[int, ...] = (1, 2, 3), seed: int = 0, id_column: str = "doc_id",
                  text_column: str = "text", source_column: str = "source") -> DataFrame:
    """(id, size, source_size, target, taken) per row of ``docs``, mixed by source weight.

    ``size`` counts words (null text: 0). A null source is a source of its own.
    Repeated rows are drawn alike.
    """
    sized = pin(docs.select(F.col(id_column).alias("id"), F.size(words_of(F.col(text_column))).cast("long").alias("size"),
                            F.col(source_column).alias("source")))
    sizes = {r.source: r.words for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets = capped_targets(sizes, weights=weights)
    named = {s: "" if s is None else f"={s}" for s in sizes}  # a name for null that no source can have
    mixed = draw_documents(
        sized.withColumn("sources", F.array(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))),
        {named[s]: t for s, t in targets.items()}, seed)
    report = docs.sparkSession.createDataFrame(
        [(s, sizes[s], float(targets[s])) for s in sizes], "of string, source_size long, target double")
    return mixed.join(F.broadcast(report), F.col("source").eqNullSafe(F.col("of"))) \
        .select(F.col("id").alias(id_column), "size", "source_size", "target", "taken")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mix_documents(spark.read.parquet(f"{root}/documents.parquet"))

"""Mix overlapping sources to target sizes by minimum-cost flow.

Documents with the same set of sources form a pattern.  Each pattern offers its
words once at no cost, a second time at a cost of one, and so on, so a flow from
patterns to sources fills the targets with as little repetition as can be.  Only
the patterns and sources, whose number doesn't grow with the documents, take
part in the flow.  Its amounts then become documents in a seeded random order.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradedocs.session import stash

#: Parts of a pattern's random order that are summed apart, so that no task sorts a whole source.
PARTS = 4096


def fair_targets(sizes: dict[str | None, int], weights: list[float], total: float, most: float) -> dict[str | None, float]:
    """Share ``total`` among sources by weight, none above ``most`` times its size.

    Weights repeat over the sources in code point order, null last.  What a full
    source can't take is shared again by weight until no source is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    while open_ := [s for s in names if s not in targets]:
        left = max(0.0, total - sum(targets.values()))
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s: most * sizes[s] for s in open_ if share[s] > most * sizes[s]}
        targets.update(full or share)
    return targets


def route(capacity: dict[str, int], members: dict[str, list], quota: dict, passes: int) -> dict[str, dict]:
    """Words that each pattern gives to each of its sources, with the fewest repeats.

    All flow that passes through documents for the n-th time costs the same, so the
    cheapest flow comes from opening one pass after the other and augmenting each to
    its maximum.
    """
    flow: dict[str, dict] = {p: defaultdict(int) for p in capacity}
    need = {s: round(q) for s, q in quota.items()}
    users = defaultdict(list)
    for p, sources in members.items():
        for s in sources:
            users[s].append(p)
    for _ in range(passes):
        spare = dict(capacity)
        for start in capacity:
            while spare[start] > 0:
                came, queue, end = {("p", start): None}, deque([("p", start)]), None
                while queue and end is None:
                    kind, node = queue.popleft()
                    steps = (("s", s) for s in members[node]) if kind == "p" else (("p", p) for p in users[node] if flow[p][node] > 0)
                    for step in steps:
                        if step not in came:
                            came[step] = (kind, node)
                            queue.append(step)
                            if step[0] == "s" and need[step[1]] > 0:
                                end = step
                                break
                if end is None:
                    break
                path = [end]
                while came[path[-1]]:
                    path.append(came[path[-1]])
                path.reverse()
                back = [flow[b[1]][a[1]] for a, b in zip(path, path[1:]) if a[0] == "s"]
                amount = min(spare[start], need[end[1]], *back)
                for a, b in zip(path, path[1:]):
                    if a[0] == "p":
                        flow[a[1]][b[1]] += amount
                    else:
                        flow[b[1]][a[1]] -= amount
                spare[start] -= amount
                need[end[1]] -= amount
    return flow


def mix_sources(
    docs: DataFrame, weights: list[float], share: float, passes: int = 2, seed: int = 0,
    doc_id: str = "doc_id", size: str = "size", sources: str = "sources",
) -> DataFrame:
    """How often the mix takes each document, and for which of its sources.

    ``docs`` has a unique ``doc_id``, a size in words (null counts as 0) and an array
    of sources, which may hold null.  The mix has ``share`` times all words.
    Documents of size 0 are never taken, and the same rows and seed give the same
    mix however they are partitioned.  An empty table gives no rows.

    Columns: doc_id, size, sources, source_size and target (of the first source),
    taken (words, repeats counted), taken_for (the source that each copy counts for).
    """
    spark = docs.sparkSession
    label = F.transform(F.array_sort(F.array_distinct(sources)), lambda s: F.coalesce(F.concat(F.lit("="), s), F.lit("-")))
    rows = stash(
        spark,
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"),
            F.col(sources).alias("sources"),
            F.array_join(label, "\n").alias("pattern"),
            F.xxhash64(F.lit(seed), doc_id).alias("order"),
        ),
        "mix",
    )
    patterns = rows.groupBy("pattern").agg(F.sum("size").alias("size"), F.first("sources").alias("sources")).collect()
    capacity = {r.pattern: r.size for r in patterns}
    members = {r.pattern: list(dict.fromkeys(r.sources)) for r in patterns}
    sizes: dict[str | None, int] = defaultdict(int)
    for p, own in members.items():
        for s in own:
            sizes[s] += capacity[p]
    targets = fair_targets(sizes, weights, share * sum(capacity.values()), passes)
    flow = route(capacity, members, targets, passes)

    plan = []
    for p, own in members.items():
        reached, bounds = 0, []
        for s in own:
            if flow[p][s]:
                reached += flow[p][s]
                bounds.append((reached, s))
        plan.append((p, capacity[p], bounds, sizes[own[0]], float(targets[own[0]])))
    plan_df = spark.createDataFrame(
        plan, "pattern string, pattern_size long, bounds array<struct<upto:long,source:string>>, source_size long, target double"
    )

    # place of each document in its pattern's random order: whole parts before it, then rows of its own part
    part = F.pmod(F.shiftright("order", 20), F.lit(PARTS)).alias("part")
    placed = rows.select("*", part)
    parts = placed.groupBy("pattern", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("pattern").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("pattern", "part").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("pattern", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("before"))
    placed = placed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(parts, ["pattern", "part"])
    copies = F.transform(
        F.sequence(F.lit(0), F.lit(passes - 1)),
        lambda n: F.get(
            F.filter("bounds", lambda b: b["upto"] > F.col("before") + F.col("inside") + n * F.col("pattern_size")), 0
        ),
    )
    return (
        placed.join(plan_df, "pattern")
        .withColumn("copies", F.filter(copies, lambda c: c.isNotNull() & (F.col("size") > 0)))
        .select(
            "doc_id", "size", "sources", "source_size", "target",
            (F.size("copies") * F.col("size")).alias("taken"),
            F.transform("copies", lambda c: c["source"]).alias("taken_for"),
        )
    )

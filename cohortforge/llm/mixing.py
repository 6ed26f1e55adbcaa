"""Mixing sources to target weights by a budget that flows down a tree.

The tree's levels are, say, domain, language and source.  Each node hands its
token budget to its children by weight.  A child that cannot use its share,
because its documents would be repeated too often, leaves the rest to its
siblings; only what a whole subtree cannot use goes back to the level above.
Each leaf then takes whole epochs of its documents and, of one more epoch in
seeded order, the prefix that fits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.llm.columns import staged

#: Documents of a leaf that are put in order at a time.
BUCKET_ROWS = 1_000


def share_budget(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Split each parent's budget over its children, by weight and up to their capacity.

    `nodes` has the parent's columns, weight, capacity and budget (that of the
    parent); the result's budget is the child's own.  In the order of capacity
    per weight, a child is full if it can't use more than its share of what the
    full ones before it have left; the others divide the remainder by weight.
    """
    children = Window.partitionBy(*(parent or [F.lit(1)]))
    order = children.orderBy(F.col("capacity") / F.col("weight"), "weight", "capacity")
    used = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    marked = nodes.withColumn("full", F.col("capacity") * weights <= F.col("weight") * (F.col("budget") - used))
    rest = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(children), F.lit(0.0))
    open_weights = F.sum(F.when(~F.col("full"), F.col("weight"))).over(children)
    return marked.withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(
        F.col("weight") * rest / open_weights)).drop("full")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: dict[str, dict[str, float]],
                 budget: float, max_epochs: float) -> DataFrame:
    """`leaves` (the levels' columns and tokens) plus budget, the tokens each leaf is to give.

    weights names, for every level, the weight of its values; others weigh 1.
    Values of weight 0 are left out, with all below them.
    """
    def weight(level: str) -> Column:
        known = [F.when(F.col(level) == name, F.lit(float(w))) for name, w in weights.get(level, {}).items()]
        return F.coalesce(*known, F.lit(1.0))

    for level in levels:
        leaves = leaves.filter(weight(level) > 0)
    above = None
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[:depth - 1])
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * float(max_epochs)).alias("capacity")).withColumn(
            "weight", weight(levels[depth - 1]))
        nodes = nodes.join(above, parent) if above is not None else nodes.withColumn("budget", F.lit(float(budget)))
        above = share_budget(nodes, parent).select(*path, "budget")
    return leaves.join(above, list(levels))


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], share: float,
        count_tokens: Callable[[DataFrame, list[str]], DataFrame], max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """`docs` in the proportions of `weights`: every row as often as it is drawn.

    levels maps the tree's level names, from the top, to expressions over
    `docs`; nulls count as an empty name.  count_tokens gets a table with text
    and the names of the columns to keep, and adds tokens to them.  The budget
    is `share` of all tokens, and no row is drawn more than max_epochs times, rounded up.  The order of an
    epoch follows from the seed, doc_id and text alone.  Repeated rows are drawn
    together.  Leaves without tokens are kept whole, once.  Adds the column
    epoch (0 for the first draw), replacing one of that name.
    """
    path = [f"\u0001{name}" for name in levels]
    placed = docs.select(*[c for c in docs.columns if c != "epoch"],
                         *[F.coalesce(e.cast("string"), F.lit("")).alias(p) for p, e in zip(path, levels.values())],
                         F.xxhash64("doc_id", "text").alias("\u0001row"))
    sizes = staged(count_tokens(placed.select(*path, "\u0001row", "text"), [*path, "\u0001row"]).withColumn(
        "tokens", F.col("tokens").cast("double")), "mix-sizes")
    leaves = staged(sizes.groupBy(*path).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows")), "mix-leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0.0
    named = {f"\u0001{k}": v for k, v in weights.items()}
    plan = staged(leaf_budgets(leaves, path, named, share * total, max_epochs).select(
        *path, "rows", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(
            F.lit(1)).cast("int").alias("\u0001epochs"),
        F.when(F.col("tokens") > 0, F.col("budget") % F.col("tokens")).otherwise(F.lit(0.0)).alias("rest")), "mix-plan")

    # The last epoch's order is that of a hash in [0, 1).  A leaf's rows are summed in ranges of it, and only
    # the range where the budget ends is looked at row by row, so a hot leaf is never sorted in one task.
    place = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "\u0001epochs", "\u0001row"), 11) / float(1 << 53))
    drawn = sizes.join(plan, path).withColumn("place", place).withColumn(
        "range", F.floor(F.col("place") * F.ceil(F.col("rows") / BUCKET_ROWS)))
    up_to = lambda by, at: Window.partitionBy(*by).orderBy(at).rangeBetween(Window.unboundedPreceding, 0)
    ranges = drawn.groupBy(*path, "range", "rest").agg(F.sum("tokens").alias("size")).withColumn(
        "end", F.sum("size").over(up_to(path, "range")))
    border = ranges.filter("end > rest and end - size <= rest").select(*path, "range", (F.col("end") - F.col("size")).alias("before"))
    inside = drawn.join(border, [*path, "range"]).withColumn(
        "end", F.col("before") + F.sum("tokens").over(up_to([*path, "range"], "place")))
    limits = inside.groupBy(*path).agg(F.min(F.when(F.col("end") > F.col("rest"), F.col("place"))).alias("limit"))
    # These names meet the input's columns, which may be called the same.
    plan = staged(plan.join(limits, path, "left").select(
        *path, "\u0001epochs", F.col("limit").alias("\u0001limit")), "mix-limits")
    draws = F.col("\u0001epochs") + F.coalesce(place < F.col("\u0001limit"), F.lit(False)).cast("int")
    return placed.join(plan, path).select(
        *[c for c in docs.columns if c != "epoch"],
        F.explode(F.when(draws > 0, F.sequence(F.lit(0), draws - 1)).otherwise(F.array().cast("array<int>"))).alias("epoch"))

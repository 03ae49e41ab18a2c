"""Mixing a corpus to target weights along a tree, for example domain, language, source.

A token budget flows from the root to the leaves. At each node the children
share it by weight; what a child cannot use, because its documents run out,
goes to its siblings first, and only what all of them together cannot use is
left to the siblings of their parent. Each leaf then takes a prefix of its
tokens from a sequence of epochs: every epoch is all its documents in a new
seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from occuflow.session import materialize

CHUNKS = 4096  # parts of an epoch's order whose token sums locate the end of the prefix


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    """The weight of a node among its siblings; 1 where none is given."""
    weight = F.lit(1.0)
    for value, own in weights.get(level, {}).items():
        weight = F.when(F.col(level) == value, float(own)).otherwise(weight)
    return weight


def allocate(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float) -> DataFrame:
    """Divide ``budget`` tokens among the leaves: their columns and ``target``.

    ``leaves`` has one row per leaf with its ``capacity``. Filling works like
    water in linked vessels: children are taken in the order in which they run
    out, so one pass over sorted siblings settles who is full and who shares
    the rest by weight.
    """
    above = F.lit(float(budget))
    allocated = None
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[: depth - 1])
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("room")).withColumn("weight", _weight(levels[depth - 1], weights))
        nodes = nodes.withColumn("above", above) if allocated is None else nodes.join(allocated.withColumnRenamed("target", "above"), parent)
        siblings = Window.partitionBy(*(parent or [F.lit(0)]))
        in_turn = siblings.orderBy(F.col("room") / F.col("weight"), levels[depth - 1])
        before = F.coalesce(F.sum("room").over(in_turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        sharing = F.sum("weight").over(in_turn.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("full", before + F.col("room") / F.col("weight") * sharing <= F.col("above"))
        full_room = F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(siblings)
        open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
        share = (F.col("above") - full_room) * F.col("weight") / open_weight
        allocated = nodes.select(*path, F.when(F.col("full"), F.col("room")).otherwise(share).alias("target"))
    return allocated


def _place(epoch: Column, seed: int) -> Column:
    """Where a document stands in an epoch's order."""
    return F.xxhash64(F.lit(seed), epoch, F.col("mix_id"))


def _prefix_ends(sized: DataFrame, leaves: DataFrame, levels: Sequence[str], seed: int) -> DataFrame:
    """Per leaf the place of the last document of the prefix in its unfinished epoch.

    Token sums of ``CHUNKS`` parts of the order say in which part the prefix
    ends; only that part's documents are put in order.
    """
    chunk = F.shiftrightunsigned(_place(F.col("epochs"), seed), 52)
    placed = sized.join(leaves, list(levels)).where("rest > 0").withColumn("place", _place(F.col("epochs"), seed)).withColumn("chunk", chunk)
    sums = placed.groupBy(*levels, "chunk", "rest").agg(F.sum("tokens").alias("held"))
    # Places are signed, so the chunks with the top bit come first.
    in_order = Window.partitionBy(*levels).orderBy(F.pmod(F.col("chunk") + CHUNKS // 2, F.lit(CHUNKS)))
    sums = sums.withColumn("before", F.sum("held").over(in_order) - F.col("held"))
    last = sums.where("before < rest and before + held >= rest").select(*levels, "chunk", "before")
    within = Window.partitionBy(*levels).orderBy("place", "mix_id")
    return (
        placed.join(last, [*levels, "chunk"])
        .withColumn("start", F.col("before") + F.sum("tokens").over(within) - F.col("tokens"))
        .where("start < rest")
        .groupBy(*levels)
        .agg(F.max("place").alias("end"))
    )


def mix(
    documents: DataFrame,
    levels: Mapping[str, str],
    tokens: Column,
    weights: Mapping[str, Mapping[str, float]],
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Select documents so that the token shares of the tree's nodes follow their weights.

    ``levels`` names the levels from the top with the SQL expression that gives
    a document's node; ``weights`` gives the weight of a value among its siblings,
    1 where it is missing. The budget is ``budget_share`` of the corpus's
    tokens, and no document is used more than ``max_epochs`` times. Returns the
    documents with ``epoch`` (from 1); a document comes once for every epoch
    that selects it. The last document of a prefix is taken whole, so a leaf
    exceeds its target by less than one document.

    A null node value counts as the value ``(none)``. Documents without tokens
    take part in their leaf's epochs like others, but a leaf without any token
    is left out. Rows with equal ids go together. A column named ``epoch`` is
    replaced. An empty table gives an empty result.
    """
    names = [f"mix_{name}" for name in levels]
    weights = {f"mix_{name}": own for name, own in weights.items()}
    nodes = {f"mix_{name}": F.coalesce(F.expr(value).cast("string"), F.lit("(none)")) for name, value in levels.items()}
    placed = documents.withColumns({**nodes, "mix_id": F.col(id_column)})
    sized = materialize(placed.select(*names, "mix_id", F.coalesce(tokens, F.lit(0)).alias("tokens")), "mix_sizes")
    held = sized.groupBy(*names).agg(F.sum("tokens").cast("double").alias("held")).where("held > 0")
    leaves = held.withColumn("capacity", F.col("held") * max_epochs)
    total = held.agg(F.sum("held")).first()[0] or 0.0
    epochs = F.least(F.floor(F.col("target") / F.col("held") + 1e-9), F.lit(max_epochs))
    plan = materialize(
        allocate(leaves, names, weights, total * budget_share)
        .join(held, names)
        .withColumn("epochs", epochs)
        .select(*names, "epochs", F.greatest(F.col("target") - F.col("epochs") * F.col("held"), F.lit(0.0)).alias("rest"))
        .withColumn("rest", F.when(F.col("epochs") == max_epochs, 0.0).otherwise(F.floor("rest"))),
        "mix_plan",
    )
    ends = _prefix_ends(sized, plan, names, seed)
    bounds = plan.join(ends, names, "left").select(*names, F.struct("epochs", "end").alias("mix_plan"))
    full = F.col("mix_plan.epochs")
    in_part = _place(full, seed) <= F.col("mix_plan.end")
    uses = F.sequence(F.lit(1).cast("long"), full + F.when(in_part, 1).otherwise(0))
    return (
        placed.join(materialize(bounds, "mix_bounds"), names)
        .where((full > 0) | in_part)
        .withColumn("epoch", F.explode(uses))
        .drop(*names, "mix_id", "mix_plan")
    )

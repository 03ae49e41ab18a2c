"""Decision lists of threshold rules, learned by sequential covering.

A rule is a conjunction of thresholds on numeric columns that describes rows to
reject. Rules are learned one after the other. For each, one rule grows from
every column and side, condition by condition, on two thirds of the labelled
rows; all their beginnings are tested on all labelled rows, and the strongest
that passes enters the list. It covers its rows, so the next rule only sees the
rest. The result reads as text and turns into one ordered Spark conditional
expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occuflow.session import materialize

CUTS = 40  # candidate thresholds of each column


@dataclass(frozen=True)
class Condition:
    """``column`` above or at most ``threshold``."""

    column: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.column} {'>' if self.above else '<='} {self.threshold:.6g}"

    def expression(self) -> Column:
        column = F.col(self.column)
        return column > self.threshold if self.above else column <= self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules; a row is rejected by the first rule whose conditions all hold."""

    rules: list[list[Condition]] = field(default_factory=list)

    def __str__(self) -> str:
        return "\n".join([*(f"reject if {' and '.join(map(str, rule))}" for rule in self.rules), "else keep"])

    def rule_number(self) -> Column:
        """The number of the deciding rule, from 1; null for rows that no rule rejects."""
        decided = F.lit(None).cast("int")
        for number, rule in reversed(list(enumerate(self.rules, 1))):
            decided = F.when(_all(rule), number).otherwise(decided)
        return decided

    def keeps(self) -> Column:
        return self.rule_number().isNull()


def _all(rule: list[Condition]) -> Column:
    holds = F.lit(True)
    for condition in rule:
        holds = holds & F.coalesce(condition.expression(), F.lit(False))
    return holds


def _covered(rows: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Each row once for every rule whose conditions it meets, with the rule's place in ``rules``."""
    return rows.withColumn("rule", F.explode(F.array_compact(F.array(*[F.when(_all(rule), i) for i, rule in enumerate(rules)]))))


def _histograms(rows: DataFrame, columns: list[str], rules: list[list[Condition]]) -> dict[tuple[int, int, int], tuple[int, int]]:
    """For each rule, column and interval between thresholds: how many of the rule's rows to reject and to keep lie there."""
    places = F.explode(F.arrays_zip(F.array(*[F.lit(i) for i in range(len(columns))]).alias("column"), F.col("places").alias("place")))
    counts = (
        _covered(rows, rules).select("reject", "rule", places.alias("at"))
        .groupBy("rule", "at.column", "at.place")
        .agg(F.sum(F.col("reject").cast("long")).alias("bad"), F.count("*").alias("n"))
    )
    return {(r["rule"], r["column"], r["place"]): (r["bad"], r["n"] - r["bad"]) for r in counts.collect()}


def _next_conditions(
    rows: DataFrame, columns: list[str], cuts: dict[str, list[float]], rules: list[list[Condition]]
) -> list[list[tuple[float, Condition, bool]]]:
    """For each rule the best further condition on every column and side: information gain, condition, whether only rows to reject are left."""
    found = _histograms(rows, columns, rules)
    choices: list[list[tuple[float, Condition, bool]]] = []
    for rule in range(len(rules)):
        choices.append([])
        for i, column in enumerate(columns):
            # Place -1 holds the null values, which meet no condition.
            counts = {place: n for (r, c, place), n in found.items() if (r, c) == (rule, i)}
            all_bad, all_good = (sum(n[k] for n in counts.values()) for k in (0, 1))
            if not all_bad or not all_good:
                continue
            null_bad, null_good = counts.get(-1, (0, 0))
            best: dict[bool, tuple[float, Condition, bool]] = {}
            low_bad = low_good = 0
            for place, threshold in enumerate(cuts[column]):
                b, g = counts.get(place, (0, 0))
                low_bad, low_good = low_bad + b, low_good + g
                for above, b, g in ((False, low_bad, low_good), (True, all_bad - null_bad - low_bad, all_good - null_good - low_good)):
                    gain = b * (math.log2(b / (b + g)) - math.log2(all_bad / (all_bad + all_good))) if b else 0.0
                    if gain > (best[above][0] if above in best else 1e-9):
                        best[above] = gain, Condition(column, above, threshold), g == 0
            choices[-1] += best.values()
    return choices


def _grown(rows: DataFrame, columns: list[str], cuts: dict[str, list[float]], max_conditions: int) -> list[list[Condition]]:
    """The rules that start with each column and side and grow by the best condition, with all their beginnings."""
    grown: list[list[Condition]] = []
    growing: list[list[Condition]] = [[]]
    while growing and len(growing[0]) < max_conditions:
        longer = []
        for rule, choices in zip(growing, _next_conditions(rows, columns, cuts, growing), strict=True):
            for _, condition, pure in choices if not rule else sorted(choices, key=lambda c: -c[0])[:1]:
                grown.append([*rule, condition])
                if not pure:
                    longer.append(grown[-1])
        growing = longer
    return grown


def _bits_saved(right: int, wrong: int, bad: int, good: int) -> float:
    """How much shorter the labels of a rule's rows become when told by the rule's precision, not by the share of all rows."""
    told = lambda n, among, all_n: n * math.log2(n / among * (bad + good) / all_n) if n else 0.0
    return told(right, right + wrong, bad) + told(wrong, right + wrong, good)


def _strongest(rows: DataFrame, rules: list[list[Condition]], choices: int, min_precision: float, max_chance: float) -> list[Condition] | None:
    """The rule that saves most bits beyond those that state it, of those that are precise and not found by chance."""
    reject = F.sum(F.col("reject").cast("long"))
    # The empty rule covers all rows.
    found = _covered(rows, [*rules, []]).groupBy("rule").agg(reject.alias("bad"), F.count("*").alias("n")).collect()
    counts = {r["rule"]: (r["bad"], r["n"] - r["bad"]) for r in found}
    bad, good = counts.pop(len(rules), (0, 0))
    # Stating a condition picks one of all possible ones; this also pays for having searched among them.
    worth = {
        i: _bits_saved(right, wrong, bad, good) - len(rules[i]) * math.log2(choices)
        for i, (right, wrong) in counts.items()
        if right and right >= min_precision * (right + wrong) and right * good > wrong * bad
    }
    best = max(worth, key=lambda i: (worth[i], -i), default=None)
    return rules[best] if best is not None and worth[best] >= -math.log2(max_chance) else None


def learn_decision_list(
    labelled: DataFrame,
    columns: list[str],
    reject: str = "reject",
    min_precision: float = 0.95,
    max_chance: float = 0.01,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn from ``labelled``: numeric ``columns`` and a boolean column that is true for rows to reject.

    A rule enters the list only if at least ``min_precision`` of the labelled
    rows it rejects were labelled so, and if a search among as many rules would
    find one like it in labels without a pattern with a probability of at most
    ``max_chance``. So a few rows suffice where rows to reject are rare and the
    rule is simple. Learning goes on until no further rule passes, so the list is
    as long as the labels need; ``max_conditions`` keeps each rule readable, and
    rows that need a longer one stay. All labelled rows take part; rows with a null label do not,
    and a null value meets no condition. Without labels of both kinds the list
    is empty and keeps everything.
    """
    known = labelled.where(F.col(reject).isNotNull()).select(F.col(reject).cast("boolean").alias("reject"), *[F.col(c).cast("double").alias(c) for c in columns])
    shares = [(i + 0.5) / CUTS for i in range(CUTS)]
    of_bad = known.where("reject").agg(*[F.percentile_approx(c, shares, 1000).alias(c) for c in columns]).first()
    of_all = known.agg(*[F.percentile_approx(c, shares, 1000).alias(c) for c in columns]).first()
    # Halfway between two seen values, so that a rule leaves room to what lies nearer to the other side.
    seen = {c: sorted({*(of_bad[c] or []), *(of_all[c] or [])}) for c in columns}
    cuts = {c: [(low + high) / 2 for low, high in pairwise(seen[c])] or seen[c] for c in columns}
    place = lambda c: F.when(F.col(c).isNull(), -1).otherwise(F.size(F.filter(F.array(*map(F.lit, cuts[c])), lambda t: F.col(c) > t)))
    if not all(cuts.values()):
        return DecisionList()
    rows = materialize(
        known.withColumn("places", F.array(*[place(c) for c in columns])).withColumn("grows", F.pmod(F.xxhash64(*columns), F.lit(3)) > 0),
        "labelled_statistics",
    )
    choices = 2 * sum(map(len, cuts.values()))
    rules: list[list[Condition]] = []
    while True:  # every rule covers labelled rows, so this ends
        rest = rows.where(DecisionList(rules).keeps())
        grown = _grown(rest.where("grows"), columns, cuts, max_conditions)
        rule = _strongest(rest, grown, choices, min_precision, max_chance) if grown else None
        if rule is None:
            break
        rules.append(rule)
    return DecisionList(rules)

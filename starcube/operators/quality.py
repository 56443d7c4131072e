"""Data-quality rules for star-schema tables: keys, uniqueness, nulls, lengths, foreign keys.

Parquet enforces none of the constraints a relational warehouse would, so a
load runs these rules before publishing its facts and reports the count of
violations of each (it does not fail on them).

A table is read once for all its rules: one aggregate groups its rows by every
key that a rule is about and counts nulls and long texts on the way. Repeated
ids collapse before the shuffle. For foreign keys, the dimensions' ids join the
groups, so an id without a member shows without a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableRules:
    """The rules of one table.

    ``primary_key``: id column; ``natural_key``: columns that must be unique
    together; ``max_lengths``: column -> largest allowed length in code
    points, reported as rule ``length_<n>``; ``foreign_keys``: rule name ->
    (fact column, dimension DataFrame, dimension id column).
    """

    name: str
    df: DataFrame
    primary_key: str
    natural_key: Sequence[str] = ()
    not_null: bool = True
    max_lengths: dict[str, int] = field(default_factory=dict)
    foreign_keys: dict[str, tuple[str, DataFrame, str]] = field(default_factory=dict)


def table_checks(rules: TableRules) -> DataFrame:
    """(table_name, rule, violations) for every rule of a table, in rule order."""
    df, n = rules.df, F.col("__n")
    any_null, too_long = F.lit(False), {}
    for c in df.columns if rules.not_null else ():
        any_null = any_null | F.col(f"`{c}`").isNull()
    for c, limit in rules.max_lengths.items():
        # char_length counts code points, as a VARCHAR(n) limit does.
        too_long[f"length_{limit}"] = F.count_if(F.char_length(c) > limit)

    # Each key is one grouping of the same pass; the one without columns counts over all rows.
    keys = {"pk_unique": [rules.primary_key]}
    if rules.natural_key:
        keys["nk_unique"] = list(rules.natural_key)
    keys |= {rule: [column] for rule, (column, _, _) in rules.foreign_keys.items()}
    columns = list(dict.fromkeys(c for key in keys.values() for c in key))
    groupings = [[], *([*key] for key in keys.values())]
    totals = {"not_null": F.count_if(any_null), **too_long}
    counted = df.groupingSets([[F.col(c) for c in g] for g in groupings], *columns).agg(
        F.grouping_id(*columns).alias("__grouping"), F.count(F.lit(1)).alias("__n"), *(total.alias(name) for name, total in totals.items())
    )
    number = lambda key: sum(1 << i for i, c in enumerate(reversed(columns)) if c not in key)

    if rules.foreign_keys:
        counted = counted.withColumn("__held", F.lit(False))
        for rule, (column, dim, dim_id) in rules.foreign_keys.items():
            marks = {"__grouping": F.lit(number([column])), "__n": F.lit(0), "__held": F.lit(True)}
            members = dim.where(F.col(dim_id).isNotNull()).select(F.col(dim_id).alias(column)).withColumns(marks)
            counted = counted.unionByName(members, allowMissingColumns=True)
        sums = (F.sum(c).alias(c) for c in ("__n", *totals))
        counted = counted.groupBy("__grouping", *columns).agg(F.max("__held").alias("__held"), *sums)

    def violations(rule: str) -> Column:
        if rule in totals:
            return F.sum(F.when(F.col("__grouping") == number([]), F.col(rule)))
        here = F.col("__grouping") == number(keys[rule])
        return F.sum(F.when(here & ~F.col("__held"), n)) if rule in rules.foreign_keys else F.count_if(here & (n > 1))

    order = [r for r in ("pk_unique", "nk_unique") if r in keys] + ["not_null"] * rules.not_null + [*too_long, *rules.foreign_keys]
    row = counted.agg(*(F.coalesce(violations(r), F.lit(0)).cast("bigint").alias(r) for r in order))
    return row.select(F.lit(rules.name).alias("table_name"), F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in order))).alias("r")).select("table_name", "r.*")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames of one schema, pairing them as a balanced tree.

    Each union call analyses the plan it builds, so chaining n frames one by
    one costs O(n^2) analysis; pairing them costs O(n log n). Row order
    follows ``frames``.
    """
    level = list(frames)
    while len(level) > 1:
        level = [level[i].unionByName(level[i + 1]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
    return level[0]


def check_constraints(tables: Sequence[TableRules]) -> DataFrame:
    """(table_name, rule, violations) for every rule of every table, in rule order."""
    return union_all([table_checks(t) for t in tables])

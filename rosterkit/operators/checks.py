"""Constraint checks that return their violations as rows.

Each check is a set-based job: NULL and length rules are one aggregate pass
with a conditional count per column; key rules group by the key (partial
aggregation first, so a repeated key costs one row per task); reference rules
reduce the child to its distinct keys before the anti join, so a key held by
millions of child rows crosses the shuffle once per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.spec import TableSpec


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, null_count) for every listed column, zeros included."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, null_count)").select(
        F.lit(table).alias("table_name"), "column_name", F.col("null_count").cast("long")
    )


def check_not_null(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]) -> DataFrame:
    """NULL counts of every required column of every table."""
    return _union_all([null_counts(tables[s.name], s.name, s.required) for s in specs])


def key_repeats(df: DataFrame, table: str, key: str) -> DataFrame:
    """(table_name, key_value, row_count) per key value that is NULL or repeated."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counts.where(F.col(key).isNull() | (F.col("row_count") > 1))
    return bad.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), "row_count")


def check_primary_key(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]) -> DataFrame:
    return _union_all([key_repeats(tables[s.name], s.name, s.primary_key) for s in specs])


def name_repeats(df: DataFrame, table: str, column: str) -> DataFrame:
    """(table_name, name, row_count) per non-NULL value held by more than one row."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("row_count") > 1).select(
        F.lit(table).alias("table_name"), F.col(column).alias("name"), "row_count"
    )


def check_unique(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]) -> DataFrame:
    return _union_all([name_repeats(tables[s.name], s.name, c) for s in specs for c in s.unique])


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """(value, row_count) of non-NULL child keys with no parent row.

    The child is reduced to one row per key before the anti join.
    """
    keys = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    parents = parent.select(F.col(parent_column).alias(column)).distinct()
    return keys.join(parents, column, "left_anti")


def check_foreign_key(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]) -> DataFrame:
    """(child_table, column_name, key_value, row_count) per orphaned reference."""
    frames = []
    for s in specs:
        for col, parent, pcol in s.foreign_keys:
            o = orphans(tables[s.name], col, tables[parent], pcol)
            frames.append(o.select(
                F.lit(s.name).alias("child_table"), F.lit(col).alias("column_name"),
                F.col(col).cast("string").alias("key_value"), "row_count",
            ))
    return _union_all(frames)


def length_violations(df: DataFrame, rules: Sequence[tuple[str, str, str, int]]) -> DataFrame:
    """(table_name, column_name, violations) for rules (table, column, source column, limit)
    with at least one value longer than its limit, in code points; NULLs never violate."""
    counts = df.agg(*[F.count_if(F.length(src) > F.lit(limit)).alias(f"v{i}") for i, (_, _, src, limit) in enumerate(rules)])
    pairs = ", ".join(f"'{t}', '{c}', `v{i}`" for i, (t, c, _, _) in enumerate(rules))
    stacked = counts.selectExpr(f"stack({len(rules)}, {pairs}) as (table_name, column_name, violations)")
    return stacked.select("table_name", "column_name", F.col("violations").cast("long")).where("violations > 0")


def check_key_format(staged: DataFrame, column: str, pattern: str) -> DataFrame:
    """Distinct non-NULL values not matching ``pattern``, with their row counts."""
    bad = staged.where(F.col(column).isNotNull() & ~F.col(column).rlike(pattern))
    return bad.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))


def key_repairs(staged: DataFrame, column: str, pattern: str, misspelt: str, prefix: str) -> DataFrame:
    """The values that :func:`check_key_format` lists, each with the key it stands
    for: ``prefix`` and the first group of ``misspelt``, or NULL if that doesn't
    match. ``known`` tells whether a row holds that key."""
    found = F.regexp_extract(column, misspelt, 1)
    bad = check_key_format(staged, column, pattern).withColumn("repaired_id", F.when(found != "", F.concat(F.lit(prefix), found)))
    held = staged.select(F.col(column).alias("repaired_id"), F.lit(True).alias("held")).where(F.col("repaired_id").rlike(pattern)).distinct()
    return bad.join(held, "repaired_id", "left").select(column, "repaired_id", "row_count", F.coalesce("held", F.lit(False)).alias("known"))


def check_dependency(df: DataFrame, lhs: str, rhs: Sequence[str]) -> DataFrame:
    """Every (lhs, rhs...) combination of an lhs value seen with more than one
    rhs combination (NULL counts as a value), with row counts."""
    combos = df.where(F.col(lhs).isNotNull()).groupBy(lhs, *rhs).agg(F.count(F.lit(1)).alias("row_count"))
    broken = combos.groupBy(lhs).agg(F.count(F.lit(1)).alias("__combos")).where("__combos > 1").select(lhs)
    return combos.join(broken, lhs, "left_semi")

"""Bulk edits of a table snapshot: each operator takes a snapshot and returns
the next one, so a job can apply many edits as set operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.operators.keys import assign_dense_ids


def high_water_mark(df: DataFrame, id_col: str) -> int:
    """Highest id in ``df`` (0 when empty): the base for new ids."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def next_id(df: DataFrame, id_col: str) -> Column:
    """Highest id in ``df`` plus one, as a scalar subquery column (1 when empty)."""
    return F.coalesce(df.agg(F.max(id_col)).scalar(), F.lit(0)) + F.lit(1)


def insert_ignore(
    target: DataFrame, rows: DataFrame, key: str, order: Sequence[Column], id_col: str,
    high_water: int | None = None,
) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING`` for a batch.

    A row is skipped when its key is NULL, already in ``target``, or held by
    an earlier row of the batch (by ``order``). The rest get ids continuing
    from ``high_water`` (default: the highest id in ``target``) in ``order``.
    Applying the same batch to the result adds nothing.
    """
    if high_water is None:
        high_water = high_water_mark(target, id_col)
    fresh = rows.where(F.col(key).isNotNull()).join(target.select(key), key, "left_anti")
    first = fresh.withColumn("__o", F.struct(*[c for c in order])).groupBy(key).agg(F.min("__o").alias("__o"))
    added = assign_dense_ids(first, [F.col("__o")], id_col, start=high_water + 1, id_type="int")
    return target.unionByName(added.select(*target.columns))


def update_where(df: DataFrame, where: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows where ``where`` is true; every expression sees the old row."""
    hit = F.coalesce(where, F.lit(False))
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
                       for c in df.columns])


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """Remove rows where ``where`` is true; a NULL predicate keeps the row."""
    return df.where(~F.coalesce(where, F.lit(False)))


def delete_matching(df: DataFrame, key: str, doomed: DataFrame, doomed_key: str) -> DataFrame:
    """Remove rows whose ``key`` equals some non-NULL ``doomed_key``."""
    keys = doomed.where(F.col(doomed_key).isNotNull()).select(F.col(doomed_key).alias(key)).distinct()
    return df.join(keys, key, "left_anti").select(*df.columns)


def reference_counts(parent: DataFrame, key: str, child: DataFrame, child_key: str) -> DataFrame:
    """Parent rows with the number of child rows referencing each (0 when none).

    The child is reduced to one row per key before the join.
    """
    refs = child.where(F.col(child_key).isNotNull()).groupBy(child_key).agg(
        F.count(F.lit(1)).alias("referencing_rows")
    ).withColumnRenamed(child_key, key)
    return parent.join(refs, key, "left").fillna(0, subset=["referencing_rows"])

"""Keys and ids: dense numbering in a total order, and one row per key.

Numbering never funnels rows through one task: rows are range-partitioned on
the order, each partition is numbered locally, and a table of per-partition
counts (one row per partition, so bounded by the partition count) supplies the
offsets. Picking one row per key is an aggregation, so map-side partial
aggregation collapses a hot key before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.session import materialize

_PID = "__pid"
_POS = "__pos"


def assign_dense_ids(
    df: DataFrame,
    order: Sequence[Column],
    id_col: str,
    start: int | Column = 1,
    id_type: str = "long",
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order``; the order must be total
    up to rows that are identical, for which any numbering is right. ``start``
    may be a column (a scalar subquery such as the target's highest id + 1).

    1. ``repartitionByRange`` on the order, then sort inside each partition;
       range bounds come from a sample, so a key holding many rows still
       spreads over several partitions when the order has further columns.
    2. Record the partition id and the row's position in its partition, and
       write that, so retries and later actions see the same layout.
    3. Count rows per partition (one row per partition), prefix-sum the counts
       into offsets and join them back as a broadcast: its size is the
       partition count, not the data size.
    """
    order = list(order)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ranged.withColumn(_PID, F.spark_partition_id())
    # monotonically_increasing_id puts the partition id in the upper 31 bits and
    # the record number within the partition in the lower 33 bits.
    ranged = ranged.withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
    ranged = materialize(ranged)
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        (F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    ).fillna(0, subset=["__offset"])
    numbered = ranged.join(F.broadcast(materialize(offsets)), _PID).withColumn(
        id_col, (F.col("__offset") + F.col(_POS) + _start_col(start)).cast(id_type)
    )
    return numbered.drop(_PID, _POS, "__offset")


def _start_col(start: int | Column) -> Column:
    """The first id as a column: a literal, or e.g. a scalar subquery over
    the target table so the base never travels through the driver."""
    return F.lit(start) if isinstance(start, int) else start


def _negate(c: Column, dtype: str) -> Column:
    """An ascending-sortable value whose order is the reverse of ``c``'s."""
    if dtype == "date":
        return -F.unix_date(c)
    if dtype == "timestamp":
        return -F.unix_micros(c)
    return -c


def desc_nulls_first(c: Column, dtype: str) -> list[Column]:
    """Struct fields that, compared ascending, order ``c`` descending with NULLs first."""
    return [c.isNotNull(), _negate(c, dtype)]


def asc_nulls_last(c: Column) -> list[Column]:
    """Struct fields that, compared ascending, order ``c`` ascending with NULLs last."""
    return [c.isNull(), c]


def first_per_key(df: DataFrame, keys: Sequence[str], rank_fields: Sequence[Column | str], keep: Sequence[str]) -> DataFrame:
    """One row per key: the row whose ``rank_fields`` tuple is smallest.

    Struct comparison is field by field with NULL before any value. Written as
    ``min(struct(...))`` so the hash exchange carries one partial winner per
    key and map task, however many rows a key holds. A column that is ranked as
    it is can be given by name; it then travels once, even if it is also kept.
    """
    named = {f for f in rank_fields if isinstance(f, str)}
    ranks = [F.col(f) if isinstance(f, str) else f.alias(f"__r{i}") for i, f in enumerate(rank_fields)]
    packed = F.struct(*ranks, *[F.col(c) for c in keep if c not in named])
    best = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in keep])

"""Joins of a large table to rows whose number Spark can't foresee.

Joins to tables read from files need none of this: Spark knows their size and
broadcasts small ones.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most data, measured as JSON text, that a join ships to every task.
BROADCAST_MAX_BYTES = 64 << 20

# Hot-key scans remembered per DataFrame object.
_HOT_SEEN: "weakref.WeakKeyDictionary[DataFrame, dict]" = weakref.WeakKeyDictionary()


def is_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether the rows may be broadcast; each task adds up its own part."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``F.broadcast(df)`` if its measured size allows that, else ``df``."""
    return F.broadcast(df) if is_small(df, max_bytes) else df


def decode(df: DataFrame, dim: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join a lookup on its surrogate key (many-to-one)."""
    return df.join(dim, key, how)


def hot_keys(df: DataFrame, key: str, max_keys: int = 1000, min_rows: int = 10_000) -> list:
    """Keys holding more than ``1/max_keys`` of the rows (and over ``min_rows``).

    At most ``max_keys`` keys can pass that bar, so the list that reaches the
    driver has a proven bound. The per-key count is a partial aggregation, so
    the hot keys themselves never pile up in one task.
    """
    seen = _HOT_SEEN.setdefault(df, {})
    if (key, max_keys, min_rows) in seen:
        return seen[(key, max_keys, min_rows)]
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n")).scalar()
    over = F.col("__n") > F.greatest(total / F.lit(max_keys), F.lit(min_rows))
    # The total is a scalar subquery (a global aggregate with partial sums), so
    # one action both sums and filters; only keys over the bar reach the driver.
    hot = [r[0] for r in counts.withColumn("__hot", over).where("__hot").select(key).collect()]
    seen[(key, max_keys, min_rows)] = hot
    return hot


def join_splitting_hot_keys(big: DataFrame, other: DataFrame, key: str, how: str = "inner",
                            max_keys: int = 1000, min_rows: int = 10_000) -> DataFrame:
    """Join on ``key`` that keeps a hot key off a single task.

    Rows of hot keys stay where they are and join a broadcast of the matching
    ``other`` rows, if those are few as measured; all remaining rows use the
    ordinary shuffle join, whose skewed partitions adaptive execution splits. ``how`` is ``inner`` or ``left`` from ``big``'s side.
    """
    hot = hot_keys(big, key, max_keys, min_rows)
    if not hot:
        return big.join(other, key, how)
    is_hot = F.col(key).isin(hot)
    hot_side = broadcast_if_small(other.where(is_hot))
    hot_part = big.where(is_hot).join(hot_side, key, how)
    cold_part = big.where(~is_hot | F.col(key).isNull()).join(other.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)

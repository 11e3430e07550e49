"""Comparing two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff(before: DataFrame, after: DataFrame, key: str, compare: Sequence[str]) -> DataFrame:
    """(key, change_type) for keys inserted, deleted or updated between snapshots.

    One full outer join on the key; rows compare as a struct of ``compare``
    columns with NULL equal to NULL. Unchanged keys are absent.
    """
    b = before.select(key, F.struct(*compare).alias("__b"))
    a = after.select(key, F.struct(*compare).alias("__a"))
    joined = b.join(a, key, "full_outer")
    change = (
        F.when(F.col("__b").isNull(), F.lit("inserted"))
        .when(F.col("__a").isNull(), F.lit("deleted"))
        .when(~F.col("__a").eqNullSafe(F.col("__b")), F.lit("updated"))
    )
    return joined.select(key, change.alias("change_type")).where(F.col("change_type").isNotNull())

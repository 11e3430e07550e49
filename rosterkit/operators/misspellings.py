"""Find misspelt values by their likeness to commoner ones, without a list of known mistakes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.session import materialize

#: Most letters to insert, delete or replace in a misspelt value.
FURTHEST = 2
#: A misspelt value has more than so many letters for each such change.
LETTERS_PER_CHANGE = 4


def count_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, value, value_rows``: how many rows hold each value of each column,
    without outer spaces. NULL is no value."""
    cells = F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.trim(c).alias("value")) for c in columns)))
    return rows.select(cells).where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count("*").alias("value_rows"))


def _rests(text: Column) -> Column:
    """Hashes of the text without any one or two of its letters, and of the whole text.

    Two texts that differ by up to two changes have one in common. Texts too short
    to be within that many changes of a misspelt value are spared some."""
    size = F.length(text)

    def without(i: Column, j: Column) -> Column:
        return F.xxhash64(F.concat(F.left(text, i - 1), F.substring(text, i + 1, j - i - 1), F.substring(text, j + 1, size)))

    whole = F.array(F.xxhash64(text))
    # Leaving out the place behind the last letter leaves out nothing.
    one = F.transform(F.sequence(F.lit(1), size), lambda i: without(i, size + 1))
    two = F.flatten(F.transform(F.sequence(F.lit(1), size - 1), lambda i: F.transform(F.sequence(i + 1, size), lambda j: without(i, j))))
    shortest = [changes * LETTERS_PER_CHANGE + 1 - changes for changes in (1, 2)]
    return F.array_distinct(F.when(size >= shortest[1], F.concat(whole, one, two)).when(size >= shortest[0], F.concat(whole, one)).otherwise(whole))


def misspellings(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Values for which the same column has a commoner one that is nearly the same.

    Case doesn't count as a difference. Returns ``column_name, value, suggestion,
    distance, value_rows, suggestion_rows``, with the commonest such value (ties: the
    nearest, then the first in binary order). Only values that agree but for a few
    letters are ever compared; a value of n letters takes part with about n * n / 2
    numbers, so this suits names and addresses, not long texts.
    """
    values = materialize(count_values(rows, columns))
    rests = materialize(values.select("*", F.explode(_rests(F.lower("value"))).alias("rest")))
    commoner = rests.select("column_name", "rest", F.col("value").alias("suggestion"), F.col("value_rows").alias("suggestion_rows"))
    pairs = rests.join(commoner, ["column_name", "rest"]).where("suggestion_rows > value_rows")
    distance = F.levenshtein(F.lower("value"), F.lower("suggestion"), FURTHEST)
    near = pairs.withColumn("distance", distance).where((F.col("distance") >= 0) & (LETTERS_PER_CHANGE * F.col("distance") < F.length("value")))
    best = F.min(F.struct((-F.col("suggestion_rows")).alias("less"), "distance", "suggestion")).alias("best")
    return near.groupBy("column_name", "value", "value_rows").agg(best).select(
        "column_name", "value", "best.suggestion", "best.distance", "value_rows", (-F.col("best.less")).alias("suggestion_rows")
    )

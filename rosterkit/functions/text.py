"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; inner spaces, tabs and case are kept."""
    return F.trim(_col(c))


def null_tokens(c: Column | str, tokens: Iterable[str]) -> Column:
    """NULL when the value is one of ``tokens``, otherwise the value."""
    c = _col(c)
    tokens = list(tokens)
    if not tokens:
        return c
    return F.when(~c.isin(tokens) | c.isNull(), c)


def correct_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace known wrong values by their correction; other values pass through."""
    c = _col(c)
    out = c
    for wrong, right in mapping.items():
        out = F.when(c == F.lit(wrong), F.lit(right)).otherwise(out)
    return out


def ordinal_rank(c: Column | str, order: Iterable[str]) -> Column:
    """1-based position of the value in ``order``; any other value ranks after them."""
    c = _col(c)
    order = list(order)
    expr = F.lit(len(order) + 1)
    for pos, label in reversed(list(enumerate(order, start=1))):
        expr = F.when(c == F.lit(label), F.lit(pos)).otherwise(expr)
    return expr

"""Cleaning staged rows the way the load does, and measuring what it changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.functions.dates import open_ended
from rosterkit.functions.text import correct_values, null_tokens, trim_spaces
from rosterkit.spec import (
    CITY_CORRECTIONS,
    MANAGER_PLACEHOLDERS,
    OPEN_END_SENTINEL,
    STAGED_COLUMNS,
    TRIMMED_COLUMNS,
)


def clean_expressions() -> dict[str, Column]:
    """Output column name -> cleaning expression over a staged row, in order."""
    exprs: dict[str, Column] = {}
    for c in STAGED_COLUMNS:
        if c in TRIMMED_COLUMNS:
            exprs[c] = trim_spaces(c)
        elif c == "manager":
            exprs["manager_nm"] = null_tokens(trim_spaces("manager"), MANAGER_PLACEHOLDERS)
        elif c == "city":
            exprs[c] = correct_values(trim_spaces("city"), CITY_CORRECTIONS)
        elif c == "end_dt":
            exprs[c] = open_ended("end_dt", OPEN_END_SENTINEL)
        else:
            exprs[c] = F.col(c)
    return exprs


def clean_staging(staged: DataFrame) -> DataFrame:
    """Trim text, null manager placeholders, correct city spellings and turn
    sentinel end dates into NULL. One output row per staged row.

    ``emp_id`` and ``state`` are kept as delivered; the other dates, salary and
    delivery columns pass through. A pure projection, so Catalyst prunes the
    scan to whatever columns a consumer reads.
    """
    return staged.select(*[e.alias(n) for n, e in clean_expressions().items()])


# Staged column compared, and the cleaned column it becomes.
CLEANED_COLUMNS = (
    ("emp_nm", "emp_nm"),
    ("email", "email"),
    ("job_title", "job_title"),
    ("department_nm", "department_nm"),
    ("manager", "manager_nm"),
    ("location", "location"),
    ("address", "address"),
    ("city", "city"),
    ("education_lvl", "education_lvl"),
    ("end_dt", "end_dt"),
)


def cleaning_changes(staged: DataFrame) -> DataFrame:
    """Per cleaned column, how many staged rows the cleaning changed.

    One pass: raw and cleaned values are compared in the same row (NULL
    against NULL is unchanged) and counted by one global aggregate with a
    partial count per task, then turned into one row per column.
    """
    exprs = clean_expressions()
    counts = staged.agg(
        *[
            F.count_if(~F.col(raw).eqNullSafe(exprs[new])).alias(raw)
            for raw, new in CLEANED_COLUMNS
        ]
    )
    pairs = ", ".join(f"'{raw}', `{raw}`" for raw, _ in CLEANED_COLUMNS)
    return counts.selectExpr(f"stack({len(CLEANED_COLUMNS)}, {pairs}) as (column_name, changed_rows)").select(
        "column_name", F.col("changed_rows").cast("long").alias("changed_rows")
    )

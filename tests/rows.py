"""Builders of small invented inputs for unit tests."""

from __future__ import annotations

import datetime as dt

from rosterkit.spec import EXTRACT_SCHEMA

_DEFAULTS = {
    "emp_id": "E000000001",
    "emp_nm": "Ada Example",
    "email": "ada@example.com",
    "hire_dt": "2020-01-01",
    "job_title": "Analyst",
    "salary": 50000,
    "department_nm": "Ops",
    "manager": "Bo Example",
    "start_dt": "2020-01-01",
    "end_dt": "2100-01-01",
    "location": "North",
    "address": "1 Main St",
    "city": "Northtown",
    "state": "NT",
    "education_lvl": "Bachelors Degree",
    "batch_id": 1,
    "extracted_at": dt.datetime(2025, 1, 1, 3, 0, 0),
}


def extract_rows(spark, *overrides: dict):
    """An extract DataFrame with one row per override dict (defaults fill the rest).

    The people, offices and figures are made up for the tests.
    """
    names = [f.name for f in EXTRACT_SCHEMA.fields]
    data = []
    for o in overrides:
        row = dict(_DEFAULTS)
        row.update(o)
        data.append(tuple(row[n] for n in names))
    return spark.createDataFrame(data, EXTRACT_SCHEMA)

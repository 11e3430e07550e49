"""Streams stopped and resumed from their checkpoints end equal to the batch jobs."""

import datetime as dt
import os

import oracle
from rows import extract_rows
from rosterkit.plans import clean as C
from rosterkit.plans import model as M
from rosterkit.plans import reports as R
from rosterkit.sources import extract as X
from rosterkit.spec import POSITION_EVENT_SCHEMA
from rosterkit.streaming import headcount as SH
from rosterkit.streaming import ingest as SI


def _write_part(df, folder, table, part):
    """Write rows as one more file of ``table`` in ``folder``."""
    tmp = os.path.join(folder, f"_tmp_{table}_{part}")
    df.coalesce(1).write.parquet(tmp)
    (src,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
    os.replace(os.path.join(tmp, src), os.path.join(folder, f"{table}-{part}.parquet"))


def _extract_parts(spark):
    # Invented people; the second part re-sends a row and brings a late row
    # that moves E1 to another department.
    first = extract_rows(
        spark,
        {"emp_id": "E1", "hire_dt": "2020-01-01", "start_dt": "2020-01-01", "department_nm": "Ops"},
        {"emp_id": "E2", "department_nm": "Ops"},
        {"emp_id": "E3", "hire_dt": "bad date"},
    )
    second = extract_rows(
        spark,
        {"emp_id": "E2", "department_nm": "Ops"},
        {"emp_id": "E1", "hire_dt": "2024-05-01", "start_dt": "2024-05-01", "department_nm": "Sales",
         "batch_id": 2, "extracted_at": dt.datetime(2025, 2, 1)},
    )
    return first, second


def test_ingest_resumes_without_loss_or_repeats(spark, scratch):
    first, second = _extract_parts(spark)
    data, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(data)
    _write_part(first, data, "hr_extract", 1)
    SI.ingest_extract(spark, data, out)
    _write_part(second, data, "hr_extract", 2)
    SI.ingest_extract(spark, data, out)
    SI.ingest_extract(spark, data, out)
    both = first.unionByName(second)
    assert sorted(SI.ingested_staging(spark, out).collect()) == sorted(X.stage_rows(both).collect())
    assert sorted(SI.ingested_quarantine(spark, out).collect()) == sorted(X.rejected_rows(both).collect())


def test_headcount_moves_people_on_late_rows(spark, scratch):
    first, second = _extract_parts(spark)
    data, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(data)
    _write_part(first, data, "hr_extract", 1)
    SH.stream_headcount(spark, data, out)
    mid = {r["department"]: r["employee_count"] for r in SH.final_headcount(spark, data, out).collect()}
    assert mid == {"Ops": 2}
    _write_part(second, data, "hr_extract", 2)
    SH.stream_headcount(spark, data, out)
    got = {r["department"]: r["employee_count"] for r in SH.final_headcount(spark, data, out).collect()}
    batch = M.build_model(C.clean_staging(X.stage_rows(first.unionByName(second))))
    assert got == {r["department"]: r["employee_count"] for r in R.headcount(batch).collect()}
    assert got == {"Ops": 1, "Sales": 1}

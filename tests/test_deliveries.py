"""Deliveries: ledgered appends, merges equal to one-at-a-time merging, and
estimates within their stated error."""

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from conftest import scale_dir
from rows import extract_rows
from rosterkit.plans import clean as C
from rosterkit.plans import model as M
from rosterkit.plans import reports as R
from rosterkit.plans import titles as TT
from rosterkit.sources import deliveries as DL
from rosterkit.sources import extract as X
from rosterkit.sources import feeds


def _deliveries(spark):
    # Invented monthly deliveries: a re-send with a real end date, a late
    # row, a new department and title, and a repeated row.
    t = dt.datetime
    return extract_rows(
        spark,
        {"emp_id": "E1", "start_dt": "2020-01-01", "batch_id": 1, "extracted_at": t(2025, 1, 1)},
        {"emp_id": "E1", "start_dt": "2020-01-01", "batch_id": 1, "extracted_at": t(2025, 1, 1)},
        {"emp_id": "E2", "start_dt": "2021-01-01", "batch_id": 1, "extracted_at": t(2025, 1, 1),
         "job_title": "Clerk"},
        {"emp_id": "E1", "start_dt": "2020-01-01", "end_dt": "2025-01-31", "batch_id": 2,
         "extracted_at": t(2025, 2, 1)},
        {"emp_id": "E1", "start_dt": "2025-02-01", "hire_dt": "2025-02-01", "batch_id": 2,
         "extracted_at": t(2025, 2, 1), "job_title": "Lead", "department_nm": "Sales"},
        {"emp_id": "E3", "start_dt": "2019-06-01", "batch_id": 3, "extracted_at": t(2025, 3, 1),
         "job_title": "Archivist", "location": "South", "city": "Southby", "state": "SB"},
        {"emp_id": None, "start_dt": "2019-06-01", "batch_id": 3, "extracted_at": t(2025, 3, 1),
         "job_title": "Ghost Title"},
    )


def test_append_deliveries_once_each(spark, scratch):
    extract = _deliveries(spark)
    assert DL.append_deliveries(extract.where(F.col("batch_id") == 1), scratch) == [1]
    assert DL.append_deliveries(extract, scratch) == [2, 3]
    assert DL.append_deliveries(extract, scratch) == []
    staged = DL.read_staging(spark, scratch).collect()
    assert Counter(map(tuple, staged)) == Counter(map(tuple, X.stage_rows(extract).collect()))


def test_approximate_distinct_within_five_percent(spark):
    for scale in ("sf0.001", "odd"):
        staged = X.stage_rows(X.read_extract(spark, f"{scale_dir(scale)}/hr_extract.parquet"))
        approx = {r["department"]: r["approx_employees"] for r in R.approx_distinct_employees(staged).collect()}
        exact = {
            r["department"]: r["n"]
            for r in staged.groupBy(F.trim("department_nm").alias("department"))
            .agg(F.countDistinct("emp_id").alias("n")).collect()
        }
        assert set(approx) == set(exact)
        for dept, n in exact.items():
            assert abs(approx[dept] - n) <= 0.05 * n, (dept, approx[dept], n)


def _replay(titles, used, requests, ops):
    state = {nm: tid for tid, nm in titles}
    issued = max(state.values())
    for _, op, nm, new in requests:
        if op not in ops or nm is None:
            continue
        if op == "INSERT" and nm not in state:
            issued += 1
            state[nm] = issued
        elif op == "UPDATE" and nm in state and new is not None and new not in state:
            state[new] = state.pop(nm)
        elif op == "DELETE" and nm in state and state[nm] not in used:
            del state[nm]
    return sorted((v, k) for k, v in state.items())


def test_title_replays_equal_one_at_a_time(spark):
    folder = scale_dir("sf0.001")
    clean = C.clean_staging(X.stage_rows(X.read_extract(spark, f"{folder}/hr_extract.parquet")))
    m = M.build_model(clean)
    titles = [tuple(r) for r in m.job_title.collect()]
    used = {r[0] for r in m.employee_job_history.select("title_id").distinct().collect()}
    requests = feeds.title_requests(spark, folder)
    log = [tuple(r) for r in requests.orderBy("request_id").select("request_id", "op", "title_nm", "new_title_nm").collect()]
    final, _ = TT.replay_title_requests(m.job_title, m.employee_job_history, requests)
    assert sorted(tuple(r) for r in final.collect()) == _replay(titles, used, log, ("INSERT", "UPDATE", "DELETE"))
    updated = TT.title_update(m.job_title, requests)
    assert sorted(tuple(r) for r in updated.collect()) == _replay(titles, set(), log, ("UPDATE",))


def test_staging_is_written_without_sorting(spark, scratch, monkeypatch):
    def no_folders(*_):
        raise AssertionError("a folder for each value makes every task sort its rows")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", no_folders)
    extract = extract_rows(spark, {"batch_id": 1}, {"batch_id": 2, "start_dt": "soon"})
    X.write_staging(extract, f"{scratch}/staging")
    assert (X.read_staged(spark, f"{scratch}/staging").count(), X.read_quarantine(spark, f"{scratch}/staging").count()) == (1, 1)
    assert M.write_staged_clean(extract, f"{scratch}/clean").count() == 1
    DL.append_deliveries(extract, f"{scratch}/deliveries")
    assert (DL.read_staging(spark, f"{scratch}/deliveries").count(), DL.read_quarantine(spark, f"{scratch}/deliveries").count()) == (1, 1)


def test_small_extract_is_spread_without_sorting(spark, scratch):
    extract_rows(spark, *[{"emp_id": f"E{i}"} for i in range(50)]).coalesce(1).write.parquet(f"{scratch}/extract")
    extract = X.read_extract(spark, f"{scratch}/extract")
    assert extract.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert "RoundRobin" not in extract._jdf.queryExecution().executedPlan().toString()
    assert {r["emp_id"] for r in extract.collect()} == {f"E{i}" for i in range(50)}

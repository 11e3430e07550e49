"""Edge cases of staging, cleaning and the model builders on invented rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rows import extract_rows
from rosterkit.plans import clean as C
from rosterkit.plans import model as M
from rosterkit.plans import reports as R
from rosterkit.sources import extract as X


def _model(spark, *rows):
    staged = X.stage_rows(extract_rows(spark, *rows))
    return M.build_model(C.clean_staging(staged))


def test_padded_and_malformed_dates(spark):
    ext = extract_rows(
        spark,
        {"emp_id": "E1", "hire_dt": "\t2020-02-29\t"},
        {"emp_id": "E2", "hire_dt": " 2021-02-29"},
        {"emp_id": "E3", "start_dt": "13/01/2020"},
        {"emp_id": "E4", "end_dt": ""},
        {"emp_id": "E5", "hire_dt": None, "end_dt": "n/a"},
        {"emp_id": "E6", "start_dt": "2020-13-01", "end_dt": "x"},
    )
    staged = {r["emp_id"]: r for r in X.stage_rows(ext).collect()}
    rejected = {r["emp_id"]: r["reason"] for r in X.rejected_rows(ext).collect()}
    assert staged["E1"]["hire_dt"] == dt.date(2020, 2, 29)
    assert rejected == {"E2": "bad_hire_dt", "E3": "bad_start_dt", "E4": "bad_end_dt", "E5": "bad_end_dt",
                        "E6": "bad_start_dt"}
    assert set(staged) == {"E1"}


def test_cleaning_trims_spaces_only_and_nulls_placeholders(spark):
    ext = extract_rows(
        spark,
        {"emp_id": "E1", "emp_nm": "  Ada  Lovelace ", "manager": " #N/A "},
        {"emp_id": "E2", "emp_nm": "\tTabbed", "manager": "None", "city": " Nordhavn "},
        {"emp_id": "E3", "manager": "", "end_dt": "2099-12-31"},
        {"emp_id": "E4", "end_dt": "2100-07-18"},
    )
    rows = {r["emp_id"]: r for r in C.clean_staging(X.stage_rows(ext)).collect()}
    assert rows["E1"]["emp_nm"] == "Ada  Lovelace"
    assert rows["E1"]["manager_nm"] is None and rows["E2"]["manager_nm"] is None
    assert rows["E2"]["emp_nm"] == "\tTabbed"
    assert rows["E2"]["city"] == "Nordhaven"
    assert rows["E3"]["manager_nm"] == ""
    assert rows["E3"]["end_dt"] == dt.date(2099, 12, 31)
    assert rows["E4"]["end_dt"] is None


def test_latest_row_wins_on_tied_hire_date_in_any_order(spark):
    first = {"emp_id": "E1", "hire_dt": "2020-01-01", "start_dt": "2019-01-01", "end_dt": "2019-12-31",
             "department_nm": "Legacy"}
    second = {"emp_id": "E1", "hire_dt": "2020-01-01", "start_dt": "2020-01-01", "department_nm": "Ops"}
    for order in ([first, second], [second, first]):
        m = _model(spark, *order)
        names = {r["dept_id"]: r["dept_nm"] for r in m.department.collect()}
        (emp,) = m.employee.collect()
        assert names[emp["dept_id"]] == "Ops"
        assert sorted(names.values()) == ["Legacy", "Ops"]


def test_null_hire_date_ranks_first_as_latest(spark):
    m = _model(
        spark,
        {"emp_id": "E1", "hire_dt": "2024-01-01", "department_nm": "Later"},
        {"emp_id": "E1", "hire_dt": None, "department_nm": "Unknown"},
    )
    names = {r["dept_id"]: r["dept_nm"] for r in m.department.collect()}
    assert names[m.employee.first()["dept_id"]] == "Unknown"


def test_education_ids_by_attainment_unknown_last(spark):
    m = _model(
        spark,
        {"emp_id": "E1", "education_lvl": "Doctorate"},
        {"emp_id": "E2", "education_lvl": "Zeta Diploma"},
        {"emp_id": "E3", "education_lvl": "No College"},
        {"emp_id": "E4", "education_lvl": "Apprenticeship"},
        {"emp_id": "E5", "education_lvl": " Doctorate "},
        {"emp_id": "E6", "education_lvl": None},
    )
    got = [r["edu_level"] for r in m.education_level.orderBy("edu_id").collect()]
    assert got == ["No College", "Doctorate", "Apprenticeship", "Zeta Diploma"]
    emp = {r["emp_id"]: r["edu_id"] for r in m.employee.collect()}
    assert emp["E6"] is None and emp["E1"] == emp["E5"]


def test_padded_lookup_value_is_one_department_and_case_matters(spark):
    m = _model(
        spark,
        {"emp_id": "E1", "department_nm": "Ops"},
        {"emp_id": "E2", "department_nm": "Ops "},
        {"emp_id": "E3", "department_nm": "ops"},
    )
    assert sorted(r["dept_nm"] for r in m.department.collect()) == ["Ops", "ops"]
    assert m.employee.count() == 3


def test_conflicting_office_keeps_smallest_pair(spark):
    m = _model(
        spark,
        {"emp_id": "E1", "location": "North", "city": "Bravo", "state": "BB"},
        {"emp_id": "E2", "location": "North", "city": "Alpha", "state": "ZZ"},
        {"emp_id": "E3", "location": "North", "city": None, "state": "AA"},
    )
    (loc,) = m.location.collect()
    assert (loc["city"], loc["state"]) == ("Alpha", "ZZ")


def test_history_ids_follow_employee_and_dates_and_salary_overflow(spark):
    m = _model(
        spark,
        {"emp_id": "E2", "start_dt": "2020-01-01"},
        {"emp_id": "E1", "start_dt": "2021-01-01", "salary": 100_000_000},
        {"emp_id": "E1", "start_dt": "2019-01-01", "salary": 99_999_999},
        {"emp_id": None, "start_dt": "2018-01-01"},
    )
    rows = [(r["history_id"], r["emp_id"], str(r["start_dt"]), r["salary"])
            for r in m.employee_job_history.orderBy("history_id").collect()]
    assert [r[1] for r in rows] == ["E1", "E1", "E2", None]
    assert [r[0] for r in rows] == [1, 2, 3, 4]
    assert rows[1][3] is None and float(rows[0][3]) == 99_999_999.0


def test_empty_input_gives_six_typed_empty_tables(spark):
    empty = spark.createDataFrame([], X.EXTRACT_SCHEMA)
    m = M.build_model(C.clean_staging(X.stage_rows(empty)))
    for name, df in m.tables().items():
        assert df.count() == 0, name
    assert R.position_counts(m.employee_job_history).collect()[0].asDict() == {
        "total_rows": 0, "current_positions": 0, "past_positions": 0}


def test_leaver_and_two_open_positions_in_views(spark):
    m = _model(
        spark,
        {"emp_id": "E1", "start_dt": "2020-01-01", "end_dt": "2020-06-30"},
        {"emp_id": "E2", "start_dt": "2020-01-01"},
        {"emp_id": "E2", "start_dt": "2021-01-01", "job_title": "Lead"},
    )
    public = R.employee_public(m).collect()
    assert sorted(r["emp_id"] for r in public) == ["E2", "E2"]
    assert {r["EMP_ID"] for r in R.flat_export(m).collect()} == {"E1", "E2"}
    assert {r["department"]: r["employee_count"] for r in R.headcount(m).collect()} == {"Ops": 2}
    assert R.multiple_open_positions(m.employee_job_history).collect()[0]["open_positions"] == 2


@pytest.mark.parametrize("pattern,expected", [
    ("ada%", {"E1", "E2"}),
    ("ADA_EXAMPLE", {"E1"}),
    ("100\\% sure", {"E3"}),
    ("100% sure", {"E3", "E4"}),
    ("a\\da example", {"E1"}),
    ("nobody", set()),
    (None, set()),
])
def test_search_patterns(spark, pattern, expected):
    m = _model(
        spark,
        {"emp_id": "E1", "emp_nm": "Ada Example"},
        {"emp_id": "E2", "emp_nm": "Adam Other"},
        {"emp_id": "E3", "emp_nm": "100% Sure"},
        {"emp_id": "E4", "emp_nm": "100x Sure"},
    )
    names = {"Ada Example": "E1", "Adam Other": "E2", "100% Sure": "E3", "100x Sure": "E4"}
    got = {names[r["employee_name"]] for r in R.search_job_history(m, pattern).collect()}
    assert got == expected


def test_sort_places_nulls_last(spark):
    m = _model(
        spark,
        {"emp_id": "E1", "emp_nm": "b"},
        {"emp_id": "E2", "emp_nm": "B"},
        {"emp_id": "E3", "emp_nm": "a"},
    )
    assert [r["employee_name"] for r in R.roster(m).collect()] == ["B", "a", "b"]
    assert R.roster(m).where(F.col("employee_name").isNull()).count() == 0


def test_staging_write_splits_rows_once(spark, scratch):
    from collections import Counter

    ext = extract_rows(
        spark,
        {"emp_id": "E1"},
        {"emp_id": "E1"},
        {"emp_id": "E2", "start_dt": "02/30/2020"},
        {"emp_id": "E3", "end_dt": " 2100-07-18\t"},
    )
    X.write_staging(ext, scratch + "/staging")
    staged = X.read_staged(spark, scratch + "/staging").collect()
    rejected = X.read_quarantine(spark, scratch + "/staging").collect()
    assert Counter(map(tuple, staged)) == Counter(map(tuple, X.stage_rows(ext).collect()))
    assert Counter(map(tuple, rejected)) == Counter(map(tuple, X.rejected_rows(ext).collect()))
    assert len(staged) == 3 and [r["reason"] for r in rejected] == ["bad_start_dt"]

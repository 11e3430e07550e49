"""Views and reports over the model.

Joins from the job history to the employee table are many-to-one on emp_id;
a pooled id can hold a large share of all positions, so row-producing joins
split hot keys off to a broadcast, and counting reports pre-aggregate the
history per employee before joining, so the shuffle carries one row per
employee rather than one per position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.functions.dates import status_label
from rosterkit.functions.patterns import matches_pattern
from rosterkit.operators.joins import is_small, join_splitting_hot_keys
from rosterkit.plans.model import MODEL_SQL, Model


def _open(history: DataFrame) -> DataFrame:
    return history.where(F.col("end_dt").isNull())


def _lookup_names(m: Model, df: DataFrame, title: bool = True, department: bool = True,
                  location: bool = True, education: bool = True) -> DataFrame:
    """Decode the surrogate keys present in ``df`` by joins to the lookups."""
    if title:
        df = df.join(m.job_title, "title_id")
    if department:
        df = df.join(m.department, "dept_id")
    if location:
        loc = m.location.select(
            "location_id", "location_nm", F.col("city").alias("office_city"), F.col("state").alias("office_state")
        )
        df = df.join(loc, "location_id")
    if education:
        df = df.join(m.education_level, "edu_id", "left")
    return df


def _positions_with_employee(m: Model, history: DataFrame) -> DataFrame:
    emp = m.employee.select(
        "emp_id", "emp_nm", "email", "hire_dt", "dept_id", "manager_nm", "location_id",
        F.col("address").alias("emp_address"), F.col("city").alias("emp_city"),
        F.col("state").alias("emp_state"), "edu_id",
    )
    return join_splitting_hot_keys(history, emp, "emp_id")


def employee_public(m: Model) -> DataFrame:
    """Current staff without salary: one row per employee and open position."""
    rows = _lookup_names(m, _positions_with_employee(m, _open(m.employee_job_history).drop("salary")))
    return rows.select(
        "emp_id", "emp_nm", "email", "hire_dt", F.col("title_nm").alias("job_title"),
        F.col("dept_nm").alias("department"), "manager_nm", F.col("location_nm").alias("location"),
        "office_city", "office_state", F.col("edu_level").alias("education_level"),
    )


def employee_full(m: Model) -> DataFrame:
    """Current staff with their open position's title, salary and dates."""
    rows = _lookup_names(m, _positions_with_employee(m, _open(m.employee_job_history)))
    return rows.select(
        "emp_id", "emp_nm", "email", "hire_dt", F.col("title_nm").alias("job_title"),
        F.col("dept_nm").alias("department"), "manager_nm", F.col("location_nm").alias("location"),
        "salary", "start_dt", "end_dt", F.col("edu_level").alias("education_level"),
    )


FLAT_EXPORT_COLUMNS = (
    "EMP_ID", "EMP_NM", "EMAIL", "HIRE_DT", "JOB_TITLE", "SALARY", "DEPARTMENT", "MANAGER",
    "START_DT", "END_DT", "LOCATION", "ADDRESS", "CITY", "STATE", "EDUCATION LEVEL",
)


def flat_export(m: Model, ordered: bool = False) -> DataFrame:
    """The model flattened back to one row per position, like the delivered sheet.

    Department, manager and address columns come from the employee's current
    row, so past positions show today's values. Upper-case names, one with a
    space. ``ordered`` sorts by employee id and start date.
    """
    rows = _lookup_names(m, _positions_with_employee(m, m.employee_job_history))
    out = rows.select(
        F.col("emp_id").alias("EMP_ID"), F.col("emp_nm").alias("EMP_NM"), F.col("email").alias("EMAIL"),
        F.col("hire_dt").alias("HIRE_DT"), F.col("title_nm").alias("JOB_TITLE"), F.col("salary").alias("SALARY"),
        F.col("dept_nm").alias("DEPARTMENT"), F.col("manager_nm").alias("MANAGER"),
        F.col("start_dt").alias("START_DT"), F.col("end_dt").alias("END_DT"),
        F.col("location_nm").alias("LOCATION"), F.col("emp_address").alias("ADDRESS"),
        F.col("emp_city").alias("CITY"), F.col("emp_state").alias("STATE"),
        F.col("edu_level").alias("EDUCATION LEVEL"),
    )
    if ordered:
        out = out.orderBy(F.col("EMP_ID").asc_nulls_last(), F.col("START_DT").asc_nulls_last())
    return out


def roster(m: Model) -> DataFrame:
    """Current staff with title and department, by department then name."""
    rows = _lookup_names(m, _positions_with_employee(m, _open(m.employee_job_history).select("emp_id", "title_id")),
                         education=False)
    return rows.select(
        "emp_id", F.col("emp_nm").alias("employee_name"), F.col("title_nm").alias("job_title"),
        F.col("dept_nm").alias("department"),
    ).orderBy(F.col("department").asc_nulls_last(), F.col("employee_name").asc_nulls_last())


def headcount(m: Model) -> DataFrame:
    """Employee rows per department (leavers included), largest first."""
    counts = m.employee.groupBy("dept_id").agg(F.count(F.lit(1)).alias("employee_count"))
    return (
        counts.join(m.department, "dept_id")
        .select(F.col("dept_nm").alias("department"), "employee_count")
        .orderBy(F.col("employee_count").desc(), F.col("department").asc())
    )


def _history_rows_for(m: Model, employees: DataFrame, names: dict[str, str], extra: list[str] = (),
                      kept: list[str] = ()) -> DataFrame:
    """History rows of the given employees with their current attributes, further
    employee columns (``extra``) and history columns (``kept``)."""
    emp = employees.select(*extra, "emp_id", "emp_nm", "dept_id", "manager_nm")
    # Usually few employees are selected; the history is then scanned, not shuffled.
    if is_small(emp):
        rows = m.employee_job_history.join(F.broadcast(emp), "emp_id")
    else:
        rows = join_splitting_hot_keys(m.employee_job_history, emp, "emp_id")
    rows = rows.join(m.job_title, "title_id").join(m.department, "dept_id")
    return rows.select(
        *extra,
        *kept,
        F.col("emp_nm").alias(names["employee_name"]),
        F.col("title_nm").alias("job_title"),
        F.col("dept_nm").alias("department"),
        F.col("manager_nm").alias(names["manager"]),
        F.col("start_dt").alias(names["start"]),
        F.col("end_dt").alias(names["end"]),
        status_label("end_dt").alias("position_status"),
    )


def job_history_exact(m: Model, name: str) -> DataFrame:
    """History of employees whose name equals ``name`` exactly, oldest first.

    The equality reaches the scan as a pushed filter on the employee table.
    """
    names = {"employee_name": "employee_name", "manager": "manager_nm", "start": "start_dt", "end": "end_dt"}
    matched = m.employee.where(F.col("emp_nm") == F.lit(name))
    return _history_rows_for(m, matched, names).orderBy(F.col("start_dt").asc_nulls_last())


SEARCH_NAMES = {"employee_name": "employee_name", "manager": "manager_name", "start": "start_date", "end": "end_date"}


def search_job_history(m: Model, pattern: str | None) -> DataFrame:
    """History of employees whose name matches ``pattern`` case-insensitively.

    ``%`` is any run, ``_`` one character, a backslash escapes the next one.
    Sorted by start date only, so several matched people interleave. A NULL
    pattern or no match gives no rows.
    """
    matched = m.employee.where(matches_pattern(F.col("emp_nm"), F.lit(pattern).cast("string")))
    return _history_rows_for(m, matched, SEARCH_NAMES).orderBy(F.col("start_date").asc_nulls_last())


def position_counts(history: DataFrame) -> DataFrame:
    """All, current and past positions in one pass; one row even when empty."""
    return history.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("end_dt").isNull()).alias("current_positions"),
        F.count_if(F.col("end_dt").isNotNull()).alias("past_positions"),
    )


def record_type_counts(history: DataFrame) -> DataFrame:
    """History rows per record type, ``Current`` or ``Historical``."""
    kind = status_label("end_dt", "Current", "Historical").alias("record_type")
    return history.groupBy(kind).agg(F.count(F.lit(1)).alias("row_count"))


def _mean(sum_col: str, n_col: str):
    return F.when(F.col(n_col) > 0, F.col(sum_col).cast("double") / F.col(n_col).cast("double"))


def dataset_profile(staged: DataFrame, m: Model) -> DataFrame:
    """One-row profile: sizes, hire-year range, salary range and mean current salary."""
    hist = m.employee_job_history.agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.count_if(F.col("end_dt").isNotNull()).alias("historical_rows"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.sum(F.when(F.col("end_dt").isNull(), F.col("salary"))).alias("__cur_sum"),
        F.count(F.when(F.col("end_dt").isNull(), F.col("salary"))).alias("__cur_n"),
    )
    def scalar(df: DataFrame, agg) -> F.Column:
        return df.agg(agg).scalar()

    one = F.count(F.lit(1))
    return hist.select(
        scalar(staged, one).alias("staged_rows"),
        scalar(m.employee, one).alias("employees"),
        "history_rows",
        "historical_rows",
        scalar(m.department, one).alias("departments"),
        scalar(m.job_title, one).alias("job_titles"),
        scalar(m.location, one).alias("locations"),
        scalar(m.education_level, one).alias("education_levels"),
        scalar(m.employee, F.min(F.year("hire_dt"))).alias("first_hire_year"),
        scalar(m.employee, F.max(F.year("hire_dt"))).alias("last_hire_year"),
        "min_salary",
        "max_salary",
        _mean("__cur_sum", "__cur_n").alias("mean_current_salary"),
    )


def _open_positions_per_employee(history: DataFrame) -> DataFrame:
    """Open positions, salary sum and salary count per employee (one row each)."""
    return _open(history).groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("__positions"),
        F.sum("salary").alias("__salary_sum"),
        F.count("salary").alias("__salary_n"),
    )


def department_workforce(m: Model) -> DataFrame:
    """Per department: current positions, share of all of them, mean salary.

    History is reduced to one row per employee before the join, and the share
    divides by a scalar-subquery total over the per-department rows.
    """
    per_emp = _open_positions_per_employee(m.employee_job_history).join(m.employee.select("emp_id", "dept_id"), "emp_id")
    per_dept = per_emp.groupBy("dept_id").agg(
        F.sum("__positions").alias("headcount"),
        F.sum("__salary_sum").alias("__salary_sum"),
        F.sum("__salary_n").alias("__salary_n"),
    ).join(m.department, "dept_id")
    total = per_dept.agg(F.sum("headcount")).scalar()
    # Tenths of a percent in whole numbers: a quotient would be rounded twice.
    share = F.expr("(2000 * headcount + __total) div (2 * __total) / 10D")
    return per_dept.withColumn("__total", total).select(
        F.col("dept_nm").alias("department"),
        F.col("headcount").cast("long").alias("headcount"),
        share.alias("share_pct"),
        _mean("__salary_sum", "__salary_n").alias("mean_salary"),
    )


def title_distribution(m: Model) -> DataFrame:
    """Positions per title over the whole history."""
    counts = m.employee_job_history.groupBy("title_id").agg(F.count(F.lit(1)).alias("position_count"))
    return counts.join(m.job_title, "title_id").select(
        F.col("title_nm").alias("job_title"), "position_count"
    )


def location_distribution(m: Model) -> DataFrame:
    """Positions per office (the employee's location) over the whole history."""
    per_emp = m.employee_job_history.groupBy("emp_id").agg(F.count(F.lit(1)).alias("__n"))
    per_loc = per_emp.join(m.employee.select("emp_id", "location_id"), "emp_id").groupBy("location_id").agg(
        F.sum("__n").alias("position_count")
    )
    return per_loc.join(m.location, "location_id").select(
        F.col("location_nm").alias("location"), "city", "state", F.col("position_count").cast("long")
    )


def office_year_positions(m: Model) -> DataFrame:
    """Positions started per office and calendar year (current and past), for
    space planning: the office is the employee's. History is counted per
    (employee, year) before joining, so the join carries one row per
    employee-year rather than one per position."""
    per_emp_year = (
        m.employee_job_history.where(F.col("start_dt").isNotNull())
        .groupBy("emp_id", F.year("start_dt").alias("start_year"))
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    per_office = per_emp_year.join(m.employee.select("emp_id", "location_id"), "emp_id").groupBy(
        "location_id", "start_year"
    ).agg(F.sum("__n").alias("positions_started"))
    return per_office.join(m.location, "location_id").select(
        F.col("location_nm").alias("location"), "start_year", F.col("positions_started").cast("long")
    )


def multiple_open_positions(history: DataFrame) -> DataFrame:
    """Employees holding more than one open position."""
    return (
        _open(history).where(F.col("emp_id").isNotNull())
        .groupBy("emp_id").agg(F.count(F.lit(1)).alias("open_positions"))
        .where(F.col("open_positions") > 1)
    )


def approx_distinct_employees(staged: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct employee ids per trimmed department name (HyperLogLog++).

    Each task keeps a fixed-size sketch per department, so memory does not
    grow with the number of employees; 1% standard error keeps estimates well
    inside 5%.
    """
    return staged.groupBy(F.trim("department_nm").alias("department")).agg(
        F.approx_count_distinct("emp_id", relative_sd).cast("double").alias("approx_employees")
    )


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB).

_VIEW_JOINS = """
  FROM employee_job_history h
  JOIN employee e ON e.emp_id = h.emp_id
  JOIN job_title t ON t.title_id = h.title_id
  JOIN department d ON d.dept_id = e.dept_id
  JOIN location l ON l.location_id = e.location_id
  LEFT JOIN education_level ed ON ed.edu_id = e.edu_id
"""

EMPLOYEE_PUBLIC_SQL = MODEL_SQL + """
SELECT e.emp_id, e.emp_nm, e.email, e.hire_dt, t.title_nm AS job_title, d.dept_nm AS department, e.manager_nm,
       l.location_nm AS location, l.city AS office_city, l.state AS office_state, ed.edu_level AS education_level
""" + _VIEW_JOINS + " WHERE h.end_dt IS NULL"

EMPLOYEE_FULL_SQL = MODEL_SQL + """
SELECT e.emp_id, e.emp_nm, e.email, e.hire_dt, t.title_nm AS job_title, d.dept_nm AS department, e.manager_nm,
       l.location_nm AS location, h.salary, h.start_dt, h.end_dt, ed.edu_level AS education_level
""" + _VIEW_JOINS + " WHERE h.end_dt IS NULL"

FLAT_EXPORT_SQL = MODEL_SQL + """
SELECT e.emp_id AS EMP_ID, e.emp_nm AS EMP_NM, e.email AS EMAIL, e.hire_dt AS HIRE_DT, t.title_nm AS JOB_TITLE,
       h.salary AS SALARY, d.dept_nm AS DEPARTMENT, e.manager_nm AS MANAGER, h.start_dt AS START_DT,
       h.end_dt AS END_DT, l.location_nm AS LOCATION, e.address AS ADDRESS, e.city AS CITY, e.state AS STATE,
       ed.edu_level AS "EDUCATION LEVEL"
""" + _VIEW_JOINS

ROSTER_SQL = MODEL_SQL + """
SELECT e.emp_id, e.emp_nm AS employee_name, t.title_nm AS job_title, d.dept_nm AS department
""" + _VIEW_JOINS + " WHERE h.end_dt IS NULL ORDER BY department ASC NULLS LAST, employee_name ASC NULLS LAST"

HEADCOUNT_SQL = MODEL_SQL + """
SELECT d.dept_nm AS department, count(*) AS employee_count
FROM employee e JOIN department d ON d.dept_id = e.dept_id
GROUP BY d.dept_nm ORDER BY employee_count DESC, department
"""

POSITION_COUNTS_SQL = MODEL_SQL + """
SELECT count(*) AS total_rows, CAST(count(*) FILTER (WHERE end_dt IS NULL) AS BIGINT) AS current_positions,
       CAST(count(*) FILTER (WHERE end_dt IS NOT NULL) AS BIGINT) AS past_positions
FROM employee_job_history
"""

RECORD_TYPE_COUNTS_SQL = MODEL_SQL + """
SELECT CASE WHEN end_dt IS NULL THEN 'Current' ELSE 'Historical' END AS record_type, count(*) AS row_count
FROM employee_job_history GROUP BY 1
"""

DATASET_PROFILE_SQL = MODEL_SQL + """
SELECT (SELECT count(*) FROM staged) AS staged_rows,
       (SELECT count(*) FROM employee) AS employees,
       (SELECT count(*) FROM employee_job_history) AS history_rows,
       (SELECT count(*) FROM employee_job_history WHERE end_dt IS NOT NULL) AS historical_rows,
       (SELECT count(*) FROM department) AS departments,
       (SELECT count(*) FROM job_title) AS job_titles,
       (SELECT count(*) FROM location) AS locations,
       (SELECT count(*) FROM education_level) AS education_levels,
       (SELECT CAST(min(year(hire_dt)) AS INTEGER) FROM employee) AS first_hire_year,
       (SELECT CAST(max(year(hire_dt)) AS INTEGER) FROM employee) AS last_hire_year,
       (SELECT min(salary) FROM employee_job_history) AS min_salary,
       (SELECT max(salary) FROM employee_job_history) AS max_salary,
       (SELECT CAST(sum(salary) AS DOUBLE) / CAST(count(salary) AS DOUBLE)
          FROM employee_job_history WHERE end_dt IS NULL) AS mean_current_salary
"""

DEPARTMENT_WORKFORCE_SQL = MODEL_SQL + """
, per AS (
  SELECT d.dept_nm AS department, count(*) AS headcount, sum(h.salary) AS s, count(h.salary) AS n
  FROM employee_job_history h JOIN employee e ON e.emp_id = h.emp_id JOIN department d ON d.dept_id = e.dept_id
  WHERE h.end_dt IS NULL GROUP BY d.dept_nm
)
SELECT department, headcount,
       CAST((2000 * headcount + sum(headcount) OVER ()) // (2 * sum(headcount) OVER ()) AS DOUBLE) / 10 AS share_pct,
       CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / CAST(n AS DOUBLE) END AS mean_salary
FROM per
"""

TITLE_DISTRIBUTION_SQL = MODEL_SQL + """
SELECT t.title_nm AS job_title, count(*) AS position_count
FROM employee_job_history h JOIN job_title t ON t.title_id = h.title_id GROUP BY t.title_nm
"""

LOCATION_DISTRIBUTION_SQL = MODEL_SQL + """
SELECT l.location_nm AS location, l.city, l.state, count(*) AS position_count
FROM employee_job_history h JOIN employee e ON e.emp_id = h.emp_id JOIN location l ON l.location_id = e.location_id
GROUP BY l.location_nm, l.city, l.state
"""

MULTIPLE_OPEN_POSITIONS_SQL = MODEL_SQL + """
SELECT emp_id, count(*) AS open_positions FROM employee_job_history
WHERE end_dt IS NULL AND emp_id IS NOT NULL GROUP BY emp_id HAVING count(*) > 1
"""


def job_history_exact_sql(name: str) -> str:
    """Reference SQL of :func:`job_history_exact` for one name."""
    literal = name.replace("'", "''")
    return MODEL_SQL + f"""
SELECT e.emp_nm AS employee_name, t.title_nm AS job_title, d.dept_nm AS department, e.manager_nm,
       h.start_dt, h.end_dt, CASE WHEN h.end_dt IS NULL THEN 'Current' ELSE 'Past' END AS position_status
FROM employee_job_history h JOIN employee e ON e.emp_id = h.emp_id
JOIN job_title t ON t.title_id = h.title_id JOIN department d ON d.dept_id = e.dept_id
WHERE e.emp_nm = '{literal}' ORDER BY h.start_dt ASC NULLS LAST
"""


# Pattern rewrite for DuckDB: the same escapes as the Spark side.
DUCKDB_PATTERN = r"regexp_replace({p}, '(\\[%_\\])|\\(.)|(\\)$', '\1\2\3\3', 'gs')"


def search_job_history_sql(pattern: str) -> str:
    """Reference SQL of :func:`search_job_history` for one pattern."""
    literal = pattern.replace("'", "''")
    strict = DUCKDB_PATTERN.format(p=f"'{literal}'")
    return MODEL_SQL + f"""
SELECT e.emp_nm AS employee_name, t.title_nm AS job_title, d.dept_nm AS department, e.manager_nm AS manager_name,
       h.start_dt AS start_date, h.end_dt AS end_date,
       CASE WHEN h.end_dt IS NULL THEN 'Current' ELSE 'Past' END AS position_status
FROM employee_job_history h JOIN employee e ON e.emp_id = h.emp_id
JOIN job_title t ON t.title_id = h.title_id JOIN department d ON d.dept_id = e.dept_id
WHERE like_escape(lower(e.emp_nm), lower({strict}), '\\') ORDER BY h.start_dt ASC NULLS LAST
"""


_SAMPLE_SQL = """
, sample AS (
  SELECT arg_min(emp_nm, emp_id) AS nm FROM employee
  WHERE emp_nm IS NOT NULL AND emp_id IN (SELECT emp_id FROM employee_job_history GROUP BY emp_id HAVING count(*) > 1)
)
"""

# History of the first employee (by id) with more than one position, by exact name.
JOB_HISTORY_EXACT_SAMPLE_SQL = MODEL_SQL + _SAMPLE_SQL + """
SELECT e.emp_nm AS employee_name, t.title_nm AS job_title, d.dept_nm AS department, e.manager_nm,
       h.start_dt, h.end_dt, CASE WHEN h.end_dt IS NULL THEN 'Current' ELSE 'Past' END AS position_status
FROM employee_job_history h JOIN employee e ON e.emp_id = h.emp_id
JOIN job_title t ON t.title_id = h.title_id JOIN department d ON d.dept_id = e.dept_id
WHERE e.emp_nm = (SELECT nm FROM sample) ORDER BY h.start_dt ASC NULLS LAST
"""

# Search with that employee's name lower-cased and spaces as the one-character wildcard.
SEARCH_JOB_HISTORY_SAMPLE_SQL = MODEL_SQL + _SAMPLE_SQL + """
SELECT e.emp_nm AS employee_name, t.title_nm AS job_title, d.dept_nm AS department, e.manager_nm AS manager_name,
       h.start_dt AS start_date, h.end_dt AS end_date,
       CASE WHEN h.end_dt IS NULL THEN 'Current' ELSE 'Past' END AS position_status
FROM employee_job_history h JOIN employee e ON e.emp_id = h.emp_id
JOIN job_title t ON t.title_id = h.title_id JOIN department d ON d.dept_id = e.dept_id
WHERE like_escape(lower(e.emp_nm),
                  lower(""" + DUCKDB_PATTERN.format(p="(SELECT replace(lower(nm), ' ', '_') FROM sample)") + """), '\\')
ORDER BY h.start_dt ASC NULLS LAST
"""


OFFICE_YEAR_POSITIONS_SQL = MODEL_SQL + """
SELECT l.location_nm AS location, CAST(year(h.start_dt) AS INTEGER) AS start_year, count(*) AS positions_started
FROM employee_job_history h JOIN employee e ON e.emp_id = h.emp_id JOIN location l ON l.location_id = e.location_id
WHERE h.start_dt IS NOT NULL
GROUP BY l.location_nm, year(h.start_dt)
"""

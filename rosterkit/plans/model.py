"""Building the normalised model from cleaned staging rows.

Lookups are the distinct trimmed names numbered densely in a fixed order; the
employee table keeps each person's latest row with its lookup keys resolved;
the job history keeps every position with its title key. All six builders are
pure functions of their input rows, so the same input always gives the same
tables regardless of row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.functions.text import ordinal_rank
from rosterkit.operators.keys import asc_nulls_last, assign_dense_ids, desc_nulls_first, first_per_key
from rosterkit.session import materialize
from rosterkit.spec import (
    DEPARTMENT,
    EDUCATION_LEVEL,
    EDUCATION_ORDER,
    EMPLOYEE,
    JOB_HISTORY,
    JOB_TITLE,
    LOCATION,
    TABLES_BY_NAME,
)


class Model:
    """The six model tables, by name.

    Each is given as a DataFrame or as a function that builds it. A function is
    called when its table is first read, so a job builds only what it uses, once.
    """

    department: DataFrame
    job_title: DataFrame
    location: DataFrame
    education_level: DataFrame
    employee: DataFrame
    employee_job_history: DataFrame

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        self._given = tables

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._given:
            raise AttributeError(name)
        given = self._given[name]
        table = given if isinstance(given, DataFrame) else given()
        setattr(self, name, table)
        return table

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES_BY_NAME}


def _distinct_names(clean: DataFrame, source: str, name: str) -> DataFrame:
    return clean.select(F.col(source).alias(name)).where(F.col(name).isNotNull()).distinct()


def build_department(clean: DataFrame) -> DataFrame:
    """One row per distinct trimmed department name, ids 1..n in binary name order."""
    names = _distinct_names(clean, "department_nm", "dept_nm")
    return assign_dense_ids(names, [F.col("dept_nm").asc()], "dept_id", id_type="int").select(*DEPARTMENT.columns)


def build_job_title(clean: DataFrame) -> DataFrame:
    """One row per distinct trimmed title, ids 1..n in binary name order."""
    names = _distinct_names(clean, "job_title", "title_nm")
    return assign_dense_ids(names, [F.col("title_nm").asc()], "title_id", id_type="int").select(*JOB_TITLE.columns)


def build_location(clean: DataFrame) -> DataFrame:
    """One row per trimmed location with its smallest (city, state) pair.

    Pairs compare city first, NULL after any text; ids follow binary name order.
    """
    rows = clean.where(F.col("location").isNotNull()).select(F.col("location").alias("location_nm"), "city", "state").distinct()
    offices = first_per_key(
        rows,
        ["location_nm"],
        [*asc_nulls_last(F.col("city")), *asc_nulls_last(F.col("state"))],
        ["city", "state"],
    )
    return assign_dense_ids(offices, [F.col("location_nm").asc()], "location_id", id_type="int").select(
        *LOCATION.columns
    )


def build_education_level(clean: DataFrame) -> DataFrame:
    """One row per distinct trimmed label; ids by attainment, unknown labels last by name."""
    names = _distinct_names(clean, "education_lvl", "edu_level").withColumn(
        "__rank", ordinal_rank("edu_level", EDUCATION_ORDER)
    )
    return assign_dense_ids(names, [F.col("__rank").asc(), F.col("edu_level").asc()], "edu_id", id_type="int").select(
        *EDUCATION_LEVEL.columns
    )


# Tie-break of the latest row per employee after the dates and delivery.
EMPLOYEE_TIE_COLUMNS = (
    "emp_nm", "email", "department_nm", "manager_nm", "location", "address", "city", "state", "education_lvl",
)


def latest_rank_fields() -> list:
    """Fields whose smallest tuple is an employee's latest staged row; those ranked
    as they are come by name."""
    return [
        *desc_nulls_first(F.col("hire_dt"), "date"),
        *desc_nulls_first(F.col("start_dt"), "date"),
        -F.col("batch_id"),
        -F.unix_micros(F.col("extracted_at")),
        *EMPLOYEE_TIE_COLUMNS,
    ]


def build_employee(clean: DataFrame, department: DataFrame, location: DataFrame, education: DataFrame) -> DataFrame:
    """One cleaned row per employee id, from that person's latest staged row.

    Rows whose department or location finds no lookup row are ignored.
    Latest means: hire date, then start date, descending with NULL first,
    then the latest delivery and extraction time, then the smallest remaining
    values. The lookups are joined before the
    per-employee aggregation, which runs partially on every map task so a
    pooled id with millions of rows costs one partial winner per task.
    """
    rows = (
        clean.where(F.col("emp_id").isNotNull())
        .join(department, F.col("department_nm") == F.col("dept_nm"))
        .join(location.select("location_id", "location_nm"), F.col("location") == F.col("location_nm"))
        .join(education, F.col("education_lvl") == F.col("edu_level"), "left")
    )
    keep = ["emp_nm", "email", "hire_dt", "dept_id", "manager_nm", "location_id", "address", "city", "state", "edu_id"]
    return first_per_key(rows, ["emp_id"], latest_rank_fields(), keep).select(*EMPLOYEE.columns)


def salary_decimal(c) -> F.Column:
    """Integer pay as NUMERIC(10,2); NULL when absent or too large to fit."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("decimal(10,2)")


def history_order() -> list:
    return [
        F.col("emp_id").asc_nulls_last(),
        F.col("start_dt").asc_nulls_last(),
        F.col("end_dt").asc_nulls_last(),
        F.col("title_id").asc_nulls_last(),
        F.col("salary").asc_nulls_last(),
    ]


def build_job_history(clean: DataFrame, job_title: DataFrame) -> DataFrame:
    """One row per staged position whose trimmed title resolves.

    history_id numbers rows by (emp_id, start_dt, end_dt, title_id, salary),
    NULLs last, through the distributed dense numbering.
    """
    rows = clean.join(job_title, F.col("job_title") == F.col("title_nm")).select(
        "emp_id", "title_id", salary_decimal("salary").alias("salary"), "start_dt", "end_dt"
    )
    return assign_dense_ids(rows, history_order(), "history_id").select(*JOB_HISTORY.columns)


CLEAN_SCHEMA_DDL = (
    "emp_id string, emp_nm string, email string, hire_dt date, job_title string, salary int, "
    "department_nm string, manager_nm string, start_dt date, end_dt date, location string, address string, "
    "city string, state string, education_lvl string, batch_id bigint, extracted_at timestamp"
)


def write_clean(clean: DataFrame, path: str) -> DataFrame:
    """Write cleaned rows once as Parquet and return the table read back.

    The six builders then read only the columns each needs instead of
    re-scanning and re-parsing the extract. ``path`` must not exist yet.
    """
    clean.write.parquet(path)
    return clean.sparkSession.read.schema(CLEAN_SCHEMA_DDL).parquet(path)


def write_staged_clean(extract: DataFrame, path: str) -> DataFrame:
    """Stage, clean and write the extract in one projection; return the
    cleaned staged rows read back.

    Every row is tagged with its outcome (staged or rejected) in the same
    projection that parses its dates, so dates are parsed once per row and the
    work runs wherever the rows are (a filter would be pushed below any
    repartition). The few rejected rows stay in the same files, as a folder for
    each outcome would have every task sort its rows first.
    """
    from rosterkit.plans.clean import clean_expressions
    from rosterkit.sources.extract import tag_rows

    tagged = tag_rows(extract)
    cleaned = tagged.select(*[e.alias(n) for n, e in clean_expressions().items()], "outcome")
    cleaned.write.parquet(path)
    spark = extract.sparkSession
    rows = spark.read.schema(CLEAN_SCHEMA_DDL + ", outcome string").parquet(path)
    return rows.where(F.col("outcome") == "staged").drop("outcome")


def build_model(clean: DataFrame) -> Model:
    """The six tables of the same cleaned rows, each computed when first read.

    Lookups and employees are written once, so Spark knows their size when it
    plans a join. The history has been written by its numbering.
    """
    m = Model(
        department=lambda: materialize(build_department(clean)),
        job_title=lambda: materialize(build_job_title(clean)),
        location=lambda: materialize(build_location(clean)),
        education_level=lambda: materialize(build_education_level(clean)),
        employee=lambda: materialize(build_employee(clean, m.department, m.location, m.education_level)),
        employee_job_history=lambda: build_job_history(clean, m.job_title),
    )
    return m


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) for the model, used by tests to check the builders.
# The views it reads are named like the input tables (hr_extract, ...).

STAGED_ROWS_SQL = r"""
tagged AS (
  SELECT *,
    CASE
      WHEN hire_dt IS NOT NULL AND parsed_hire IS NULL THEN 'bad_hire_dt'
      WHEN start_dt IS NOT NULL AND parsed_start IS NULL THEN 'bad_start_dt'
      WHEN end_dt IS NOT NULL AND parsed_end IS NULL THEN 'bad_end_dt'
    END AS reason
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(trim(hire_dt, ' ' || chr(9)), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(trim(hire_dt, ' ' || chr(9)), '%Y-%m-%d') AS DATE) END AS parsed_hire,
      CASE WHEN regexp_full_match(trim(start_dt, ' ' || chr(9)), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(trim(start_dt, ' ' || chr(9)), '%Y-%m-%d') AS DATE) END AS parsed_start,
      CASE WHEN regexp_full_match(trim(end_dt, ' ' || chr(9)), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(trim(end_dt, ' ' || chr(9)), '%Y-%m-%d') AS DATE) END AS parsed_end
    FROM hr_extract
  )
),
staged AS (
  SELECT emp_id, emp_nm, email, parsed_hire AS hire_dt, job_title, salary, department_nm, manager,
         parsed_start AS start_dt, parsed_end AS end_dt, location, address, city, state, education_lvl,
         batch_id, extracted_at
  FROM tagged WHERE reason IS NULL
)"""

CLEAN_ROWS_SQL = r"""
clean AS (
  SELECT emp_id, trim(emp_nm, ' ') AS emp_nm, trim(email, ' ') AS email, hire_dt,
         trim(job_title, ' ') AS job_title, salary, trim(department_nm, ' ') AS department_nm,
         CASE WHEN trim(manager, ' ') IN ('#N/A', 'None') THEN NULL ELSE trim(manager, ' ') END AS manager_nm,
         start_dt, CASE WHEN end_dt < DATE '2100-01-01' THEN end_dt END AS end_dt,
         trim(location, ' ') AS location, trim(address, ' ') AS address,
         CASE WHEN trim(city, ' ') = 'Nordhavn' THEN 'Nordhaven' ELSE trim(city, ' ') END AS city,
         state, trim(education_lvl, ' ') AS education_lvl, batch_id, extracted_at
  FROM staged
)"""

LOOKUPS_SQL = r"""
department AS (
  SELECT CAST(row_number() OVER (ORDER BY dept_nm) AS INTEGER) AS dept_id, dept_nm
  FROM (SELECT DISTINCT department_nm AS dept_nm FROM clean WHERE department_nm IS NOT NULL)
),
job_title AS (
  SELECT CAST(row_number() OVER (ORDER BY title_nm) AS INTEGER) AS title_id, title_nm
  FROM (SELECT DISTINCT job_title AS title_nm FROM clean WHERE job_title IS NOT NULL)
),
location AS (
  SELECT CAST(row_number() OVER (ORDER BY location_nm) AS INTEGER) AS location_id, location_nm, city, state
  FROM (
    SELECT location AS location_nm, city, state,
           row_number() OVER (PARTITION BY location ORDER BY city ASC NULLS LAST, state ASC NULLS LAST) AS rn
    FROM clean WHERE location IS NOT NULL
  ) WHERE rn = 1
),
education_level AS (
  SELECT CAST(row_number() OVER (ORDER BY rnk, edu_level) AS INTEGER) AS edu_id, edu_level
  FROM (
    SELECT edu_level, CASE edu_level
      WHEN 'No College' THEN 1 WHEN 'Some College' THEN 2 WHEN 'Associates Degree' THEN 3
      WHEN 'Bachelors Degree' THEN 4 WHEN 'Masters Degree' THEN 5
      WHEN 'Masters of Business Administration' THEN 6 WHEN 'Doctorate' THEN 7 ELSE 8 END AS rnk
    FROM (SELECT DISTINCT education_lvl AS edu_level FROM clean WHERE education_lvl IS NOT NULL)
  )
)"""

ENTITY_SQL = r"""
employee AS (
  SELECT emp_id, emp_nm, email, hire_dt, dept_id, manager_nm, location_id, address, city, state, edu_id
  FROM (
    SELECT c.*, d.dept_id, l.location_id, e.edu_id,
      row_number() OVER (PARTITION BY c.emp_id ORDER BY
        c.hire_dt DESC NULLS FIRST, c.start_dt DESC NULLS FIRST, c.batch_id DESC, c.extracted_at DESC,
        c.emp_nm ASC NULLS FIRST, c.email ASC NULLS FIRST, c.department_nm ASC NULLS FIRST,
        c.manager_nm ASC NULLS FIRST, c.location ASC NULLS FIRST, c.address ASC NULLS FIRST,
        c.city ASC NULLS FIRST, c.state ASC NULLS FIRST, c.education_lvl ASC NULLS FIRST) AS rn
    FROM clean c
    JOIN department d ON d.dept_nm = c.department_nm
    JOIN location l ON l.location_nm = c.location
    LEFT JOIN education_level e ON e.edu_level = c.education_lvl
    WHERE c.emp_id IS NOT NULL
  ) WHERE rn = 1
),
employee_job_history AS (
  SELECT CAST(row_number() OVER (ORDER BY emp_id ASC NULLS LAST, start_dt ASC NULLS LAST, end_dt ASC NULLS LAST,
                                 title_id ASC NULLS LAST, salary ASC NULLS LAST) AS BIGINT) AS history_id,
         emp_id, title_id, salary, start_dt, end_dt
  FROM (
    SELECT c.emp_id, t.title_id,
           TRY_CAST(c.salary AS DECIMAL(10,2)) AS salary,
           c.start_dt, c.end_dt
    FROM clean c JOIN job_title t ON t.title_nm = c.job_title
  )
)"""

# The whole model as a chain of common table expressions.
MODEL_SQL = "WITH " + ",".join([STAGED_ROWS_SQL, CLEAN_ROWS_SQL, LOOKUPS_SQL, ENTITY_SQL]) + "\n"

STAGE_EXTRACT_LOAD_SQL = "WITH " + STAGED_ROWS_SQL + "\nSELECT * FROM staged"
EXTRACT_ROW_REJECTS_SQL = (
    "WITH " + STAGED_ROWS_SQL
    + "\nSELECT emp_id, hire_dt, start_dt, end_dt, batch_id, extracted_at, reason FROM tagged WHERE reason IS NOT NULL"
)
CLEAN_STAGING_SQL = "WITH " + STAGED_ROWS_SQL + "," + CLEAN_ROWS_SQL + "\nSELECT * FROM clean"
CLEANING_CHANGES_SQL = (
    "WITH " + STAGED_ROWS_SQL + ", paired AS (SELECT s.*, "
    + "trim(emp_nm, ' ') AS n_emp_nm, trim(email, ' ') AS n_email, trim(job_title, ' ') AS n_job_title, "
    + "trim(department_nm, ' ') AS n_department_nm, "
    + "CASE WHEN trim(manager, ' ') IN ('#N/A', 'None') THEN NULL ELSE trim(manager, ' ') END AS n_manager, "
    + "trim(location, ' ') AS n_location, trim(address, ' ') AS n_address, "
    + "CASE WHEN trim(city, ' ') = 'Nordhavn' THEN 'Nordhaven' ELSE trim(city, ' ') END AS n_city, "
    + "trim(education_lvl, ' ') AS n_education_lvl, "
    + "CASE WHEN end_dt < DATE '2100-01-01' THEN end_dt END AS n_end_dt FROM staged s)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS DISTINCT FROM n_{c}) AS BIGINT) AS changed_rows FROM paired"
        for c in ("emp_nm", "email", "job_title", "department_nm", "manager", "location", "address", "city",
                  "education_lvl", "end_dt")
    )
)
BUILD_DEPARTMENT_SQL = MODEL_SQL + "SELECT * FROM department"
BUILD_JOB_TITLE_SQL = MODEL_SQL + "SELECT * FROM job_title"
BUILD_LOCATION_SQL = MODEL_SQL + "SELECT * FROM location"
BUILD_EDUCATION_LEVEL_SQL = MODEL_SQL + "SELECT * FROM education_level"
BUILD_EMPLOYEE_SQL = MODEL_SQL + "SELECT * FROM employee"
BUILD_JOB_HISTORY_SQL = MODEL_SQL + "SELECT * FROM employee_job_history"

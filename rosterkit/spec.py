"""Schemas, constraints and the cleaning rules of the workforce model.

Everything a job needs to know about table shapes lives here so that the
operators can stay generic: they take column names, limits and orders as
parameters, and the HR model is one configuration of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# ---------------------------------------------------------------- input shapes

EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("emp_id", T.StringType()),
        T.StructField("emp_nm", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("hire_dt", T.StringType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("salary", T.IntegerType()),
        T.StructField("department_nm", T.StringType()),
        T.StructField("manager", T.StringType()),
        T.StructField("start_dt", T.StringType()),
        T.StructField("end_dt", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("education_lvl", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

# Date columns of the extract, in the order a reject reason is chosen.
EXTRACT_DATE_COLUMNS = ("hire_dt", "start_dt", "end_dt")

STAGED_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.DateType() if f.name in EXTRACT_DATE_COLUMNS else f.dataType)
        for f in EXTRACT_SCHEMA.fields
    ]
)
STAGED_COLUMNS = tuple(f.name for f in STAGED_SCHEMA.fields)

# Cleaned staging has manager_nm in place of manager.
CLEAN_COLUMNS = tuple("manager_nm" if c == "manager" else c for c in STAGED_COLUMNS)

REJECT_COLUMNS = ("emp_id", "hire_dt", "start_dt", "end_dt", "batch_id", "extracted_at", "reason")

POSITION_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("emp_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("effective_dt", T.DateType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("salary", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

TITLE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("title_nm", T.StringType()),
        T.StructField("new_title_nm", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

NAME_SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("requested_by", T.StringType()),
        T.StructField("searched_at", T.TimestampType()),
    ]
)

POLICY_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("grantee", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("privilege_type", T.StringType()),
    ]
)

OBJECT_COLUMN_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
    ]
)

ACCESS_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("grantee", T.StringType()),
        T.StructField("privilege_type", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
    ]
)

# ------------------------------------------------------------ cleaning rules

# Columns trimmed of outer U+0020 spaces by the load; emp_id and state are kept as delivered.
TRIMMED_COLUMNS = ("emp_nm", "email", "job_title", "department_nm", "location", "address", "education_lvl")

# Manager texts that mean "no manager" once trimmed.
MANAGER_PLACEHOLDERS = ("#N/A", "None")

# Known misspellings of office cities: raw (trimmed) value -> corrected value.
CITY_CORRECTIONS = {"Nordhavn": "Nordhaven"}

# End dates on or after this day mark an open position.
OPEN_END_SENTINEL = "2100-01-01"

# Education labels from lowest to highest attainment; any other label ranks after them.
EDUCATION_ORDER = (
    "No College",
    "Some College",
    "Associates Degree",
    "Bachelors Degree",
    "Masters Degree",
    "Masters of Business Administration",
    "Doctorate",
)

# Salaries are NUMERIC(10,2): anything at or above this does not fit.
SALARY_LIMIT = 100_000_000

# Employee ids are the letter E followed by nine digits.
EMPLOYEE_ID_PATTERN = r"^E[0-9]{9}\z"
# Misspelt ids whose meaning is clear: other case, outer spaces, or EMP- before the digits.
MISSPELT_ID_PATTERN = r"(?i)\A *(?:E|EMP-)([0-9]{9}) *\z"

# Columns whose values many rows share, so that a rare spelling can be told from the usual one.
SHARED_NAMES = ("department_nm", "job_title", "location", "address", "city", "state", "education_lvl")

# Position status labels.
STATUS_CURRENT = "Current"
STATUS_PAST = "Past"

# ------------------------------------------------------------- model tables


@dataclass(frozen=True)
class TableSpec:
    """Declared shape and constraints of one model table."""

    name: str
    schema: T.StructType
    primary_key: str
    required: tuple[str, ...]
    unique: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


DEPARTMENT = TableSpec(
    "department",
    _schema(("dept_id", T.IntegerType()), ("dept_nm", T.StringType())),
    primary_key="dept_id",
    required=("dept_id", "dept_nm"),
    unique=("dept_nm",),
    lengths={"dept_nm": 50},
)
JOB_TITLE = TableSpec(
    "job_title",
    _schema(("title_id", T.IntegerType()), ("title_nm", T.StringType())),
    primary_key="title_id",
    required=("title_id", "title_nm"),
    unique=("title_nm",),
    lengths={"title_nm": 100},
)
LOCATION = TableSpec(
    "location",
    _schema(
        ("location_id", T.IntegerType()),
        ("location_nm", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
    ),
    primary_key="location_id",
    required=("location_id", "location_nm", "city", "state"),
    unique=("location_nm",),
    lengths={"location_nm": 50, "city": 50, "state": 2},
)
EDUCATION_LEVEL = TableSpec(
    "education_level",
    _schema(("edu_id", T.IntegerType()), ("edu_level", T.StringType())),
    primary_key="edu_id",
    required=("edu_id", "edu_level"),
    unique=("edu_level",),
    lengths={"edu_level": 50},
)
EMPLOYEE = TableSpec(
    "employee",
    _schema(
        ("emp_id", T.StringType()),
        ("emp_nm", T.StringType()),
        ("email", T.StringType()),
        ("hire_dt", T.DateType()),
        ("dept_id", T.IntegerType()),
        ("manager_nm", T.StringType()),
        ("location_id", T.IntegerType()),
        ("address", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("edu_id", T.IntegerType()),
    ),
    primary_key="emp_id",
    required=("emp_id", "emp_nm", "email", "hire_dt", "dept_id", "location_id"),
    lengths={"emp_id": 10, "emp_nm": 100, "email": 150, "manager_nm": 100, "address": 150, "city": 50, "state": 2},
    foreign_keys=(
        ("dept_id", "department", "dept_id"),
        ("location_id", "location", "location_id"),
        ("edu_id", "education_level", "edu_id"),
    ),
)
JOB_HISTORY = TableSpec(
    "employee_job_history",
    _schema(
        ("history_id", T.LongType()),
        ("emp_id", T.StringType()),
        ("title_id", T.IntegerType()),
        ("salary", T.DecimalType(10, 2)),
        ("start_dt", T.DateType()),
        ("end_dt", T.DateType()),
    ),
    primary_key="history_id",
    required=("history_id", "emp_id", "title_id", "salary", "start_dt"),
    foreign_keys=(("emp_id", "employee", "emp_id"), ("title_id", "job_title", "title_id")),
)

# Dependency order: lookups first, then the entity, then its history.
MODEL_TABLES = (DEPARTMENT, JOB_TITLE, LOCATION, EDUCATION_LEVEL, EMPLOYEE, JOB_HISTORY)
TABLES_BY_NAME = {t.name: t for t in MODEL_TABLES}
LOOKUPS = (DEPARTMENT, JOB_TITLE, LOCATION, EDUCATION_LEVEL)

# Row rules of the quarantining load, checked on cleaned staging rows in this order.
QUARANTINE_REQUIRED = (
    "emp_id", "emp_nm", "email", "hire_dt", "start_dt", "job_title",
    "department_nm", "location", "city", "state", "salary",
)
QUARANTINE_LENGTHS = {
    "emp_id": 10, "emp_nm": 100, "email": 150, "manager_nm": 100, "address": 150, "city": 50,
    "state": 2, "department_nm": 50, "job_title": 100, "location": 50, "education_lvl": 50,
}

# Which cleaned staging column feeds each length-limited model column.
DOMAIN_FEEDS = (
    ("employee", "emp_id", "emp_id"),
    ("employee", "emp_nm", "emp_nm"),
    ("employee", "email", "email"),
    ("employee", "manager_nm", "manager_nm"),
    ("employee", "address", "address"),
    ("employee", "city", "city"),
    ("employee", "state", "state"),
    ("department", "dept_nm", "department_nm"),
    ("job_title", "title_nm", "job_title"),
    ("location", "location_nm", "location"),
    ("location", "city", "city"),
    ("location", "state", "state"),
    ("education_level", "edu_level", "education_lvl"),
)

# Views over the model, with their column counts as published.
VIEW_NAMES = ("vw_employee_public", "vw_employee_full", "vw_flat_export")

"""The change audit between the model before and after the latest delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.operators.audit import diff
from rosterkit.plans.model import (
    CLEAN_ROWS_SQL,
    ENTITY_SQL,
    LOOKUPS_SQL,
    STAGED_ROWS_SQL,
    Model,
    build_model,
)

AUDITED_COLUMNS = (
    "emp_nm", "email", "hire_dt", "dept_nm", "manager_nm", "location_nm", "address", "city", "state", "edu_level",
)


def named_employees(m: Model) -> DataFrame:
    """Employees with lookup keys replaced by their names, which stay
    comparable across builds while ids may shift."""
    return (
        m.employee.join(m.department, "dept_id", "left")
        .join(m.location.select("location_id", "location_nm"), "location_id", "left")
        .join(m.education_level, "edu_id", "left")
        .select("emp_id", *AUDITED_COLUMNS)
    )


def change_audit(clean: DataFrame) -> DataFrame:
    """(emp_id, change_type) between the model built without the latest
    delivery and the model built from all deliveries."""
    latest = clean.agg(F.max("batch_id")).first()[0]
    before = build_model(clean.where(F.col("batch_id") < F.lit(latest)))
    after = build_model(clean)
    return diff(named_employees(before), named_employees(after), "emp_id", AUDITED_COLUMNS)


def _model_ctes(where: str, suffix: str) -> str:
    """The model CTEs over staged rows filtered by ``where``, names suffixed."""
    body = ",".join([STAGED_ROWS_SQL, CLEAN_ROWS_SQL, LOOKUPS_SQL, ENTITY_SQL])
    body = body.replace("FROM tagged WHERE reason IS NULL", f"FROM tagged WHERE reason IS NULL AND {where}")
    for name in ("tagged", "staged", "clean", "department", "job_title", "location", "education_level",
                 "employee_job_history", "employee"):
        body = body.replace(f"{name} AS (", f"{name}{suffix} AS (")
        body = body.replace(f"FROM {name} ", f"FROM {name}{suffix} ").replace(f"FROM {name}\n", f"FROM {name}{suffix}\n")
        body = body.replace(f"JOIN {name} ", f"JOIN {name}{suffix} ")
    return body


_NAMED = """
named{s} AS (
  SELECT e.emp_id, e.emp_nm, e.email, e.hire_dt, d.dept_nm, e.manager_nm, l.location_nm, e.address, e.city, e.state,
         ed.edu_level
  FROM employee{s} e LEFT JOIN department{s} d ON d.dept_id = e.dept_id
  LEFT JOIN location{s} l ON l.location_id = e.location_id LEFT JOIN education_level{s} ed ON ed.edu_id = e.edu_id
)"""

CHANGE_AUDIT_SQL = (
    "WITH latest AS (SELECT max(batch_id) AS b FROM hr_extract WHERE batch_id IN (SELECT batch_id FROM ("
    "WITH " + STAGED_ROWS_SQL + " SELECT batch_id FROM staged))),"
    + _model_ctes("batch_id < (SELECT b FROM latest)", "_b") + ","
    + _model_ctes("TRUE", "_a") + ","
    + _NAMED.format(s="_b") + "," + _NAMED.format(s="_a") + """
SELECT coalesce(a.emp_id, b.emp_id) AS emp_id,
       CASE WHEN b.emp_id IS NULL THEN 'inserted' WHEN a.emp_id IS NULL THEN 'deleted' ELSE 'updated' END AS change_type
FROM named_b b FULL OUTER JOIN named_a a ON a.emp_id = b.emp_id
WHERE b.emp_id IS NULL OR a.emp_id IS NULL
   OR (a.emp_nm, a.email, a.hire_dt, a.dept_nm, a.manager_nm, a.location_nm, a.address, a.city, a.state, a.edu_level)
      IS DISTINCT FROM
      (b.emp_nm, b.email, b.hire_dt, b.dept_nm, b.manager_nm, b.location_nm, b.address, b.city, b.state, b.edu_level)
"""
)

"""Ready-to-run jobs over a folder of input tables.

Each function takes a session and the folder holding the input tables
(``hr_extract.parquet``, ``position_events.parquet``, ...) and returns the
job's result as a lazy DataFrame. Jobs that write (staging, publishing,
merges, streams) write under a fresh folder inside the session's shared
checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from rosterkit.operators import checks as K
from rosterkit.operators.misspellings import misspellings
from rosterkit.plans import audit as AU
from rosterkit.plans import clean as C
from rosterkit.plans import feed as FD
from rosterkit.plans import model as M
from rosterkit.plans import reports as R
from rosterkit.plans import titles as TT
from rosterkit.plans import update as UP
from rosterkit.session import work_path
from rosterkit.sources import deliveries as DL
from rosterkit.sources import extract as X
from rosterkit.sources import feeds
from rosterkit.spec import EMPLOYEE_ID_PATTERN, LOOKUPS, MISSPELT_ID_PATTERN, MODEL_TABLES, SHARED_NAMES
from rosterkit.streaming import headcount as SH
from rosterkit.streaming import ingest as SI


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows whose dates parse, with typed dates."""
    return X.stage_rows(X.read_extract(spark, _path(data_dir, "hr_extract")))


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows cleaned as the load cleans them (lazy)."""
    return C.clean_staging(staged_rows(spark, data_dir))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned staged rows written once to the shared work folder and read back."""
    return M.write_staged_clean(X.read_extract(spark, _path(data_dir, "hr_extract")), work_path(spark, "clean"))


def model(spark: SparkSession, data_dir: str) -> M.Model:
    """The model of the extract; each table is built when a job first reads it."""
    return M.build_model(clean_table(spark, data_dir))


# ------------------------------------------------------------------ staging

def stage_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staged and quarantined extract rows in one pass; return the staged rows."""
    out = work_path(spark, "staging")
    X.write_staging(X.read_extract(spark, _path(data_dir, "hr_extract")), out)
    return X.read_staged(spark, out)


def extract_row_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows refused because a date text does not parse, with the reason."""
    return X.rejected_rows(X.read_extract(spark, _path(data_dir, "hr_extract")))


def clean_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows cleaned as the load cleans them."""
    return clean_rows(spark, data_dir)


def cleaning_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned column, how many staged rows the cleaning changed."""
    return C.cleaning_changes(staged_rows(spark, data_dir))


# ------------------------------------------------------------------ builders

def build_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department lookup: distinct trimmed names, ids in binary name order."""
    return M.build_department(clean_rows(spark, data_dir))


def build_job_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job-title lookup: distinct trimmed titles, ids in binary name order."""
    return M.build_job_title(clean_rows(spark, data_dir))


def build_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Office lookup: one row per location with its smallest (city, state) pair."""
    return M.build_location(clean_rows(spark, data_dir))


def build_education_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education lookup: ids by attainment, unknown labels last by name."""
    return M.build_education_level(clean_rows(spark, data_dir))


def build_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee table: each person's latest cleaned row with lookup keys."""
    return model(spark, data_dir).employee


def build_job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job history: one row per staged position with its title key."""
    return model(spark, data_dir).employee_job_history


# ------------------------------------------------------------------ reports

def employee_public(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current staff with title, department, office and education; no salary."""
    return R.employee_public(model(spark, data_dir))


def employee_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current staff with their open position's title, salary and dates."""
    return R.employee_full(model(spark, data_dir))


def flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model flattened back to one row per position, ordered by id and start."""
    return R.flat_export(model(spark, data_dir), ordered=True)


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current staff with title and department, by department then name."""
    return R.roster(model(spark, data_dir))


def headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows per department, largest first."""
    return R.headcount(model(spark, data_dir))


def sample_employee(m: M.Model) -> tuple[str | None, str | None]:
    """(name, pattern) of the first employee by id with more than one
    position: a person whose history has something to show. The pattern is
    the name lower-cased with every space as the one-character wildcard."""
    multi = m.employee_job_history.groupBy("emp_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    row = (
        m.employee.where(F.col("emp_nm").isNotNull())
        .join(multi, "emp_id", "left_semi")
        .agg(F.min_by("emp_nm", "emp_id").alias("nm"))
        .select("nm", F.regexp_replace(F.lower("nm"), " ", "_"))
        .first()
    )
    return (row[0], row[1]) if row else (None, None)


def job_history_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of the sample employee, looked up by exact name."""
    m = model(spark, data_dir)
    return R.job_history_exact(m, sample_employee(m)[0])


def search_job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History search with a pattern built from the sample employee's name:
    lower-cased, with every space as the one-character wildcard."""
    m = model(spark, data_dir)
    return R.search_job_history(m, sample_employee(m)[1])


def position_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All, current and past positions in one row."""
    return R.position_counts(model(spark, data_dir).employee_job_history)


def record_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows per record type (Current or Historical)."""
    return R.record_type_counts(model(spark, data_dir).employee_job_history)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile: sizes, hire-year range, salary range, mean current salary."""
    clean = clean_table(spark, data_dir)
    return R.dataset_profile(clean, M.build_model(clean))


def department_workforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: current positions, share of all, mean salary."""
    return R.department_workforce(model(spark, data_dir))


def title_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions per title over the whole history."""
    return R.title_distribution(model(spark, data_dir))


def location_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions per office over the whole history."""
    return R.location_distribution(model(spark, data_dir))


def office_year_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions started per office and calendar year."""
    return R.office_year_positions(model(spark, data_dir))


def multiple_open_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees holding more than one open position."""
    return R.multiple_open_positions(model(spark, data_dir).employee_job_history)


def approx_distinct_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct employees per trimmed department name."""
    return R.approx_distinct_employees(staged_rows(spark, data_dir))


# ------------------------------------------------------------------ checks



def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every required column of the six tables."""
    return K.check_not_null(model(spark, data_dir).tables(), MODEL_TABLES)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated primary-key values of the six tables."""
    return K.check_primary_key(model(spark, data_dir).tables(), MODEL_TABLES)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated names in the four lookups."""
    return K.check_unique(model(spark, data_dir).tables(), LOOKUPS)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """References with no parent row, per child column and value."""
    return K.check_foreign_key(model(spark, data_dir).tables(), MODEL_TABLES)


def check_key_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee ids that are not E followed by nine digits."""
    return K.check_key_format(staged_rows(spark, data_dir), "emp_id", EMPLOYEE_ID_PATTERN)


def check_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offices whose rows disagree on city or state."""
    return K.check_dependency(clean_rows(spark, data_dir), "location", ["city", "state"])


# ------------------------------------------------------------------ access policy


# Role whose listings and projection the registered access jobs show.
SAMPLE_ROLE = "general_reader"


# ------------------------------------------------------------------ title edits



def title_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job titles after the logged inserts (new names only, ids in request order)."""
    return TT.title_insert_batch(model(spark, data_dir).job_title, feeds.title_requests(spark, data_dir))


def title_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job titles after the insert batch, skipping present or repeated names."""
    return TT.title_insert_batch(model(spark, data_dir).job_title, feeds.title_requests(spark, data_dir))


def title_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job titles after the logged renames, replayed in order."""
    return TT.title_update(model(spark, data_dir).job_title, feeds.title_requests(spark, data_dir))


def title_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job titles after the logged deletes, ignoring references."""
    return TT.title_delete(model(spark, data_dir).job_title, feeds.title_requests(spark, data_dir))


def title_delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete requests that must be refused because history uses the title."""
    m = model(spark, data_dir)
    return TT.title_delete_restrict(m.job_title, m.employee_job_history, feeds.title_requests(spark, data_dir))


def apply_title_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all title requests in order with refusals; write outcomes and the table."""
    m = model(spark, data_dir)
    return TT.apply_title_requests(
        m.job_title, m.employee_job_history, feeds.title_requests(spark, data_dir), work_path(spark, "titles")
    )


# ------------------------------------------------------------------ change feed


def apply_position_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job history after applying the change feed once, with a ledger and quarantine."""
    m = model(spark, data_dir)
    return FD.apply_position_feed(
        m.employee_job_history, m.employee, m.job_title, feeds.position_events(spark, data_dir),
        work_path(spark, "position-feed"),
    )


# ------------------------------------------------------------------ batch searches


# ------------------------------------------------------------------ deliveries



def change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees inserted, updated or deleted by the latest delivery."""
    return AU.change_audit(clean_table(spark, data_dir))


def stage_delivery_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every delivery to a fresh staging folder; return the staged rows."""
    root = work_path(spark, "deliveries")
    DL.append_deliveries(X.read_extract(spark, _path(data_dir, "hr_extract")), root)
    return DL.read_staging(spark, root)


def checked_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """One update of the model by deliveries, events and title edits, with all rules kept."""
    events, requests = feeds.position_events(spark, data_dir), feeds.title_requests(spark, data_dir)
    return UP.update_model(clean_table(spark, data_dir), events, requests, work_path(spark, "update"))


# ------------------------------------------------------------------ careers


def employee_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which employee id each misspelt one stands for."""
    return K.key_repairs(staged_rows(spark, data_dir), "emp_id", EMPLOYEE_ID_PATTERN, MISSPELT_ID_PATTERN, "E")


def spelling_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misspelt names of places, departments, titles and degrees, with the likely right ones."""
    return misspellings(staged_rows(spark, data_dir), SHARED_NAMES)


# ------------------------------------------------------------------ streams


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging built by streaming the extract (resumable)."""
    out = work_path(spark, "stream-ingest")
    SI.ingest_extract(spark, data_dir, out)
    return SI.ingested_staging(spark, out)


def stream_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount maintained while the extract streams in."""
    out = work_path(spark, "stream-headcount")
    SH.stream_headcount(spark, data_dir, out)
    return SH.final_headcount(spark, data_dir, out)

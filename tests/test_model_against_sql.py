"""Every job with a reference SQL statement gives the same rows as DuckDB
running that statement over the same files (sf0.001 and the odd-rows copy)."""

import pytest

import oracle
from conftest import scale_dir
from rosterkit.plans import clean as C
from rosterkit.plans import model as M
from rosterkit.plans import reports as R
from rosterkit.session import materialize
from rosterkit.sources import extract as X

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def loaded(request, spark, tmp_path_factory):
    folder = scale_dir(request.param)
    extract = X.read_extract(spark, f"{folder}/hr_extract.parquet")
    staged = X.stage_rows(extract)
    clean = M.write_clean(C.clean_staging(staged), str(tmp_path_factory.mktemp("clean") / "rows"))
    m = M.build_model(clean)
    m = M.Model(**{k: materialize(v) for k, v in m.tables().items()})
    return {"dir": folder, "extract": extract, "staged": staged, "clean": clean, "model": m}


def test_roster_order_matches(loaded):
    oracle.assert_same_rows(R.roster(loaded["model"]), loaded["dir"], R.ROSTER_SQL, ordered=False)
    got = [(r["department"], r["employee_name"]) for r in R.roster(loaded["model"]).collect()]
    assert got == sorted(got, key=lambda t: (t[0] is None, t[0] or "", t[1] is None, t[1] or ""))

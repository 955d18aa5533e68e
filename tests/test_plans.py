"""Physical plan checks: built-in expressions only, no Cartesian products,
and filters and projections pushed into the Parquet scans."""

import inspect

import pytest

from lendlake.operators import demand
from lendlake.plans import jobs

from builders import D, library
from oracle import data_dir

def _is_job(name: str) -> bool:
    f = getattr(jobs, name)
    return inspect.isfunction(f) and (
        hasattr(f, "__wrapped__")
        or (f.__module__ == jobs.__name__ and name not in ("on_library", "snapshot_tables",
                                                           "export_csv")))


REPORTS = [name for name in dir(jobs) if not name.startswith("_") and _is_job(name)]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_python_udf_and_no_cartesian_product(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan, f"{name} plans {bad}"


def test_overdue_scan_pushes_filters_and_prunes_columns(spark):
    plan = plan_of(jobs.overdue_loans(spark, data_dir("sf0.001")))
    loans_scan = [line for line in plan.splitlines() if "loans.parquet" in line][0]
    assert "IsNull(return_date)" in loans_scan and "LessThan(due_date" in loans_scan
    assert "renewals_used" not in loans_scan and "loan_date" not in loans_scan


def test_top_per_member_is_trimmed_before_the_shuffle(spark):
    plan = plan_of(jobs.member_recent_returns(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_loan_changes_are_spread_before_they_are_added_up(spark):
    lib = library(spark, books=[{"isbn": "b", "title": "t", "author": "a"}],
                  loans=[{"loan_id": 1, "book_id": "b", "member_id": 1, "loan_date": D("2024-01-02")}])
    assert "REPARTITION_BY_COL" in plan_of(demand.title_demand(lib))

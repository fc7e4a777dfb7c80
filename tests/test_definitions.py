"""Tests for the output and query plan scalability of every table job."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.event_log import recorded_work
from wattlas.__main__ import discover_table_jobs
from wattlas.definitions import SQL_FILES

JOBS = discover_table_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in SQL_FILES]


@pytest.fixture(scope="module")
def runs(spark, request, tmp_path_factory, sample_dir, awkward_dir, empty_dir):
    """Run the jobs for all selected tests concurrently, since one job leaves most cores idle.

    Yield the result futures and the execution metrics of the jobs run on the sample tables.
    """
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def run_job(dataset, name):
        return JOBS[name](spark, data_dirs[dataset]).toArrow(), data_dirs[dataset]

    test_params = [
        i.callspec.params for i in request.session.items if "results" in i.fixturenames
    ]
    cases = dict.fromkeys((params["tables"], params["name"]) for params in test_params)
    log_dir = tmp_path_factory.mktemp("jobs") / "log"
    with recorded_work(spark, log_dir) as metrics, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        futures = {
            case: pool.submit(run_job, *case) for case in cases if case[0] == "sample"
        }
    pool = ThreadPoolExecutor(max_workers=6)
    futures |= {
        case: pool.submit(run_job, *case) for case in cases if case not in futures
    }
    yield futures, metrics
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def results(runs):
    return runs[0]


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
@pytest.mark.parametrize("tables", ["empty"])
def test_estimates_and_models_return_no_rows_for_empty_input(results, tables, name):
    result, _ = results[tables, name].result()

    assert result.num_rows == 0


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sample"])
def test_every_job_returns_rows_for_sample_input(results, tables, name):
    result, _ = results[tables, name].result()

    assert result.num_rows > 0


def test_plans_contain_no_cross_joins_or_row_wise_python_udfs(runs):
    futures, metrics = runs

    assert len(metrics.plans) >= sum(dataset == "sample" for dataset, _ in futures)
    for operator in "CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython":
        assert [plan for plan in metrics.plans if operator in plan] == []


@pytest.mark.parametrize("name", ["top_sector_per_department", "commune_summary"])
def test_core_aggregations_shuffle_once_and_prune_geometry(
    spark, sample_dir, capsys, name
):
    JOBS[name](spark, sample_dir).explain("formatted")

    plan = capsys.readouterr().out
    assert plan.count(") Scan parquet") == plan.count(") Exchange") == 1
    assert "partial_sum" in plan
    assert "geo_shape" not in plan


@pytest.mark.parametrize("name", ["top_communes_per_department", "typical_communes"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, capsys, name):
    JOBS[name](spark, sample_dir).explain()

    assert "row_number(), 10, Partial" in capsys.readouterr().out

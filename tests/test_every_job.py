"""Check that every job runs on empty tables and matches its reference SQL, if it has any."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from jointstats.catalog import all_jobs, load_reference_sql
from jointstats.plans.registry import SECRETS
from tests.comparison import assert_same_rows, get_query_plan, run_sql, written_plans
from tests.tables import SAMPLE_SECRETS, append_rows

JOBS = all_jobs()

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory):
    empty_dir = append_rows(sample_dir, tmp_path_factory.mktemp("empty"), {})
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(spark, folders, request):
    """Yield a (rows, plan) future per selected case, run concurrently as planning time dominates."""

    def run_job(name, folder):
        with written_plans(spark) as plans:
            result = JOBS[name](spark, folders[folder])
        return result.toArrow(), "\n".join([*plans, get_query_plan(result)])

    selected = [item for item in request.session.items if "runs" in item.fixturenames]
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_jobs_raise_when_required_secrets_are_missing(spark, small_dir, no_secrets):
    jobs_with_secrets = [
        job
        for job in JOBS.values()
        if SECRETS.keys() & inspect.signature(job).parameters
    ]
    assert len(jobs_with_secrets) > 40
    for job in jobs_with_secrets:
        with pytest.raises(ValueError, match="JOINTSTATS_.* is required"):
            job(spark, small_dir)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if load_reference_sql(job)]
)
@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_job_matches_reference_sql(runs, folders, name, folder):
    rows, plan = runs[name, folder].result()
    assert_same_rows(rows, run_sql(load_reference_sql(JOBS[name]), folders[folder]))
    for forbidden in (
        *UNSCALABLE_OPERATORS,
        *" ".join(SAMPLE_SECRETS.values()).split(),
    ):
        assert forbidden not in plan

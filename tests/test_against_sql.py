"""Verify that every job with a reference SQL query returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lanewise import plain_sql
from lanewise.jobs import discover_jobs
from lanewise.operators.joins import BROADCAST_SETTING
from lanewise.operators.sequence import SKEW_THRESHOLD_SETTING
from lanewise.sources.csv_exports import BLOCK_SETTING
from tests.builders import write_tables
from tests.comparison import PlainSql, assert_same_rows

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in plain_sql.statements()]

# These jobs switch execution strategy when the ledger, a file, a group or a list of batches is large.
JOBS_WITH_LARGE_INPUT_STRATEGY = [
    "audit_sample",
    "batch_retraction",
    "check_source_integrity",
    "correction_history",
    "csv_scan",
    "delivery_latency",
    "gate_recovery",
    "ingest_exports",
    "ingest_restart",
    "layer_reconciliation",
    "payload_schema_drift",
    "raw_retention",
    "silver_incremental",
    "site_dimension",
    "speed_percentiles",
    "stream_error_alerts",
    "stream_silver_measurements",
]


def run_selected_jobs(request, spark, data_dir: str) -> dict:
    """Run a test class's jobs concurrently, since each is too small to keep all cores busy."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in names
        }


@pytest.fixture(scope="class")
def on_sample(request, spark, sample_dir):
    return run_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="class")
def on_awkward(request, spark, awkward_dir):
    return run_selected_jobs(request, spark, awkward_dir)


@pytest.fixture(scope="class")
def on_nothing(request, spark, tmp_path_factory):
    return run_selected_jobs(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.fixture(scope="class")
def as_if_large(request, spark, awkward_dir):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(SKEW_THRESHOLD_SETTING, 2)
    session.conf.set(BLOCK_SETTING, 97)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("lanewise.operators.joins.MAX_LISTED_KEYS", 0)
        patch.setattr("lanewise.operators.joins.ROWS_PER_SALT", 50)
        return run_selected_jobs(request, session, awkward_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
class TestSampleData:
    def test_job_equals_sql(self, on_sample, sample_sql, name):
        assert_same_rows(on_sample[name].result(), sample_sql[name])


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
class TestAwkwardData:
    def test_job_equals_sql(self, on_awkward, awkward_sql, name):
        assert awkward_sql[name].num_rows > 0
        assert_same_rows(on_awkward[name].result(), awkward_sql[name])


@pytest.mark.parametrize("name", JOBS_WITH_LARGE_INPUT_STRATEGY)
class TestRoutesForLargeData:
    def test_job_equals_sql(self, as_if_large, awkward_sql, name):
        assert_same_rows(as_if_large[name].result(), awkward_sql[name])


def test_standalone_sql_matches_reference(awkward_dir, awkward_sql):
    standalone_result = PlainSql(awkward_dir).connection.sql(
        plain_sql.build_standalone_sql("stitched_site_history")
    )
    assert_same_rows(
        standalone_result.to_arrow_table(), awkward_sql["stitched_site_history"]
    )

"""Tests for query plan scalability and job behaviour on empty input."""

import inspect
import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from ringledger.jobs import JOBS
from tests.compare import assert_same_rows, get_physical_plan, settings
from tests.metrics import stages_run
from tests.samples import call, make_carrier_rows, write_feeds

# Jobs that return a fixed number of rows regardless of input.
EMPTY_INPUT_ROW_COUNTS = {
    "feed_vintages": 2,
    "ledger_constraint_report": 8,
    "profile_prior_billables": 11,
    "refresh_warehouse": 10,
    "strict_load_gate": 10,
}
SOURCE_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if all(
        p.default is not p.empty
        for p in list(inspect.signature(job).parameters.values())[2:]
    )
]


@pytest.fixture(scope="module")
def empty_feeds(spark, tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", SOURCE_ONLY_JOBS)
def test_job_handles_empty_input_and_avoids_cross_joins(
    spark, empty_feeds, monkeypatch, name
):
    df_class, plans = type(spark.range(1)), []
    get_writer = df_class.write.fget

    def spy_write(df):
        plans.append(get_physical_plan(df))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(spy_write))
    result = JOBS[name](spark, empty_feeds)
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", "".join([*plans, get_physical_plan(result)])
    )
    assert len(result.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_billing_shuffles_deliveries_once_and_prunes_columns(spark, sample_feeds):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(JOBS["billable_leads"](spark, sample_feeds))
    assert len(re.findall(r"hashpartitioning\(af_acct", plan)) == 1
    assert "SortMergeJoin" not in plan and "rangepartitioning" not in plan
    assert "Not(EqualTo(practice_id,0))" in plan
    assert "sent_emails_to" not in plan and "carrier_rows" not in plan


def test_call_fields_are_parsed_once_and_only_if_needed(spark, sample_feeds):
    plan = get_physical_plan(JOBS["toll_account_audit"](spark, sample_feeds))
    assert len(re.findall(r"RLIKE\(number_orig", plan)) == 1
    assert "duration" not in plan


def test_large_report_is_reconciled_in_tasks_of_bounded_size(
    spark, feeds_with, monkeypatch
):
    monkeypatch.setattr("ringledger.operators.sizing.ROWS_PER_TASK", 100)
    calls = [call("2022-12-05 10:00:00", caller % 2_000) for caller in range(2_996)]
    feeds = feeds_with(
        carrier_rows=make_carrier_rows("a.tab.gz", *calls, call("2022-12-05 noon"))
    )
    with stages_run(spark) as stages:
        counts_df = JOBS["carrier_file_reconciliation"](spark, feeds)
        assert_same_rows(counts_df, [("a.tab.gz", False, 3_000, 3, 1, 996, 2_000)])
    assert any(
        stage.numTasks() >= 30 and stage.shuffleWriteRecords() > 2_000
        for stage in stages
    )


def test_latest_files_are_selected_before_shuffle(spark, sample_feeds):
    plan = get_physical_plan(JOBS["freshness_report"](spark, sample_feeds))
    assert "row_number(), 5, Partial" in plan


@pytest.mark.parametrize(
    "name", ["unpack_inbox", "ingest_toll_json", "caller_identity_groups"]
)
def test_python_tasks_do_not_require_package_on_executors(
    spark, sample_feeds, monkeypatch, name
):
    df_class, pickled_tasks = type(spark.range(1)), []
    map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, task, schema):
        pickled_tasks.append(cloudpickle.dumps(task))
        return map_in_arrow(df, task, schema)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    JOBS[name](spark, sample_feeds)
    script = "import pickle, sys; sys.modules['ringledger'] = None; pickle.load(sys.stdin.buffer)"
    assert pickled_tasks
    for task in pickled_tasks:
        subprocess.run(
            [sys.executable, "-c", script], input=task, check=True, timeout=60
        )

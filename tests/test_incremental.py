"""Test that incremental merges match a full load, even after interruptions and replays."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, input_file_name, lit

from ringledger import Feeds
from ringledger.billing.deliveries import delivery_history
from ringledger.billing.leads import billable_leads
from ringledger.incremental.batches import monthly_batches
from ringledger.incremental.calls import (
    merge_new_reports,
    merge_reports,
    restate_call_accounts,
)
from ringledger.incremental.db_calls import upsert_db_lookback
from ringledger.incremental.leads import (
    merge_billable_leads,
    merge_deliveries,
    get_leads_table,
)
from ringledger.loads.calls import from_stored_calls, load_calls
from ringledger.loads.db_calls import load_recent_db_calls
from ringledger.loads.tolls import toll_account_map
from ringledger.models.propensity import call_lead_propensity
from ringledger.plans.refresh import refresh
from ringledger.quality.carrier import toll_account_audit
from ringledger.sqltext import render_sql
from ringledger.storage.loaded_files import filter_by_files
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    settings,
)
from tests.faults import stopping_at
from tests.metrics import stages_run
from tests.samples import (
    ANN,
    BO,
    OTHER_TOLL,
    PRACTICE_SHEET,
    TOLL,
    TOLL_SHEET,
    UNMAPPED_TOLL,
    call,
    make_form_lead,
    make_file_metadata,
    message,
    make_carrier_rows,
    make_message_rows,
)


def test_report_merge_resumes_and_is_idempotent(spark, awkward_feeds, warehouse):
    with stopping_at("merged_carrier_files", commit_no=2):
        merge_new_reports(spark, awkward_feeds, warehouse)
    merge_new_reports(spark, awkward_feeds, warehouse)
    feeds = Feeds(spark, awkward_feeds)
    carrier_df = feeds.table("carrier_rows")
    merge_reports(
        warehouse, carrier_df, toll_account_map(spark, feeds), None, feeds.zone
    )

    version = warehouse.table("att_data").manifest().version
    merged_df = merge_new_reports(spark, awkward_feeds, warehouse)
    assert warehouse.table("att_data").manifest().version == version
    assert_matches_sql(merged_df, render_sql("merged_calls"), awkward_feeds)
    merged_files_df = warehouse.read("merged_carrier_files").select("file_path")
    assert_same_rows(merged_files_df, carrier_df.select("file_path").distinct())


def test_new_report_rewrites_only_affected_partitions(spark, feeds_with, warehouse):
    old_rows = make_carrier_rows(
        "a.tab.gz", call("2022-12-05 10:00:00"), call("2023-01-05 10:00:00")
    )
    new_rows = make_carrier_rows("b.tab.gz", call("2023-01-06 10:00:00"))
    files = [
        make_file_metadata("a.tab.gz", "2023-01-06"),
        make_file_metadata("b.tab.gz", "2023-01-07"),
    ]
    merge_new_reports(
        spark, feeds_with(carrier_rows=old_rows, lake_files=files), warehouse
    )
    paths_before = set(warehouse.table("att_data").paths())
    combined_feeds = feeds_with(carrier_rows=old_rows + new_rows, lake_files=files)
    assert merge_new_reports(spark, combined_feeds, warehouse).count() == 3
    (unchanged_path,) = paths_before & set(warehouse.table("att_data").paths())
    assert unchanged_path.endswith("month=2022-12-01")


def test_merge_shuffles_only_potential_duplicates(spark, feeds_with, warehouse):
    timestamp = "2023-01-05 10:00:00"
    old_rows = make_carrier_rows(
        "b.tab.gz", *[call(timestamp, caller) for caller in range(2_000)]
    )
    new_rows = make_carrier_rows("a.tab.gz", call(timestamp, 7), call(timestamp, 2_000))
    load_calls(spark, feeds_with(carrier_rows=old_rows), warehouse)
    combined_feeds = feeds_with(carrier_rows=old_rows + new_rows)
    with stages_run(spark) as stages:
        merged_df = merge_new_reports(spark, combined_feeds, warehouse)
    assert max(stage.shuffleWriteRecords() for stage in stages) < 100
    assert_same_rows(merged_df.drop("first_batch"), load_calls(spark, combined_feeds))


def test_file_filter_avoids_shuffle_when_few_files_are_excluded(spark, monkeypatch):
    for module in ("operators.joins", "storage.loaded_files"):
        patch_target = f"ringledger.{module}.is_small"
        monkeypatch.setattr(patch_target, lambda df, *_: df.count() < 10, raising=False)
    input_df = spark.range(300).selectExpr(
        "string(nullif(id % 50, 0)) AS file_path", "id"
    )
    files_df = (
        spark.range(60)
        .filter("id NOT IN (20, 30)")
        .selectExpr("string(id) AS file_path")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = filter_by_files(input_df, files_df.union(files_df))
        assert "hashpartitioning" not in get_physical_plan(filtered_df)
        assert_same_rows(filtered_df, input_df.join(files_df, "file_path", "left_semi"))


def test_large_backlog_is_staged_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr("ringledger.operators.sizing.ROWS_PER_TASK", 200)
    january = date(2023, 1, 1)
    backlog_df = spark.range(4_000, numPartitions=1).withColumn("batch", lit(january))
    ((month, batch_df),) = monthly_batches(backlog_df)
    assert month == january
    assert_same_rows(batch_df, backlog_df.select("id"))
    assert (
        max(count for _, count in batch_df.groupBy(input_file_name()).count().collect())
        < 400
    )


def test_jobs_support_calls_loaded_from_database(spark, feeds_with, warehouse):
    db_call = {
        "id": 1,
        "connected": datetime(2023, 3, 30, 10),
        "number_dial": str(TOLL),
    }
    feeds = feeds_with(
        inbound_calls=[db_call | {"number_orig": str(ANN)}],
        carrier_rows=make_carrier_rows("a.tab.gz", call("2022-12-05 10:00:00")),
    )
    refresh(Feeds(spark, feeds), warehouse)
    load_recent_db_calls(spark, feeds, warehouse)
    assert_same_rows(
        toll_account_audit(spark, warehouse).select("problem"), [("unmapped",)]
    )
    changes_df = restate_call_accounts(
        spark, feeds_with(toll_sheet=TOLL_SHEET), warehouse
    )
    assert_same_rows(changes_df.select("old_acct", "new_acct"), [(None, 1000)])
    assert call_lead_propensity(spark, warehouse).count() == 1
    merged_df = merge_new_reports(spark, feeds, warehouse)
    assert_same_rows(merged_df.select("file_path", "line_no"), [("a.tab.gz", 4)])


def test_lead_merge_resumes_and_is_idempotent(spark, awkward_feeds, warehouse):
    with stopping_at("merged_billable_leads", commit_no=3):
        merge_billable_leads(spark, awkward_feeds, warehouse)
    replayed_df = delivery_history(spark, awkward_feeds).filter(
        col("delivery_code") == "IH"
    )
    for _ in range(2):
        leads_df = merge_billable_leads(spark, awkward_feeds, warehouse)
        assert_matches_sql(leads_df, render_sql("billable_leads"), awkward_feeds)
        merge_deliveries(get_leads_table(warehouse), replayed_df)


def test_merged_leads_reflect_practice_sheet_changes(
    spark, feeds_with, warehouse, monkeypatch
):
    def merge_and_verify(**overrides):
        feeds = feeds_with(
            practice_sheet=[PRACTICE_SHEET[0] | overrides],
            message_rows=make_message_rows("messages_1000.xlsx", message("2022-12-05")),
            form_leads=[make_form_lead("1/5/2023", BO)],
        )
        merged_df = merge_billable_leads(spark, feeds, warehouse)
        assert_same_rows(merged_df, billable_leads(spark, feeds))

    merge_and_verify()
    with monkeypatch.context() as patch:
        patch_target = "ringledger.incremental.leads.monthly_batches"
        patch.setattr(
            patch_target,
            lambda _: pytest.fail("nothing is new, so nothing is to be staged"),
        )
        merge_and_verify(af_practice="Renamed")
    merge_and_verify(af_prac_id=30)


def test_only_months_with_new_rows_are_reprocessed(spark, feeds_with, warehouse):
    def merge_forms(*forms):
        feeds = feeds_with(practice_sheet=PRACTICE_SHEET, form_leads=list(forms))
        leads_df = merge_billable_leads(spark, feeds, warehouse)
        return (
            leads_df.select("callerid"),
            get_leads_table(warehouse).table.manifest().version,
        )

    _, version = merge_forms(make_form_lead("12/5/2022"), make_form_lead("1/5/2023"))
    callers_df, next_version = merge_forms(
        make_form_lead("12/5/2022"),
        make_form_lead("1/5/2023"),
        make_form_lead("1/6/2023", BO),
    )
    assert next_version == version + 1
    assert_same_rows(callers_df, [(ANN,), (BO,)])


def test_lookback_upsert_resumes_and_is_idempotent(spark, awkward_feeds, warehouse):
    with stopping_at("db_calls_vntge", commit_no=2):
        upsert_db_lookback(spark, awkward_feeds, warehouse)
    for _ in range(2):
        calls_df = upsert_db_lookback(spark, awkward_feeds, warehouse)
        assert_matches_sql(calls_df, render_sql("upserted_db_calls"), awkward_feeds)
    assert_same_rows(warehouse.read("db_calls_vntge"), [(datetime(2023, 4, 1),)])


def test_restating_accounts_does_not_require_source_reports(
    spark, feeds_with, warehouse
):
    rows = make_carrier_rows(
        "a.tab.gz",
        call("2022-11-05 10:00:00"),
        call("2022-12-05 10:00:00", toll=OTHER_TOLL),
        call("2022-12-06 10:00:00", toll=UNMAPPED_TOLL),
    )
    load_calls(spark, feeds_with(carrier_rows=rows, toll_sheet=TOLL_SHEET), warehouse)
    table = warehouse.table("att_data")
    revised_sheet = [*TOLL_SHEET]
    revised_sheet[1] = {"row_no": 1, "toll": str(UNMAPPED_TOLL), "af_acct": "3000"}
    paths_before = set(table.paths())
    sheet_only_feeds = feeds_with(toll_sheet=revised_sheet)

    with stopping_at("att_data"):
        restate_call_accounts(spark, sheet_only_feeds, warehouse)
    changes_df = restate_call_accounts(spark, sheet_only_feeds, warehouse)
    assert_same_rows(
        changes_df.select("old_acct", "new_acct"), [(2000, None), (None, 3000)]
    )
    reloaded_df = load_calls(
        spark, feeds_with(carrier_rows=rows, toll_sheet=revised_sheet)
    )
    assert_same_rows(
        from_stored_calls(table.read()).select(reloaded_df.columns), reloaded_df
    )
    assert len(paths_before & set(table.paths())) == 1

    assert restate_call_accounts(spark, sheet_only_feeds, warehouse).count() == 0
    assert table.manifest().version == 2
    assert_same_rows(warehouse.read("call_account_changes"), changes_df)

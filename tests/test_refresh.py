"""Tests for the daily refresh: restarts, reruns and read isolation."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from ringledger import Feeds, Warehouse
from ringledger.billing.leads import billable_leads
from ringledger.incremental.calls import merge_new_reports, restate_call_accounts
from ringledger.plans.client_maps import export_client_maps
from ringledger.plans.file_refresh import refresh_from_files
from ringledger.plans.refresh import (
    publish_sql_catalog,
    refresh,
    refresh_incremental,
    warehouse_contents,
)
from ringledger.plans.views import (
    expired_folders,
    open_views,
    publication_journal,
    published_tables,
)
from ringledger.sqltext import render_sql
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    settings,
)
from tests.faults import stopping_at
from tests.samples import (
    ANN,
    BO,
    CY,
    PRACTICE_SHEET,
    TOLL_SHEET,
    call,
    make_form_lead,
    make_gzip_report,
    make_inbox_rows,
    make_file_metadata,
    make_legacy_lead,
    make_carrier_rows,
    make_workbook,
    write_feeds,
)

# Maps each stored table to the job whose SQL defines its expected rows.
TABLE_TO_JOB = {
    "att_data": "clean_calls",
    "af_message_data": "clean_messages",
    "f_lead_email_form": "clean_form_leads",
    "d_practice": "clean_practices",
    "prior_billables": "clean_history",
}
VIEWS = (
    "lead_deliveries",
    "call_deliveries",
    "call_summary",
    "delivery_history",
    "billable_leads",
)


def test_restart_reruns_only_unfinished_loads(spark, awkward_feeds, warehouse):
    feeds = Feeds(spark, awkward_feeds)
    first_run_tables = {"prior_billables", "d_practice", "att_data"}
    with stopping_at("af_message_data"):
        refresh(feeds, warehouse, parallel=False)
    with pytest.raises(FileNotFoundError):
        warehouse.read("af_message_data")
    with pytest.raises(FileNotFoundError):
        open_views(warehouse)

    refresh(feeds, warehouse)
    runs = dict(
        warehouse_contents(warehouse).select("object_name", "finished_in_run").collect()
    )
    assert runs == {name: 1 if name in first_run_tables else 2 for name in runs}
    assert {warehouse.table(name).manifest().version for name in first_run_tables} == {
        1
    }
    assert warehouse.read("freshness_report").count() == 10
    for view in open_views(warehouse):
        assert_matches_sql(spark.table(view), render_sql(view), awkward_feeds)


def test_views_update_only_after_entire_refresh_succeeds(spark, tmp_path, warehouse):
    def make_feeds(*forms, history):
        tables = {"practice_sheet": PRACTICE_SHEET, "history_rows": history}
        return Feeds(
            spark, write_feeds(tmp_path / "feeds", form_leads=list(forms), **tables)
        )

    def read_published_callers():
        return open_views(warehouse)["billable_leads"].select("callerid")

    refresh(make_feeds(history=[make_legacy_lead("1/5/2022")]), warehouse)
    with stopping_at("att_data"):
        refresh(make_feeds(make_form_lead("1/5/2023", BO), history=[]), warehouse)
    assert warehouse.read("f_lead_email_form").count() == 1
    assert_same_rows(read_published_callers(), [(ANN,)])

    # The form leads changed after their load finished, so the restart must reload them. The legacy
    # billing history was imported by the first refresh and stays unchanged.
    refresh(
        make_feeds(
            make_form_lead("1/5/2023", BO), make_form_lead("1/6/2023", CY), history=[]
        ),
        warehouse,
    )
    assert_same_rows(read_published_callers(), [(ANN,), (BO,), (CY,)])
    assert_same_rows(
        billable_leads(spark, warehouse).select("callerid"), read_published_callers()
    )


@pytest.fixture(scope="module")
def catalogued(spark, awkward_feeds, tmp_path_factory):
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("catalog") / "a warehouse")
    )
    client_report = publish_sql_catalog(
        spark, awkward_feeds, warehouse, namespace="awkward"
    )
    assert_matches_sql(client_report, render_sql("client_billables"), awkward_feeds)
    return warehouse


@pytest.mark.parametrize("name", [*TABLE_TO_JOB, *VIEWS])
def test_catalog_objects_are_queryable_from_new_session(
    spark, awkward_feeds, catalogued, name
):
    df = spark.newSession().sql(f"SELECT * FROM awkward.{name}")
    assert_matches_sql(df, render_sql(TABLE_TO_JOB.get(name, name)), awkward_feeds)


@pytest.mark.parametrize(
    "view, day", [("call_deliveries", "call_date"), ("call_summary", "connect_date")]
)
def test_call_report_pushes_down_date_filter(spark, catalogued, view, day):
    for df in (open_views(catalogued)[view], spark.table(f"awkward.{view}")):
        plan = get_physical_plan(df.filter(f"{day} = DATE '2023-01-05'"))
        (pushed_filters,) = re.findall(
            r"PushedFilters: (.*)\nReadSchema: .*number_orig", plan
        )
        assert "EqualTo(call_date,2023-01-05)" in pushed_filters
        assert len(re.findall("ReadSchema: .*number_orig", plan)) == 1


@pytest.mark.parametrize("view", ["call_deliveries", "call_summary"])
def test_call_report_count_sorts_by_caller_id_and_prunes_history_column(
    spark, catalogued, view
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(open_views(catalogued)[view].groupBy().count())
    assert set(re.findall(r"Arguments: \[(\w+)#\w+ ASC", plan)) == {"callerid"}
    assert "history#" not in plan


def test_drop_unmatched_excludes_unmatched_summary_row(catalogued):
    summary = open_views(catalogued, drop_unmatched=True)["call_summary"]
    assert summary.filter("connect_date IS NULL").isEmpty()


def test_views_update_after_merge_and_restatement(spark, feeds_with, warehouse):
    old_rows = make_carrier_rows("b.tab.gz", call("2023-01-05 10:00:00"))
    duplicate = call("2023-01-05 10:00:00")
    malformed = call("x y")
    new_rows = make_carrier_rows(
        "a.tab.gz", duplicate, call("2023-01-06 10:00:00", BO), malformed
    )
    listing = [
        make_file_metadata("b.tab.gz", "2023-01-06 12:00"),
        make_file_metadata("a.tab.gz", "2023-01-07 12:00"),
    ]
    old_feeds = feeds_with(
        carrier_rows=old_rows, lake_files=listing[:1], toll_sheet=TOLL_SHEET
    )
    new_feeds = feeds_with(
        carrier_rows=old_rows + new_rows, lake_files=listing, toll_sheet=TOLL_SHEET
    )

    def assert_published(calls, day):
        for summary in (
            open_views(warehouse)["call_summary"],
            spark.table("daily.call_summary"),
        ):
            assert_same_rows(summary.select("caller_number", "af_group"), calls)
        assert_same_rows(spark.table("daily.att_vntge"), [(datetime(2023, 1, day, 6),)])

    refresh(Feeds(spark, old_feeds), warehouse, namespace="daily")
    with stopping_at("att_vntge", committed=True):
        merge_new_reports(spark, new_feeds, warehouse)
    assert_published([(ANN, 1000)], 6)
    (pinned_file,) = published_tables(warehouse).read("att_data").inputFiles()
    assert not any(
        folder in pinned_file for folder in expired_folders(warehouse, keep=1)
    )

    merge_new_reports(spark, new_feeds, warehouse)
    assert_published([(ANN, 1000), (BO, 1000)], 7)
    assert any(folder in pinned_file for folder in expired_folders(warehouse, keep=1))
    assert_same_rows(warehouse.read("rejected_calls").select("reason"), [("bad_date",)])
    remapped_feeds = feeds_with(toll_sheet=[TOLL_SHEET[0] | {"af_acct": "3"}])
    restate_call_accounts(spark, remapped_feeds, warehouse)
    assert_published([(ANN, 3), (BO, 3)], 7)


def test_incremental_refresh_resumes_and_matches_full_refresh(
    spark, awkward_feeds, warehouse
):
    partial_feeds = full_feeds = Feeds(spark, awkward_feeds)
    for name in (
        "carrier_rows",
        "message_rows",
        "lake_files",
        "toll_sheet",
        "practice_sheet",
    ):
        predicate = (
            "row_no < 3" if name.endswith("sheet") else "crc32(file_path) % 4 > 0"
        )
        partial_feeds = partial_feeds.with_input(
            name, full_feeds.table(name).filter(predicate)
        )
    refresh(partial_feeds, warehouse)
    with stopping_at("merged_message_files"):
        refresh_incremental(spark, full_feeds, warehouse)
    refresh_incremental(spark, full_feeds, warehouse)
    for view, df in open_views(warehouse).items():
        assert_matches_sql(df, render_sql(view), awkward_feeds)
    assert_matches_sql(
        warehouse.read("rejected_calls"), render_sql("rejected_calls"), awkward_feeds
    )
    refresh_incremental(spark, full_feeds, warehouse)
    assert publication_journal(warehouse).last_number() == 2


def test_refresh_from_files_uses_exported_lookups_and_resumes(
    spark, feeds_with, warehouse
):
    sheets = feeds_with(practice_sheet=PRACTICE_SHEET, toll_sheet=TOLL_SHEET)
    export_client_maps(spark, sheets, warehouse)
    lookups = (warehouse.location / "lookups").path
    headers = ["Date/Time", "Caller ID", "PracticeID"]
    contents = {
        "a.tab.gz": make_gzip_report(call("2023-01-05 10:00:00")),
        "messages_1000.xlsx": make_workbook(
            {"s": [[], headers, [datetime(2023, 1, 5), ANN, 10]]}
        ),
        "old.csv": b"callerid,af_acct,lead_delivery_date\n1,7,1/5/2022\n",
        "tolls.json": b'{"8005550100": 9999}',
        "cut off.tab.gz": b"",
    }
    feeds = feeds_with(
        inbox_files=make_inbox_rows(contents),
        form_leads=[make_form_lead("1/6/2023", BO)],
    )
    with stopping_at("af_message_data"):
        refresh_from_files(spark, feeds, warehouse, lookups=lookups)
    assert_same_rows(
        refresh_from_files(spark, feeds, warehouse, lookups=lookups),
        [
            ("att_data", 1000, 1, datetime(2023, 1, 1, 6, 4)),
            ("af_message_data", 1000, 1, datetime(2023, 1, 1, 6, 1)),
            ("d_practice", None, 2, None),
            ("f_lead_email_form", 1000, 1, None),
            ("prior_billables", 7, 1, None),
            ("lead_deliveries", 1000, 2, None),
            *[
                (view, account, 1, None)
                for view in VIEWS[1:3]
                for account in (1000, None)
            ],
            *[
                (view, *account_count, None)
                for view in VIEWS[3:]
                for account_count in ((1000, 2), (7, 1))
            ],
        ],
    )
    assert {warehouse.table(name).manifest().version for name in TABLE_TO_JOB} == {1}


def test_refresh_fails_on_corrupt_lookup(spark, feeds_with, tmp_path):
    Path(tmp_path, "practices.json").write_text('{"map": {}}')
    Path(tmp_path, "tolls.json").write_text('{"800')
    with pytest.raises(ValueError, match="tolls.json"):
        refresh_from_files(spark, feeds_with(), lookups=str(tmp_path))

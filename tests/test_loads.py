"""Tests for loader filtering, data quality reporting and warehouse writes."""

from datetime import date, datetime, timedelta

from ringledger import Feeds
from ringledger.loads.calls import load_calls, recover_clock_change_calls
from ringledger.loads.forms import load_form_leads
from ringledger.loads.history import load_prior_billables
from ringledger.loads.messages import load_messages
from ringledger.loads.practices import form_label_map
from ringledger.loads.strict import strict_load_gate
from ringledger.loads.vintages import feed_vintages
from tests.compare import assert_same_rows, records
from tests.samples import (
    PRACTICE_SHEET,
    TOLL_SHEET,
    UNMAPPED_TOLL,
    call,
    make_form_lead,
    make_file_metadata,
    message,
    make_legacy_lead,
    make_carrier_rows,
    make_message_rows,
    utc,
)


def test_call_load_writes_calls_quarantine_and_vintage_tables(
    spark, feeds_with, warehouse
):
    late_evening_call = call("2022-11-05 23:30:00")
    feeds = feeds_with(
        toll_sheet=TOLL_SHEET,
        lake_files=[
            make_file_metadata("a.tab.gz", "2022-11-06 12:00:00.9"),
            make_file_metadata("b.txt", "2023-01-01"),
        ],
        carrier_rows=[
            *make_carrier_rows(
                "b/9999 - x.tab.gz", late_evening_call | {"duration": "9:00:00"}
            ),
            *make_carrier_rows(
                "a/9999 - x.tab.gz",
                late_evening_call,
                call("11/5/2022 23:30:00", toll=UNMAPPED_TOLL, duration="--"),
                call("2022-11-06 01:30:00"),
                call("2023-03-12 02:30:00"),
                call("2022-11-05 10:00:00", number_orig="RESTRICTED"),
                {"connected_date": "TOTAL"},
            ),
            *make_carrier_rows(
                "c.tab.gz",
                call("2022-11-07 10:00:00"),
                title="No records found for report",
            ),
        ],
    )
    load_calls(spark, feeds, warehouse)
    load_calls(spark, feeds, warehouse)

    stored_df = warehouse.read("att_data").select(
        "connected", "call_date", "duration", "acct_af"
    )
    time_fields = (utc("2022-11-06 04:30"), date(2022, 11, 5))
    assert_same_rows(
        stored_df,
        [(*time_fields, timedelta(minutes=1), 1000), (*time_fields, None, None)],
    )
    assert_same_rows(
        warehouse.read("rejected_calls").select("line_no", "reason"),
        [(6, "repeated_time"), (7, "skipped_time"), (8, "bad_number_orig")],
    )
    assert records(warehouse.read("att_vntge")) == [
        {"att_vntge": datetime(2022, 11, 6, 6)}
    ]
    assert_same_rows(
        recover_clock_change_calls(spark, feeds).select("connected"),
        [(utc("2022-11-06 06:30"),), (utc("2023-03-12 08:30"),)],
    )


def test_call_load_uses_configured_time_zone(spark, feeds_with):
    feeds_dir = feeds_with(
        carrier_rows=make_carrier_rows("a.tab.gz", call("2022-11-06 01:30:00"))
    )
    calls_df = load_calls(spark, Feeds(spark, feeds_dir, zone="Europe/Berlin"))
    assert_same_rows(calls_df.select("connected"), [(utc("2022-11-06 00:30"),)])


def test_message_load_reports_issues_without_dropping_rows(
    spark, feeds_with, warehouse
):
    rows = make_message_rows(
        "messages_1000.xlsx",
        message("2022-11-05 10:00", callerid="Withheld", statecheck="tx", client="b"),
        message("2022-11-05 11:00", statecheck="TX", client="B"),
        {"caller_name": "End of report", "zipcode": "none", "client": "footer"},
    )
    assert load_messages(spark, feeds_with(message_rows=rows), warehouse).count() == 2
    assert_same_rows(
        warehouse.read("message_issues").drop("file_path", "sheet_name"),
        [
            (3, "callerid", "unreadable", "Withheld"),
            (3, "statecheck", "unknown_state", "tx"),
        ],
    )
    assert_same_rows(
        warehouse.read("message_client_domain"), [("B", 1, 1), ("b", 2, 1)]
    )
    assert records(warehouse.read("af_message_vntge")) == [{"af_message_vntge": None}]


def test_shared_label_maps_to_practice_whose_first_labelled_row_is_latest(
    spark, feeds_with
):
    practice_labels = [
        (1, "lost"),
        (2, "shared"),
        (1, "shared"),
        (3, ""),
        (None, "no id"),
        (3, None),
    ]
    rows = [
        {"row_no": row_no, "af_prac_id": practice_id, "lead_email_form": label}
        for row_no, (practice_id, label) in enumerate(practice_labels)
    ]
    labels_df = form_label_map(spark, feeds_with(practice_sheet=rows))
    assert_same_rows(labels_df, [("shared", 2), ("", 3)])


def test_form_and_history_loads_report_invalid_values(spark, feeds_with, warehouse):
    feeds = feeds_with(
        practice_sheet=PRACTICE_SHEET,
        form_leads=[make_form_lead("yesterday", label="North")] * 2,
        history_rows=[make_legacy_lead("soon", call_date="1/2/2021", toll="N/A")],
    )
    assert load_form_leads(spark, feeds, warehouse).count() == 2
    assert_same_rows(
        warehouse.read("form_lead_issues"),
        [
            ("date_submitted", "unreadable", "yesterday", 2),
            ("practice", "unresolved_label", "North", 2),
        ],
    )
    (lead,) = records(load_prior_billables(spark, feeds, warehouse))
    assert lead["lead_delivery_date"] == date(2021, 1, 2)
    issues_df = warehouse.read("prior_billables_issues")
    assert_same_rows(issues_df, [("lead_delivery_date", "unreadable", "soon", 1)])
    profile_df = warehouse.read("prior_billables_profile").filter(
        "column_name = 'toll'"
    )
    assert_same_rows(profile_df, [("toll", "bigint", 1, 0)])


def test_strict_load_preserves_existing_table_when_validation_fails(
    spark, feeds_with, warehouse
):
    clean = feeds_with(
        form_leads=[make_form_lead("1/2/2023")], practice_sheet=PRACTICE_SHEET[:1]
    )
    assert (
        strict_load_gate(spark, clean, warehouse).filter("NOT load_passes").count() == 0
    )
    dirty = feeds_with(
        form_leads=[make_form_lead("1/2/2023"), make_form_lead("soon")],
        practice_sheet=PRACTICE_SHEET,
    )
    failed_df = strict_load_gate(spark, dirty, warehouse).filter("NOT load_passes")
    assert {row.source_table for row in failed_df.collect()} == {"form_leads"}
    assert warehouse.read("f_lead_email_form").count() == 1
    assert warehouse.read("d_practice").count() == 2


def test_feed_vintages_are_written_to_separate_tables(spark, feeds_with, warehouse):
    feed_vintages(
        spark,
        feeds_with(lake_files=[make_file_metadata("messages.xlsx", "2023-01-01")]),
        warehouse,
    )
    assert records(warehouse.read("att_vntge")) == [{"att_vntge": None}]
    stored_rows = records(warehouse.read("af_message_vntge"))
    assert stored_rows == [{"af_message_vntge": datetime(2022, 12, 31, 18)}]

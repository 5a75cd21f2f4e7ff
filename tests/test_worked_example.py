"""Tests for the reports on a small dataset with hand-calculated expected results."""

from datetime import date

import pytest

from ringledger.billing.deliveries import delivery_history, lead_deliveries
from ringledger.billing.leads import billable_leads, client_billables
from ringledger.traffic.outcomes import call_deliveries, call_summary
from tests.compare import assert_same_rows, records
from tests.samples import (
    ANN,
    BO,
    CY,
    DI,
    ED,
    OTHER_TOLL,
    PRACTICE_SHEET,
    TOLL_SHEET,
    UNMAPPED_TOLL,
    call,
    make_form_lead,
    message,
    make_legacy_lead,
    make_carrier_rows,
    make_message_rows,
    write_feeds,
)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return write_feeds(
        tmp_path_factory.mktemp("example"),
        toll_sheet=TOLL_SHEET,
        practice_sheet=PRACTICE_SHEET,
        carrier_rows=make_carrier_rows(
            "calls.tab.gz",
            call("2022-11-05 10:00:00"),
            call("2022-11-07 10:00:00"),
            call("2022-11-07 11:00:00", BO, UNMAPPED_TOLL),
            call("2022-11-08 10:00:00", CY, OTHER_TOLL),
        ),
        message_rows=make_message_rows(
            "messages_1000.xlsx",
            message("2022-11-05 10:01", caller_name="Ann"),
            message("2022-11-07 10:01"),
            message("2022-11-07 11:01", BO, practice=0),
            message("2022-11-07 12:00", caller=None),
            message("2022-11-03 10:00", DI, practice=20),
        )
        + make_message_rows(
            "messages_2000.xlsx",
            message("2022-11-08 09:00", caller_name="Ann"),
            message("2022-11-04 00:00", CY, practice=99),
        ),
        form_leads=[
            make_form_lead("11/9/2022"),
            make_form_lead("11/9/2022", ED, label="unknown"),
            make_form_lead("11/9/2022", ED, label="south", lead_name=None),
        ],
        history_rows=[
            make_legacy_lead("2022-10-01", caller_name="Ann"),
            make_legacy_lead("2022-11-04", ED, 20),
        ],
    )


def test_deliveries_include_only_eligible_rows(spark, feeds):
    deliveries = lead_deliveries(spark, feeds).select("callerid", "delivery_code")
    assert_same_rows(
        deliveries, [(ANN, "AF")] * 3 + [(CY, "AF"), (DI, "AF"), (ANN, "IH")]
    )


def test_delivery_history_switches_source_at_cutover(spark, feeds):
    history = records(delivery_history(spark, feeds, ordered=True))
    assert [row["lead_delivery_date"].day for row in history] == [1, 4, 5, 7, 8, 9]
    later_cutover_df = delivery_history(spark, feeds, cutover=date(2022, 11, 9)).select(
        "callerid"
    )
    assert_same_rows(later_cutover_df, [(ANN,), (ED,), (ANN,)])


def test_caller_is_billed_once_per_account_and_practice(spark, feeds):
    columns = (
        "first_lead_delivery_date",
        "af_acct",
        "callerid",
        "caller_names",
        "delivery_codes",
    )
    leads = records(billable_leads(spark, feeds, ordered=True))
    assert [tuple(lead[name] for name in columns) for lead in leads] == [
        (date(2022, 11, 8), 2000, ANN, ["Ann"], ["AF"]),
        (date(2022, 11, 4), 2000, CY, None, ["AF"]),
        (date(2022, 10, 1), 1000, ANN, ["Ann", "Ann B"], ["AF", "BB", "IH"]),
    ]
    assert_same_rows(
        client_billables(spark, feeds).select("af_acct"), [(1000,), (2000,)]
    )


def test_calls_join_to_all_deliveries_for_same_caller(spark, feeds):
    pairs = records(call_deliveries(spark, feeds, ordered=True))
    assert [pair["att_callerid"] for pair in pairs] == [ANN] * 6 + [BO, CY, None, None]


def test_unmatched_deliveries_share_one_summary_row(spark, feeds):
    calls = [(ANN, [10]), (ANN, [10]), (BO, None), (CY, [99])]
    summary = call_summary(spark, feeds).select("caller_number", "practice_ids")
    assert_same_rows(summary, [*calls, (None, [10, 20])])
    labelled_summary = call_summary(spark, feeds, drop_unmatched=True, labelled=True)
    assert labelled_summary.columns[:3] == ["AF Group", "Connect Date", "Connect Time"]
    assert_same_rows(labelled_summary.select("Caller Number", "practice_ids"), calls)

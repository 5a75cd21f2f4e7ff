"""Boundary-condition tests for reports and audits, with hand-computed expected rows."""

from datetime import date, datetime, timedelta

from ringledger.billing.audits import (
    billable_changes,
    country_code_double_billing,
    cutover_reconciliation,
    leads_without_a_payer,
)
from ringledger.billing.ledger import ledger_reconciliation
from ringledger.quality.arrivals import feed_gaps, freshness_report, short_report_days
from ringledger.quality.carrier import (
    carrier_file_reconciliation,
    db_report_clock_offsets,
)
from ringledger.quality.messages import resent_messages
from ringledger.traffic.volume import (
    call_volume_rollup,
    peak_concurrent_calls,
    redial_sessions,
)
from tests.compare import assert_same_rows
from tests.samples import (
    ANN,
    BO,
    CY,
    DI,
    OTHER_TOLL,
    PRACTICE_SHEET,
    TOLL,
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

WORKBOOK_PATH = "messages_1000.xlsx"


def write_call_feeds(feeds_with, *calls: dict, **tables) -> str:
    return feeds_with(
        carrier_rows=make_carrier_rows("a.tab.gz", *calls),
        toll_sheet=TOLL_SHEET,
        **tables,
    )


def test_new_session_starts_only_when_gap_exceeds_30_minutes(spark, feeds_with):
    feeds = write_call_feeds(
        feeds_with,
        call("2023-01-05 23:45:00"),
        call("2023-01-06 0:15:00", duration="?"),
        call("2023-01-06 0:45:01"),
        # Daylight saving time starts between these two calls, so they are 20 minutes apart.
        *[
            call(f"2023-03-12 {time}", BO, UNMAPPED_TOLL)
            for time in ("1:50:00", "3:10:00")
        ],
    )
    assert_same_rows(
        redial_sessions(spark, feeds),
        [
            (1000, ANN, utc("2023-01-06 05:45"), utc("2023-01-06 06:15"), 2, 1, 60),
            (
                1000,
                ANN,
                utc("2023-01-06 06:45:01"),
                utc("2023-01-06 06:45:01"),
                1,
                1,
                60,
            ),
            (None, BO, utc("2023-03-12 07:50"), utc("2023-03-12 08:10"), 2, 1, 120),
        ],
    )


def test_calls_overlap_across_midnight_but_not_when_adjacent(spark, feeds_with):
    feeds = write_call_feeds(
        feeds_with,
        call("2023-01-05 10:00:00"),
        call("2023-01-05 10:01:00", BO),
        call("2023-01-05 10:01:30", CY, duration="0:00:00"),
        call("2023-01-05 23:59:30"),
        *[call("2023-01-06 0:00:29", caller) for caller in (BO, CY)],
    )
    assert_same_rows(
        peak_concurrent_calls(spark, feeds),
        [
            (1000, date(2023, 1, 5), 1, utc("2023-01-05 16:00")),
            (1000, date(2023, 1, 6), 3, utc("2023-01-06 06:00:29")),
        ],
    )


def test_rollup_counts_distinct_callers_at_every_level(spark, feeds_with):
    january = date(2023, 1, 1)
    february = date(2023, 2, 1)
    feeds = write_call_feeds(
        feeds_with,
        call("2023-01-31 23:59:59", state="IL"),
        call("2023-02-01 0:00:00", duration=None),
        call("2023-02-01 0:00:00", BO, UNMAPPED_TOLL, duration="0:03:00"),
    )
    assert_same_rows(
        call_volume_rollup(spark, feeds),
        [
            (3, 1000, january, "IL", 1, 1, 60, 60.0),
            (2, 1000, january, None, 1, 1, 60, 60.0),
            *[(level, 1000, february, None, 1, 1, 0, None) for level in (3, 2)],
            *[(level, None, february, None, 1, 1, 180, 180.0) for level in (3, 2)],
            (1, 1000, None, None, 2, 1, 60, 60.0),
            (1, None, None, None, 1, 1, 180, 180.0),
            (0, None, None, None, 3, 2, 240, 120.0),
        ],
    )


def test_feed_gaps_use_local_dates_and_flag_trailing_gap_as_open(spark, feeds_with):
    arrivals = [
        "03-27 04:59",
        "03-27 05:00",
        "03-27 20:00",
        "03-30 12:00",
        "04-02 05:00",
    ]
    files = [
        make_file_metadata(f"4100 - {i}.tab.gz", f"2023-{arrival}")
        for i, arrival in enumerate(arrivals)
    ]
    assert_same_rows(
        feed_gaps(spark, feeds_with(lake_files=files)),
        [
            ("att_data", 4100, date(2023, 3, 28), date(2023, 3, 29), 2, False),
            ("att_data", 4100, date(2023, 3, 31), date(2023, 4, 1), 2, True),
        ],
    )


def test_file_exactly_16_hours_old_is_stale(spark, feeds_with):
    seconds_by_path = {
        "x/b.tab.gz": "00",
        "x/a.tab.gz": "00",
        "c.tab.gz": "00.5",
        "c.TAB.GZ": "30",
    }
    files = [
        make_file_metadata(path, f"2023-04-01 08:00:{second}")
        for path, second in seconds_by_path.items()
    ]
    assert_same_rows(
        freshness_report(spark, feeds_with(lake_files=files)),
        [
            ("att_data", 1, "c.tab.gz", "c.tab.gz", "2023-04-01 03:00:00", True),
            ("att_data", 2, "x/a.tab.gz", "a.tab.gz", "2023-04-01 03:00:00", False),
            ("att_data", 3, "x/b.tab.gz", "b.tab.gz", "2023-04-01 03:00:00", False),
        ],
    )


def test_zero_volume_days_are_reported_through_end_of_feed(spark, feeds_with):
    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(34)]
    baseline_calls = [
        call(f"{day} 10:00:{second:02d}") for day in days[:30] for second in range(10)
    ]
    feeds = write_call_feeds(
        feeds_with, *baseline_calls, call(f"{days[-1]} 10:00:00", toll=OTHER_TOLL)
    )
    assert_same_rows(
        short_report_days(spark, feeds), [(1000, day, 0, 10.0) for day in days[30:]]
    )
    assert_same_rows(
        short_report_days(spark, feeds, through=days[30]), [(1000, days[30], 0, 10.0)]
    )


def test_late_arriving_leads_are_classified_as_new_repeat_or_backdated(
    spark, feeds_with
):
    existing_rows = make_message_rows(
        "messages a_1000.xlsx",
        *[message("2023-01-10", caller) for caller in (ANN, BO, DI)],
    )
    late_rows = make_message_rows(
        WORKBOOK_PATH,
        message("2023-01-09"),
        *[message("2023-01-10", caller) for caller in (BO, CY)],
    )
    files = [
        make_file_metadata("messages a_1000.xlsx", "2023-02-01 05:59"),
        make_file_metadata(WORKBOOK_PATH, "2023-02-01 06"),
    ]
    jan_9 = date(2023, 1, 9)
    jan_10 = date(2023, 1, 10)
    assert_same_rows(
        billable_changes(
            spark, feeds_with(message_rows=existing_rows + late_rows, lake_files=files)
        ),
        [
            (1000, ANN, 10, "backdated", 1, 2, jan_10, jan_9),
            (1000, BO, 10, "repeat", 1, 2, jan_10, jan_10),
            (1000, CY, 10, "new", 0, 1, None, jan_10),
        ],
    )


def test_cutover_reconciliation_reports_leads_outside_source_date_range(
    spark, feeds_with
):
    live_rows = make_message_rows(
        WORKBOOK_PATH,
        *[message("2022-11-03 23:59", caller) for caller in (ANN, ANN, BO)],
    )
    legacy_rows = [
        make_legacy_lead("11/4/2022"),
        make_legacy_lead("11/3/2022", BO),
        make_legacy_lead("11/4/2022", callerid="NA"),
    ]
    assert_same_rows(
        cutover_reconciliation(
            spark, feeds_with(message_rows=live_rows, history_rows=legacy_rows)
        ),
        [
            (1000, ANN, 10, 2, 1, date(2022, 11, 3)),
            (1000, None, 10, 0, 1, date(2022, 11, 4)),
        ],
    )


def test_ledger_reconciliation_flags_underbilled_and_overbilled_leads(
    spark, feeds_with
):
    charge = {"batch_date": date(2022, 11, 7), "toll_dialed": TOLL, "campaign_id": 1}
    charge |= {"practice_id": 10, "lead_delivery_code": "AF"}
    cutover = datetime(2022, 11, 4)
    delivery_times = {ANN: cutover, BO: cutover - timedelta(minutes=1), CY: cutover}
    feeds = feeds_with(
        message_rows=make_message_rows(
            WORKBOOK_PATH, *[message("2022-11-04", caller) for caller in delivery_times]
        ),
        history_rows=[make_legacy_lead("11/3/2022", CY)],
        ledger_entries=[
            charge
            | {
                "entry_id": caller,
                "client_callerid": caller,
                "lead_delivery_date": delivered_at,
            }
            for caller, delivered_at in delivery_times.items()
        ],
    )
    assert_same_rows(
        ledger_reconciliation(spark, feeds),
        [(BO, 10, 1, 0, "underbilled", False), (CY, 10, 0, 1, "overbilled", True)],
    )


def test_blank_status_is_distinguished_from_inactive(spark, feeds_with):
    statuses = [
        (10, " Active"),
        (10, "closed"),
        (20, "closed"),
        (20, None),
        (30, " "),
        (30, None),
    ]
    feeds = feeds_with(
        practice_sheet=[
            {"row_no": row_no, "af_prac_id": practice_id, "status": status}
            for row_no, (practice_id, status) in enumerate(statuses)
        ],
        message_rows=make_message_rows(
            WORKBOOK_PATH,
            *[
                message("2023-01-05", ANN, practice_id)
                for practice_id in (10, 20, 30, 40)
            ],
        ),
    )
    assert_same_rows(
        leads_without_a_payer(spark, feeds).select("practice_id", "problem"),
        [(20, "not_active"), (30, "no_status"), (40, "not_listed")],
    )


def test_detects_double_billing_caused_by_country_code(spark, feeds_with):
    forms = [
        make_form_lead("1/5/2023"),
        *[make_form_lead("1/6/2023", af_msg_id=f"+1 {caller}") for caller in (ANN, BO)],
    ]
    feeds = feeds_with(practice_sheet=PRACTICE_SHEET, form_leads=forms)
    double_billed_df = country_code_double_billing(spark, feeds)
    assert_same_rows(
        double_billed_df, [(1000, ANN, 10, date(2023, 1, 5), date(2023, 1, 6))]
    )


def test_duplicate_messages_use_null_safe_comparison(spark, feeds_with):
    id_pairs = [
        (1, 10),
        (1, None),
        (2, None),
        (2, None),
        (3, 10),
        (None, 10),
        (None, 10),
    ]
    rows = make_message_rows(
        WORKBOOK_PATH,
        *[
            message("2023-01-05", ANN, practice_id, recording_id=recording_id)
            for recording_id, practice_id in id_pairs
        ],
    )
    assert_same_rows(
        resent_messages(spark, feeds_with(message_rows=rows)),
        [
            (1, 2, WORKBOOK_PATH, WORKBOOK_PATH, ["practice_id"]),
            (2, 2, WORKBOOK_PATH, WORKBOOK_PATH, []),
        ],
    )


def test_clock_offset_uses_nearest_reported_call_within_10_seconds(spark, feeds_with):
    reported_calls = [(ANN, 27), (ANN, 33), (BO, 40), (CY, 41)]
    db_call = {"connected": datetime(2023, 3, 30, 10, 0, 30), "number_dial": str(TOLL)}
    feeds = write_call_feeds(
        feeds_with,
        *[
            call(f"2023-03-30 10:00:{second}", caller)
            for caller, second in reported_calls
        ],
        inbound_calls=[
            db_call | {"id": caller, "number_orig": str(caller)}
            for caller in (ANN, BO, CY)
        ],
    )
    expected = [(date(2023, 3, 30), offset, 1) for offset in (-3, 10, None)]
    assert_same_rows(db_report_clock_offsets(spark, feeds), expected)


def test_file_reconciliation_accounts_for_every_report_line(spark, feeds_with):
    valid_call = call("2023-01-05 10:00:00")
    invalid_call = call("2023-01-05 25:00:00")
    rows = make_carrier_rows(
        "a.tab.gz",
        valid_call,
        valid_call,
        invalid_call,
        invalid_call,
        {"connected_date": "TOTAL"},
    )
    rows += make_carrier_rows("b.tab.gz", valid_call) + make_carrier_rows(
        "c.tab.gz", valid_call, title="No records found for report"
    )
    assert_same_rows(
        carrier_file_reconciliation(spark, feeds_with(carrier_rows=rows)),
        [
            ("a.tab.gz", False, 8, 4, 2, 1, 1),
            ("b.tab.gz", False, 4, 3, 0, 1, 0),
            ("c.tab.gz", True, 4, 4, 0, 0, 0),
        ],
    )

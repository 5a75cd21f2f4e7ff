"""Tests that streams match batch results despite out-of-order files and mid-batch failures."""

import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from random import Random
from zoneinfo import ZoneInfo

import pytest

from ringledger import Feeds
from ringledger.billing.deliveries import BILLING_KEY, delivery_history, lead_deliveries
from ringledger.config import CUTOVER, TIME_ZONE
from ringledger.loads.calls import (
    CALL_DETAILS,
    CALL_KEY,
    parse_carrier_reports,
    clean_calls,
    rejected_calls,
    filter_valid_lines,
)
from ringledger.loads.messages import MESSAGE_ROW_KEY, clean_messages
from ringledger.loads.tolls import toll_account_map
from ringledger.streaming.calls import stream_calls, stream_hourly_calls
from ringledger.streaming.deliveries import stream_billable_leads, stream_deliveries
from ringledger.streaming.matching import stream_call_message_match
from ringledger.streaming.runner import Landing
from tests.brute_force import number
from tests.compare import assert_same_rows, to_multiset, records
from tests.faults import stopping_at
from tests.samples import message, read_rows, make_message_rows, write_raw_input

INPUTS = ("carrier_rows", "message_rows", "form_leads", "inbound_calls")


@pytest.fixture(scope="module")
def feeds(spark, awkward_feeds):
    return Feeds(spark, awkward_feeds)


@pytest.fixture(scope="module")
def landing(awkward_feeds, tmp_path_factory):
    """Randomly split each edge-case feed into three files, read one per micro-batch."""
    folder = tmp_path_factory.mktemp("landing")
    rng = Random(5)
    for name in INPUTS:
        part_by_key = defaultdict(lambda: rng.randrange(3))
        rows_by_part = defaultdict(list)
        for i, row in enumerate(read_rows(awkward_feeds, name)):
            rows_by_part[part_by_key[row.get("file_path", i)]].append(row)
        for part, rows in rows_by_part.items():
            write_raw_input(folder / name / f"{part}.parquet", name, rows)
    return Landing(str(folder), files_per_batch=1)


@pytest.fixture
def interrupted(spark, feeds, landing, warehouse):
    """Return a function that runs a stream to completion, failing its second micro-batch twice.

    The first failure is before the table commit; the second is after it, but before Spark
    checkpoints the batch.
    """

    def run(job, table):
        with stopping_at(table, commit_no=2):
            job(spark, feeds, landing, warehouse)
        with stopping_at(table, committed=True):
            job(spark, feeds, landing, warehouse)
        return job(spark, feeds, landing, warehouse)

    return run


def test_calls_are_stored_exactly_once(spark, feeds, warehouse, interrupted):
    calls = interrupted(stream_calls, "rejected_streamed_calls")
    common_columns = ["connected", "call_date", "number_orig", "number_dial", "acct_af"]
    assert_same_rows(calls.select(common_columns), clean_calls(feeds, common_columns))
    columns = [*CALL_KEY, *CALL_DETAILS]
    assert to_multiset(calls.select(columns)) <= to_multiset(
        filter_valid_lines(parse_carrier_reports(feeds)).select(columns)
    )
    assert_same_rows(
        warehouse.read("rejected_streamed_calls"), rejected_calls(spark, feeds)
    )


def test_deliveries_preserve_source_duplicates_without_adding_more(
    spark, feeds, interrupted
):
    streamed_df = interrupted(stream_deliveries, "streamed_deliveries")
    assert_same_rows(streamed_df, lead_deliveries(spark, feeds))


def test_new_billable_leads_exclude_legacy_leads(spark, feeds, interrupted):
    dates_by_key = defaultdict(list)
    codes_by_key = defaultdict(set)
    for row in records(delivery_history(spark, feeds)):
        key = tuple(row[name] for name in BILLING_KEY)
        dates_by_key[key].append(row["lead_delivery_date"])
        codes_by_key[key].add(row["delivery_code"])
    expected = [
        (*key, min(dates), max(dates), len(dates), sorted(codes_by_key[key]))
        for key, dates in dates_by_key.items()
        if min(dates) >= CUTOVER
    ]
    assert_same_rows(interrupted(stream_billable_leads, "new_billable_leads"), expected)


def test_hourly_aggregates_include_late_rows(spark, feeds, interrupted):
    account_by_toll = {
        row["toll"]: row["af_acct"] for row in records(toll_account_map(spark, feeds))
    }
    hourly_calls = defaultdict(list)
    for row in records(feeds.table("inbound_calls").dropna(subset="connected")):
        hour = row["connected"].replace(minute=0, second=0, microsecond=0)
        hourly_calls[account_by_toll.get(number(row["number_dial"])), hour].append(row)
    expected = [
        (
            *key,
            len(rows),
            sum(row["duration"] or 0 for row in rows),
            max(filter(None, (row["created"] for row in rows)), default=None),
        )
        for key, rows in hourly_calls.items()
    ]
    assert_same_rows(interrupted(stream_hourly_calls, "hourly_calls"), expected)


def test_each_lead_call_match_is_emitted_once(feeds, interrupted):
    columns = ["connected", "number_dial", "acct_af", "number_orig"]
    calls = {
        (
            row.pop("connected").astimezone(ZoneInfo(TIME_ZONE)).replace(tzinfo=None),
            *row.values(),
        )
        for row in records(clean_calls(feeds, columns))
    }
    messages = clean_messages(feeds.table("message_rows"))
    leads = messages.filter("acct IS NOT NULL AND practice_id <> 0")
    expected = [
        (*map(lead.get, MESSAGE_ROW_KEY), *call, lead["practice_id"], lead["connected"])
        for lead in records(leads)
        for call in calls
        if call[2:] == (lead["acct"], lead["callerid"])
        and 0 <= (lead["connected"] - call[0]).total_seconds() <= 900
    ]
    assert any(pair[3].date() != pair[-1].date() for pair in expected)
    assert_same_rows(
        interrupted(stream_call_message_match, "call_message_events"), expected
    )


@pytest.mark.parametrize(
    "job",
    [
        stream_calls,
        stream_hourly_calls,
        stream_deliveries,
        stream_billable_leads,
        stream_call_message_match,
    ],
)
def test_stream_starts_with_empty_landing_zone(spark, feeds, tmp_path, warehouse, job):
    for name in INPUTS:
        (tmp_path / name).mkdir()
    assert job(spark, feeds, Landing(str(tmp_path)), warehouse).count() == 0


def test_stream_with_trigger_interval_keeps_running(spark, feeds, tmp_path, warehouse):
    for name in INPUTS:
        (tmp_path / name).mkdir()
    table = warehouse.table("streamed_deliveries")
    with ThreadPoolExecutor() as pool:
        landing = Landing(str(tmp_path), interval="100 milliseconds")
        future = pool.submit(stream_deliveries, spark, feeds, landing, warehouse)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for i in (1, 2):
                rows = make_message_rows(f"messages_{i}.xlsx", message("2023-01-05"))
                write_raw_input(tmp_path / "draft.parquet", "message_rows", rows)
                (tmp_path / "draft.parquet").rename(
                    tmp_path / "message_rows" / f"{i}.parquet"
                )
                # The first call may return after a file listing that began before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
                assert table.read().count() == i
        finally:
            query.stop()
    assert future.result().count() == 2

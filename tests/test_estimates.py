"""Test sketch estimates and fuzzy label matches against exact results computed in plain Python."""

from collections import Counter, defaultdict
from math import ceil, floor

from ringledger import Feeds
from ringledger.loads.calls import clean_calls
from ringledger.loads.practices import form_label_map
from ringledger.quality.labels import unresolved_form_labels
from ringledger.traffic.sketches import (
    approx_caller_reach,
    approx_duration_percentiles,
    caller_sketches,
    roll_up_sketches,
)
from tests.brute_force import edit_distance
from tests.compare import assert_same_rows, records
from tests.samples import read_rows


def test_caller_reach_is_within_tolerance_at_every_level(spark, any_feeds, warehouse):
    callers = defaultdict(list)
    for call in records(clean_calls(Feeds(spark, any_feeds)).dropna(subset="acct_af")):
        account = call["acct_af"]
        month = call["call_date"].replace(day=1)
        for key in ((2, account, month), (1, account, None), (0, None, None)):
            callers[key].append(call["number_orig"])

    estimates = approx_caller_reach(spark, any_feeds, warehouse).collect()
    assert sorted(map(repr, callers)) == sorted(repr(row[:3]) for row in estimates)
    for row in estimates:
        exact_count = len(set(callers[row[:3]]))
        assert row.call_count == len(callers[row[:3]])
        assert abs(row.approx_callers - exact_count) <= max(2, 0.05 * exact_count)

    sketches_df = warehouse.read("caller_sketches")
    total_with_duplicates = (
        roll_up_sketches(sketches_df.union(sketches_df))
        .filter("detail_level = 0")
        .first()
    )
    exact_total = len(set(callers[0, None, None]))
    assert abs(total_with_duplicates.approx_callers - exact_total) <= max(
        2, 0.05 * exact_total
    )


def test_caller_reach_does_not_depend_on_partitioning(spark):
    def estimate_reach(num_partitions):
        calls_df = spark.range(60_000, numPartitions=num_partitions).selectExpr(
            "id AS number_orig", "1000 AS acct_af", "DATE '2023-01-05' AS call_date"
        )
        return roll_up_sketches(caller_sketches(calls_df))

    assert_same_rows(estimate_reach(1), estimate_reach(7))


def test_duration_percentiles_are_within_rank_tolerance(spark, any_feeds):
    durations = defaultdict(list)
    for call in records(
        clean_calls(Feeds(spark, any_feeds)).dropna(subset="duration_seconds")
    ):
        durations[call["number_dial"]].append(call["duration_seconds"])

    estimates = approx_duration_percentiles(spark, any_feeds).collect()
    assert sorted(row.number_dial for row in estimates) == sorted(durations)
    for toll, count, max_duration, *percentiles in estimates:
        sorted_durations = sorted(durations[toll])
        assert (count, max_duration) == (len(sorted_durations), sorted_durations[-1])
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = max(floor((quantile - 0.005) * count), 1)
            max_rank = ceil((quantile + 0.005) * count)
            assert value in sorted_durations[min_rank - 1 : max_rank]


def test_label_suggestions_match_brute_force_search(spark, any_feeds):
    label_map = dict(form_label_map(spark, any_feeds).collect())
    sheet_labels = {
        row["lead_email_form"] for row in read_rows(any_feeds, "practice_sheet")
    }
    submission_counts = Counter(
        row["practice"] for row in read_rows(any_feeds, "form_leads")
    )

    def normalize(label):
        return label.strip(" ").encode().lower().decode()

    expected = []
    for label in submission_counts.keys() - label_map.keys() - {None}:
        distance, best_match = min(
            (edit_distance(normalize(label), normalize(candidate)), candidate)
            for candidate in label_map
        )
        suggestion = (
            (best_match, label_map[best_match], distance)
            if distance <= 3
            else (None, None, None)
        )
        expected.append(
            (label, submission_counts[label], label in sheet_labels, *suggestion)
        )
    assert_same_rows(unresolved_form_labels(spark, any_feeds), expected)

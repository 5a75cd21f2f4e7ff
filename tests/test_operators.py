"""Tests comparing the skew-resistant operators with simple reference implementations."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from ringledger.operators import joins, timeline
from ringledger.operators.components import connected_components
from ringledger.operators.dedup import keep_first, keep_last
from ringledger.operators.groups import with_group_aggregate
from ringledger.operators.numbering import add_global_row_number
from ringledger.operators.similarity import edit_distance_join
from ringledger.operators.sizing import is_small
from tests.brute_force import edit_distance
from tests.compare import assert_same_rows, get_physical_plan, records, settings
from tests.metrics import stages_run


@pytest.fixture(scope="module")
def sides(spark):
    """Return join inputs with hot keys (left, right, both, unmatched), rare keys and null keys."""

    def make_df(value_col, key_counts):
        rows = [
            (*key, i % 7) for key, count in key_counts.items() for i in range(count)
        ]
        return spark.createDataFrame(rows, f"a int, b int, {value_col} int")

    shared_counts = {(3, 3): 30, (None, 1): 25, (None, None): 25, (6, 6): 2}
    return (
        make_df("x", shared_counts | {(1, 1): 60, (2, 2): 2, (4, 4): 40, (7, 7): 1}),
        make_df("y", shared_counts | {(1, 1): 3, (2, 2): 50, (5, 5): 40, (8, 8): 1}),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(sides, how):
    left_df, right_df = sides
    salted_df = joins.salted_join(
        left_df, right_df, ["a", "b"], how, spread_by=["x"], rows_per_salt=4
    )
    assert_same_rows(salted_df, left_df.join(right_df, ["a", "b"], how))


@pytest.mark.parametrize("rows_per_salt", [1, 4, 1000])
def test_salted_full_join_matches_unsalted_join(sides, rows_per_salt):
    left_df, right_df = sides
    salted_df = joins.salted_full_join(
        left_df, right_df, ["a", "b"], spread_by=["x", "y"], rows_per_salt=rows_per_salt
    )
    assert_same_rows(salted_df, left_df.join(right_df, ["a", "b"], "full"))


@pytest.mark.parametrize("join", [joins.salted_join, joins.salted_full_join])
def test_salting_distributes_hot_key_across_partitions(spark, join):
    facts_df = spark.range(40_000).select(
        "id", greatest("id", lit(20_000)).alias("key")
    )
    lookup_df = spark.range(40_000).toDF("key")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(
        spark, no_coalesce_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = join(
            facts_df, lookup_df, ["key"], spread_by=["id"], rows_per_salt=100
        )
        counts_df = (
            joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        partition_sizes = [size for _, size in counts_df.collect()]
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_hot_keys_are_counted_exactly_without_full_shuffle(spark):
    left_df = spark.range(201_000, numPartitions=1).select(
        least("id", lit(200_000)).alias("key")
    )
    right_df = spark.range(603).select(
        when(col("id") < 3, 200_000).cast("bigint").alias("key")
    )
    with stages_run(spark) as stages:
        assert_same_rows(
            joins.find_hot_keys(left_df, right_df, ["key"]),
            [(200_000, 1000, 3), (None, 0, 600)],
        )
    assert max(stage.shuffleWriteRecords() for stage in stages) < 50_000


@pytest.mark.parametrize("words, most", [(1, 5_000), (256, 1_500)])
def test_flag_possible_matches_has_no_false_negatives(spark, monkeypatch, words, most):
    monkeypatch.setattr(joins, "_SUMMARY_WORDS", words)
    df = spark.range(5_000).selectExpr(
        "id", "nullif(id, 0) AS a", "nullif(id % 3, 0) AS b"
    )
    flagged_df = joins.flag_possible_matches(
        df, df.filter("id < 1000"), ["a", "b"], "flag"
    )
    assert_same_rows(flagged_df.drop("flag"), df)
    assert flagged_df.filter("id < 1000 AND flag").count() == 1_000
    assert flagged_df.filter("flag IS NOT FALSE").count() <= most


def test_streaming_join_with_large_lookup_matches_batch_join(spark, tmp_path):
    facts_df = spark.range(200).select(least("id", lit(5)).alias("key"), "id")
    lookup_df = spark.range(3, 9).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    facts_df.write.parquet(f"{tmp_path}/facts")
    stream_df = spark.readStream.schema(facts_df.schema).parquet(f"{tmp_path}/facts")
    writer = joins.lookup_join(stream_df, lookup_df, ["key"], max_bytes=0).writeStream
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/state"
    )
    writer.start(f"{tmp_path}/joined").awaitTermination()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/joined"),
        facts_df.join(lookup_df, "key", "left"),
    )


def test_lookup_is_broadcast_only_within_size_limit(spark):
    facts_df = spark.range(50).toDF("key")
    lookup_df = spark.range(40).select(
        col("id").alias("key"), repeat(lit("x"), 1000).alias("v")
    )
    assert is_small(lookup_df, 50_000) and not is_small(lookup_df, 30_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_df = joins.lookup_join(facts_df, lookup_df, ["key"], max_bytes=50_000)
        sort_merge_df = joins.lookup_join(
            facts_df, lookup_df, ["key"], max_bytes=30_000
        )
        assert "SortMergeJoin" not in get_physical_plan(broadcast_df)
        assert "SortMergeJoin" in get_physical_plan(sort_merge_df)
        assert_same_rows(broadcast_df, sort_merge_df)


@pytest.mark.parametrize("fits", [True, False])
def test_batch_lookups_match_null_keys(spark, monkeypatch, fits):
    monkeypatch.setattr(joins, "is_small", lambda _: fits)
    stored_df = spark.createDataFrame(
        [(1, "s"), (None, "s"), (3, "s")], "key int, side string"
    )
    batch_df = spark.createDataFrame(
        [(1, "b"), (None, "b"), (4, "b")], "key int, side string"
    )
    assert_same_rows(
        joins.filter_by_batch_keys(stored_df, batch_df, ["key"]),
        [(1, "s"), (None, "s")],
    )
    assert_same_rows(joins.filter_new_keys(batch_df, stored_df, ["key"]), [(4, "b")])


@pytest.mark.parametrize("share", [0.3, 0.001])
def test_group_aggregate_matches_window_and_avoids_partition_skew(spark, share):
    group_key = when(col("id") < 9000, floor(col("id") / 3))
    df = spark.range(18_000).withColumn("key", group_key)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = with_group_aggregate(df, ["key"], "total", F.sum("id"), share)
        rows = records(totals_df.withColumn("task", spark_partition_id()))
    assert_same_rows(
        totals_df, df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    )
    assert max(Counter(row["task"] for row in rows).values()) < len(rows) / 5


def test_deduplication_keeps_entire_first_or_last_row(spark):
    rows = [(None, 2, "b"), (None, 1, None), ("k", 5, "z"), ("k", 6, None)]
    df = spark.createDataFrame(rows, "key string, n int, v string")
    assert_same_rows(keep_first(df, ["key"], ["n"]), [(None, 1, None), ("k", 5, "z")])
    last_df = keep_last(df, ["key"], ["n"], copies=F.count("*"))
    assert_same_rows(last_df, [(None, 2, "b", 2), ("k", 6, None, 2)])


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_global_row_number(
            spark.range(1000), [desc("id")], "no", start=41
        )
        assert numbered_df.rdd.getNumPartitions() > 1
        assert_same_rows(
            numbered_df, [(41 + offset, 999 - offset) for offset in range(1000)]
        )
        assert add_global_row_number(spark.range(0), ["id"], "no").count() == 0


def test_running_totals_carry_across_days(spark):
    rng, events, expected = Random(1), [], []
    for key in (None, 1, 2):
        seconds = sorted(rng.sample(range(-200_000, 900_000), 40))
        deltas = [rng.randint(-3, 3) for _ in seconds]
        sparse_values = [rng.choice([None, None, second]) for second in seconds]
        forward_filled = accumulate(
            sparse_values, lambda acc, x: acc if x is None else x
        )
        events += [(key, *event) for event in zip(seconds, deltas, sparse_values)]
        expected += [
            (key, *event) for event in zip(seconds, accumulate(deltas), forward_filled)
        ]
    events_df = spark.createDataFrame(
        events, "key int, second long, change long, mark long"
    )
    totals_df = timeline.running_totals(
        events_df, ["key"], "second", ["change"], ["mark"]
    )
    assert_same_rows(totals_df, expected)


def test_band_join_and_flag_followed_match_brute_force(spark):
    rng = Random(2)
    start = datetime(2023, 3, 12, 1, 59)

    def make_events(count):
        offsets = (timedelta(seconds=rng.randrange(400) / 2) for _ in range(count))
        return [(rng.choice([1, 2]), start + offset) for offset in offsets]

    calls = make_events(120)
    messages = make_events(40)
    calls_df = spark.createDataFrame(calls, "key int, rang timestamp_ntz")
    messages_df = spark.createDataFrame(messages, "key int, noted timestamp_ntz")
    expected = [
        (call_key, call_time, message_time)
        for call_key, call_time in calls
        for message_key, message_time in messages
        if call_key == message_key
        and 0 <= (message_time - call_time).total_seconds() <= 7
    ]
    assert_same_rows(
        timeline.band_join(calls_df, messages_df, ["key"], "rang", "noted", 7), expected
    )
    matched_calls = {pair[:2] for pair in expected}
    flagged_df = timeline.flag_followed(
        calls_df, messages_df, ["key"], "rang", "noted", 7, "followed"
    )
    assert_same_rows(flagged_df, [(*call, call in matched_calls) for call in calls])


def test_band_join_allows_aqe_to_split_skewed_partitions(spark):
    event_time = expr(
        "TIMESTAMP_NTZ '2023-01-05 12:00:00' + INTERVAL 1 MICROSECOND * id"
    )
    calls_df = spark.range(100).select(col("id").alias("key"), event_time.alias("rang"))
    skewed_key = least("id", lit(99)).alias("key")
    messages_df = spark.range(100_000, numPartitions=8).select(
        skewed_key, event_time.alias("noted")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = timeline.band_join(
            calls_df, messages_df, ["key"], "rang", "noted", 900
        )
        assert len(joined_df.collect()) == 100_000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("max_distance", [0, 1, 3])
def test_edit_distance_join_matches_brute_force(spark, max_distance):
    rng = Random(3)
    texts, known_texts = (
        {"".join(rng.choices("ab😀", k=rng.randrange(11))) for _ in range(size)}
        for size in (120, 50)
    )
    joined_df = edit_distance_join(
        spark.createDataFrame([(value,) for value in texts], "text string"),
        spark.createDataFrame([(value,) for value in known_texts], "known string"),
        "text",
        "known",
        max_distance,
    )
    all_pairs = [
        (left, right, edit_distance(left, right))
        for left in texts
        for right in known_texts
    ]
    assert_same_rows(joined_df, [pair for pair in all_pairs if pair[2] <= max_distance])


def find_components_brute_force(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src != dst and None not in (src, dst):
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    labels = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += neighbours[node]
    return list(labels.items())


@pytest.mark.parametrize("edges_per_task", [100, 100_000])
def test_connected_components_on_path_star_and_random_graphs(spark, edges_per_task):
    rng = Random(4)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(1000, 1300), 300)),
        *[(2200, leaf) for leaf in range(2000, 2400)],
        *[(rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)],
        *[(5000, 5000), (5001, None), (None, None), (1, 0), (10**18 - 1, 10**18 - 2)],
    ]
    edges_df = spark.createDataFrame(edges, "one long, other long")
    assert_same_rows(
        connected_components(edges_df, edges_per_task),
        find_components_brute_force(edges),
    )

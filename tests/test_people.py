"""Tests for lead matching by name, location and email, using synthetic data."""

from itertools import combinations, product
from random import Random
from string import ascii_lowercase

import pytest

from ringledger.identity.audit import person_match_quality
from ringledger.identity.people import same_person_matching
from tests.compare import assert_same_rows, records
from tests.metrics import stages_run
from tests.samples import message, make_legacy_lead, make_message_rows


def matches(spark, feeds_with, *messages, **tables):
    feeds = feeds_with(
        message_rows=make_message_rows("messages_1000.xlsx", *messages), **tables
    )
    return records(same_person_matching(spark, feeds))


def test_matches_injected_duplicates_but_not_distinct_people_with_same_name(
    spark, feeds_with
):
    rng = Random(6)

    def random_word():
        return "".join(rng.choices(ascii_lowercase, k=6)).title()

    given_names = [random_word() for _ in range(15)]
    towns = [random_word() for _ in range(12)]
    messages, expected_pairs = [], set()
    for person in range(200):
        given = rng.choice(given_names)
        family = random_word()
        town = rng.randrange(len(towns))
        address = {"addr_city": towns[town], "zipcode": str(60_000 + town)}
        first_id = 2_000_000_000 + person
        second_id = 3_000_000_000 + person
        name = f"{given} {family}"
        messages.append(message("2022-12-01", first_id, caller_name=name, **address))
        if person < 100:
            variant = rng.choice(
                [f"{family}, {given}", f" {name.upper()}", f"{name[:-1]}x"]
            )
            messages.append(
                message("2023-01-01", second_id, caller_name=variant, **address)
            )
            expected_pairs.add((second_id, first_id))
        elif person < 150:
            other_address = {"addr_city": "Far Away", "zipcode": "1"}
            messages.append(
                message("2023-01-01", second_id, caller_name=name, **other_address)
            )

    pairs = matches(spark, feeds_with, *messages)
    found = {
        (pair["callerid"], pair["earlier_callerid"])
        for pair in pairs
        if pair["score"] > 0.8
    }
    assert found == expected_pairs


def test_common_name_yields_one_pair_per_lead(spark, feeds_with):
    leads = [
        message("2023-01-01", 2_000_000_000 + i, caller_name="Ann Lee")
        for i in range(500)
    ]
    pairs = matches(
        spark, feeds_with, message("2022-12-01", 7, caller_name="Ann Lee"), *leads
    )
    assert len(pairs) == 500 and {pair["earlier_callerid"] for pair in pairs} == {7}


@pytest.mark.parametrize("namesakes", [1, 100])
def test_finds_true_match_despite_name_and_phone_collisions(
    spark, feeds_with, namesakes
):
    ann = {"caller_name": "Ann Lee"}
    office = {"phone": "3125550177"}
    same_name = [message("2022-12-01", 100 + i, **ann) for i in range(namesakes)]
    same_phone = [message("2022-12-02", 500 + i, **office) for i in range(namesakes)]
    duplicates = [
        message(f"2023-01-0{caller}", caller, **ann, **office) for caller in (1, 2)
    ]
    changed_phone = message("2023-02-01", 1, **ann, phone="3125550188")
    pairs = matches(
        spark, feeds_with, *same_name, *same_phone, *duplicates, changed_phone
    )
    assert [
        (p["callerid"], p["earlier_callerid"]) for p in pairs if p["score"] > 0.95
    ] == [(2, 1)]


def test_class_scores_match_pairwise_scores_in_large_block(spark, feeds_with):
    details = [{}, {"zipcode": "1"}, {"zipcode": "2"}, {"phone": "3125550177"}]
    callers = range(2_000_000_000, 2_000_000_135)
    leads = [
        message("2023-01-01", i, caller_name="Ann Lee", **details[i % 4])
        for i in callers
    ]
    misspelled = message("2022-12-01", callers[0], caller_name="Ann Leex")
    feeds = feeds_with(
        message_rows=make_message_rows("messages_1000.xlsx", *leads, misspelled)
    )

    def index_scores(pairs, key):
        return {
            frozenset([pair[key], pair[f"earlier_{key}"]]): pair["score"]
            for pair in pairs
        }

    pairs = records(same_person_matching(spark, feeds))
    assert any({p["callerid"] % 4, p["earlier_callerid"] % 4} == {1, 2} for p in pairs)
    pair_scores = index_scores(
        records(same_person_matching(spark, feeds, every_pair=True)), "callerid"
    )
    assert set(pair_scores) == set(map(frozenset, combinations(callers, 2)))

    class_scores, classes = index_scores(pairs, "class_id"), {
        caller: set() for caller in callers
    }
    class_scores |= {
        frozenset([p["class_id"]]): p["class_score"] for p in pairs if p["class_score"]
    }
    for pair, prefix in product(pairs, ("", "earlier_")):
        classes[pair[f"{prefix}callerid"]].add(pair[f"{prefix}class_id"])
    for (left, right), score in pair_scores.items():
        class_pairs = map(frozenset, product(classes[left], classes[right]))
        assert max(class_scores.get(pair, 0) for pair in class_pairs) == score


@pytest.mark.parametrize("namesakes", [32, 33])
def test_match_quality_counts_all_pairs_in_large_block(spark, feeds_with, namesakes):
    callers = range(1, namesakes + 1)
    ann = {"caller_name": "Ann Lee"}
    audit_row = {"audit_round": 1, "practice_id": 10, "person_id": 1} | ann
    feeds = feeds_with(
        history_rows=[
            make_legacy_lead("1/1/2022", caller, **ann) for caller in callers
        ],
        lead_identities=[audit_row | {"callerid": str(caller)} for caller in callers],
    )
    (row,) = records(person_match_quality(spark, feeds).filter("threshold = 0.5"))
    assert row["correct_pairs"] == row["true_pairs"] == namesakes * (namesakes - 1) // 2


def test_matches_name_when_typo_changes_token_order(spark, feeds_with):
    first = message("2023-01-01", 1, caller_name="Anna Meyer")
    (pair,) = matches(
        spark, feeds_with, first, message("2023-01-02", 2, caller_name="Xnna Meyer")
    )
    assert (pair["callerid"], pair["earlier_callerid"]) == (2, 1) and pair[
        "name_similarity"
    ] == 0.9


def test_matching_handles_missing_fields_and_stays_within_practice(spark, feeds_with):
    pairs = matches(
        spark,
        feeds_with,
        message("2023-01-01", 1, caller_name="Díaz, Ana"),
        message("2023-01-02", 2, practice=20, caller_name="Ana Diaz"),
        message("2023-01-03", 3, email="bo@example.com"),
        message("2023-01-04", 4, email=" BO@example.com", caller_name=""),
        *[
            message("2023-01-05", caller, email="none", caller_name="?")
            for caller in (5, 6)
        ],
        *[
            message("2023-01-06", 8, caller_name=name)
            for name in ("Cy Young", "Cy Yound")
        ],
        history_rows=[
            make_legacy_lead("1/1/2022", callerid="unknown", caller_name="ANA DIAZ")
        ],
    )
    features = {
        (pair["callerid"], pair["earlier_callerid"]): (
            pair["name_similarity"],
            pair["same_email"],
        )
        for pair in pairs
    }
    assert features == {(1, None): (1.0, None), (4, 3): (None, True)}


def test_edge_case_rows_yield_unique_pairs(spark, awkward_feeds):
    pairs = records(same_person_matching(spark, awkward_feeds))
    assert pairs and all(0 < pair["score"] < 1 for pair in pairs)
    assert all(pair["earlier_first_date"] <= pair["first_date"] for pair in pairs)
    assert all(left != right for left, right in combinations(pairs, 2))


def test_rare_name_scores_higher_unless_fields_conflict(spark, feeds_with):
    names = {1: "Odile Quist", 2: "Quist, Odile", 3: "Ivo Marsh", 4: 'Ivo "Jr" Marsh'}
    names |= dict.fromkeys(range(10, 20), "Ann Lee")
    leads = [
        message(f"2023-01-{i:02d}", i, caller_name=name) for i, name in names.items()
    ]
    conflicts = [
        message(f"2023-01-0{i}", i, caller_name="Bo Kim", zipcode=str(i))
        for i in (5, 6)
    ]
    pairs = matches(spark, feeds_with, *leads, *conflicts)
    scores = {
        (p["callerid"], p["earlier_callerid"]): round(p["score"], 2) for p in pairs
    }
    assert [scores[pair] for pair in ((2, 1), (4, 3), (11, 10), (6, 5))] == [
        0.88,
        0.5,
        0.56,
        0.05,
    ]


def test_match_quality_uses_only_unambiguous_audit_labels(spark, feeds_with):
    # Caller ID, name, and the person IDs assigned in manual review.
    leads = [
        (1, "Odile Quist", [1, 1, None]),
        (2, "Odile Quist", [1]),
        (3, "Dilly", [1]),
        (4, "Ann Lee", [2]),
        (5, "Ann Lee", [3]),
        (6, "Bo Kim", [4, 5]),
        (7, "Bo Kim", [4]),
        (8, "Bo Kim", [None]),
        (9, "Ana Diaz", [6]),
    ]
    audited_leads = [*leads, (None, "ANA DIAZ", [6]), (99, "Never Billed", [6])]
    audit_rows = [
        {
            "callerid": caller and f"{caller}.0",
            "caller_name": name,
            "person_id": person_id,
        }
        | {"audit_round": 1, "practice_id": 10}
        for caller, name, person_ids in audited_leads
        for person_id in person_ids
    ]
    messages = [
        message("2023-01-01", caller, caller_name=name) for caller, name, _ in leads
    ]
    feeds = feeds_with(
        message_rows=make_message_rows("messages_1000.xlsx", *messages)
        + make_message_rows("m_2000.xlsx", messages[0]),
        history_rows=[
            make_legacy_lead("1/1/2022", callerid="unknown", caller_name="ANA DIAZ")
        ],
        lead_identities=audit_rows,
    )
    expected = [(1, threshold, 4, 3, 2, 2 / 3, 0.5) for threshold in (0.0, 0.5, 0.7)]
    assert_same_rows(
        person_match_quality(spark, feeds), [*expected, (1, 0.9, 4, 0, 0, None, 0.0)]
    )


def test_sample_matches_agree_with_audit_labels(spark, data_dir):
    quality = records(person_match_quality(spark, str(data_dir / "sf0.1")))
    rounds = [row for row in quality if row["threshold"] == 0.7]
    assert len(rounds) == 2 and all(
        min(row["precision"], row["recall"]) > 0.9 for row in rounds
    )


def test_pairs_are_scored_without_being_shuffled(spark, feeds_with, monkeypatch):
    monkeypatch.setattr("ringledger.operators.tiles.PAIRS_PER_TILE", 10_000)
    monkeypatch.setattr("ringledger.identity.people.CONTACTS_PER_SLICE", 100)
    callers = range(1, 181)
    leads = [
        message("2023-01-02", i, caller_name="Ann Lee", zipcode=str(i)) for i in callers
    ]
    misspelled = [
        message("2023-01-01", i, caller_name="Ann Leex") for i in callers[:10]
    ]
    with stages_run(spark) as stages:
        pairs = matches(spark, feeds_with, *leads, *misspelled)
    found = sorted(tuple(sorted([p["callerid"], p["earlier_callerid"]])) for p in pairs)
    assert found == list(combinations(callers, 2))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < len(pairs) / 2


def test_pairs_are_evaluated_without_being_shuffled_or_materialized(
    spark, feeds_with, monkeypatch
):
    monkeypatch.setattr("ringledger.operators.tiles.PAIRS_PER_TILE", 10_000)
    # The first three callers are also leads of a second practice; their pairs are counted once.
    leads = [*product(range(1, 181), [10]), *product(range(1, 4), [20])]
    ann = {"caller_name": "Ann Lee"}
    feeds = feeds_with(
        history_rows=[
            make_legacy_lead("1/1/2022", i, practice, **ann) for i, practice in leads
        ],
        lead_identities=[
            {
                "audit_round": 1,
                "practice_id": practice,
                "callerid": str(i),
                "person_id": i % 90,
            }
            | ann
            for i, practice in leads
        ],
    )
    with stages_run(spark) as stages:
        (row,) = records(person_match_quality(spark, feeds).filter("threshold = 0.5"))
    assert (row["true_pairs"], row["matched_pairs"], row["correct_pairs"]) == (
        90,
        90 * 179,
        90,
    )
    records_written = sum(
        stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages
    )
    assert records_written < row["matched_pairs"] / 2

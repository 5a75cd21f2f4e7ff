"""Tests for model quality on holdout data and for leakage of holdout labels into predictions."""

from datetime import date, datetime, timedelta

import pandas as pd
import pytest

from ringledger.models.dispositions import message_dispo_model
from ringledger.models.forecast import call_volume_forecast
from ringledger.models.propensity import call_lead_propensity
from tests.compare import assert_same_rows, records
from tests.samples import (
    OTHER_TOLL,
    TOLL_SHEET,
    UNMAPPED_TOLL,
    call,
    message,
    make_carrier_rows,
    make_message_rows,
)


def test_propensity_meets_auc_and_calibration_thresholds(
    spark, sample_feeds, warehouse
):
    scores = pd.DataFrame(records(call_lead_propensity(spark, sample_feeds, warehouse)))
    positives = scores.became_lead.sum()
    negatives = (~scores.became_lead).sum()
    rank_sum = scores.score.rank()[scores.became_lead].sum()
    roc_auc = (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
    assert scores.score.between(0, 1).all() and roc_auc >= 0.75
    assert scores.score.mean() == pytest.approx(scores.became_lead.mean(), abs=0.03)
    (metrics,) = records(warehouse.read("call_lead_propensity_quality"))
    assert metrics["call_count"] == len(scores)
    assert metrics["roc_area"] == pytest.approx(roc_auc, abs=0.001)


def test_propensity_labels_by_message_delay_without_holdout_leakage(spark, feeds_with):
    carrier_rows = make_carrier_rows(
        "a.tab.gz",
        *[
            call("2023-03-01 10:00:00", caller, duration="0:09:00")
            for caller in (1, 2, 3, 4)
        ],
        call("2023-03-01 10:00:00", 5, duration=None),
        call("2023-03-01 10:00:00", 6, UNMAPPED_TOLL),
        call("2023-02-28 10:00:00", 7, duration="0:09:00"),
        call("2023-02-28 10:00:00", 8, duration=None),
    )
    training = [message("2023-02-28 10:05", 7)]
    times = ["10:00:00", "10:15:00", "10:15:01", "09:59:59"]
    holdout = [
        message(f"2023-03-01 {time}", caller) for caller, time in enumerate(times, 1)
    ]

    def score_calls(messages):
        message_rows = make_message_rows("messages_1000.xlsx", *messages)
        feeds = feeds_with(
            carrier_rows=carrier_rows, toll_sheet=TOLL_SHEET, message_rows=message_rows
        )
        return pd.DataFrame(
            records(call_lead_propensity(spark, feeds).orderBy("line_no"))
        )

    with_holdout = score_calls(training + holdout)
    without_holdout = score_calls(training)
    assert list(with_holdout.became_lead) == [True, True, False, False, False]
    assert list(with_holdout.score) == pytest.approx(list(without_holdout.score))
    assert with_holdout.score[0] > with_holdout.score[4]


def test_forecast_outperforms_mean_baseline(spark, sample_feeds, warehouse):
    forecast = records(call_volume_forecast(spark, sample_feeds, warehouse))
    absolute_error = sum(
        abs(row["forecast_calls"] - row["actual_calls"]) for row in forecast
    )
    (total,) = records(
        warehouse.read("call_volume_forecast_errors").where("acct_af IS NULL")
    )
    assert total["forecast_error"] == pytest.approx(absolute_error)
    assert absolute_error <= 0.8 * total["mean_error"]


def test_forecast_learns_weekly_seasonality_without_holdout_leakage(
    spark, feeds_with, warehouse
):
    mondays = [date(2022, 10, 3) + timedelta(weeks=week) for week in range(22)]
    training = [
        call(f"{day} 10:00:00", caller) for day in mondays for caller in range(10)
    ]
    holdout = [
        call("2023-03-01 10:00:00"),
        call("2023-03-02 10:00:00", toll=OTHER_TOLL),
    ]

    def run_forecast(calls):
        feeds = feeds_with(
            carrier_rows=make_carrier_rows("a.tab.gz", *calls), toll_sheet=TOLL_SHEET
        )
        return call_volume_forecast(spark, feeds, warehouse)

    without_holdout_df = run_forecast(training)
    with_holdout_df = run_forecast(training + holdout)
    assert_same_rows(
        without_holdout_df.drop("actual_calls"), with_holdout_df.drop("actual_calls")
    )
    rows = records(warehouse.read("call_volume_forecast"))
    assert len(rows) == 28 and sum(row["actual_calls"] for row in rows) == 1
    for row in rows:
        expected_calls = 10 if row["call_date"].weekday() == 0 else 0
        assert row["forecast_calls"] == pytest.approx(expected_calls, abs=1)
        assert row["mean_calls"] == pytest.approx(220 / 151)


def test_disposition_model_meets_accuracy_threshold(spark, sample_feeds, warehouse):
    rows = records(
        message_dispo_model(spark, sample_feeds, warehouse).dropna(subset="dispo")
    )
    accuracy = sum(row["dispo"] == row["predicted_dispo"] for row in rows) / len(rows)
    assert accuracy >= 0.78
    assert_same_rows(
        warehouse.read("message_dispositions_accuracy"), [(len(rows), accuracy)]
    )


def test_disposition_model_uses_full_note_text_and_only_training_labels(
    spark, feeds_with
):
    # The operator notes are synthetic test data.
    def make_note(month, history, dispo):
        return {
            "connected": datetime(2023, month, 1),
            "history": history,
            "dispo": dispo,
        }

    training = [
        make_note(2, "wants a visit", "Lead"),
        make_note(2, "line went dead", "Hang up"),
    ]
    test_notes = [
        make_note(3, "LINE went dead", "Unseen"),
        make_note(1, "... " * 10_000 + "wants a visit", None),
        make_note(3, "", "Lead"),
        make_note(3, None, "Lead"),
    ]

    def predict(notes):
        feeds = feeds_with(message_rows=make_message_rows("messages.xlsx", *notes))
        rows = records(message_dispo_model(spark, feeds).orderBy("row_no"))
        return [row["predicted_dispo"] for row in rows]

    hang_up_pred, long_note_pred, blank_pred = predict(test_notes + training)
    assert (hang_up_pred, long_note_pred) == ("Hang up", "Lead") and blank_pred in (
        "Hang up",
        "Lead",
    )
    assert predict(test_notes + training[:1]) == ["Lead"] * 3
    assert predict(test_notes) == [None] * 3


def test_disposition_model_supports_high_cardinality_labels(spark, feeds_with):
    # Each synthetic disposition has its own unique token.
    tokens = {
        f"code {i}": "".join(chr(97 + int(digit)) for digit in str(i))
        for i in range(1001)
    }
    notes = [
        message(day, history=f"caller said {token}", dispo=dispo)
        for day in ("2023-01-01", "2023-03-01")
        for dispo, token in tokens.items()
    ]
    result_df = message_dispo_model(
        spark, feeds_with(message_rows=make_message_rows("messages_1.xlsx", *notes))
    )
    assert_same_rows(result_df.select("dispo", "predicted_dispo"), zip(tokens, tokens))

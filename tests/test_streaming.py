"""Test streams with late data and failures before or after publishing. All data is synthetic."""

import math
import random

import pytest

from churnlens.errors import InvalidInputError, MissingDataError
from churnlens.models.trees import Node
from churnlens.operators.billing import billing_features
from churnlens.operators.usage import build_usage_features
from churnlens.session import temporary_settings
from churnlens.sources.tables import stream_table
from churnlens.streaming import deliveries, features, predictions, requests
from churnlens.streaming.runner import publish_batches
from tests.support import (
    AS_OF,
    write_input_file,
    assert_rows,
    publish_tables,
    collect_sorted_rows,
    stopped,
    table,
    utc,
)

NOON = utc(2024, 4, 1, 12)


@pytest.fixture
def arriving(spark, tmp_path):
    """Return a function that appends rows to a source table and returns its streaming DataFrame."""

    def append_batch(name, *rows):
        return stream_table(spark, write_input_file(tmp_path / name, name, rows), name)

    return append_batch


def make_request(request_id, msno, source="app", minute=0):
    return (
        request_id,
        NOON.replace(minute=minute),
        source,
        msno and f'{{"msno": "{msno}"}}',
    )


def make_online_store_record(msno, age="30"):
    return f"churn:features:{msno}", {"age": age}


def make_prediction(prediction_id, score, minute=0, msno="a"):
    return prediction_id, msno, AS_OF, score, 1, "1", None, NOON.replace(minute=minute)


def test_requests_are_served_exactly_once_by_model_loaded_at_startup(
    warehouse, arriving
):
    def run_stream(*rows):
        stream_df = arriving("prediction_requests", *rows)
        requests.stream_predictions(stream_df, warehouse).awaitTermination()

    with pytest.raises(MissingDataError):
        run_stream()
    publish_tables(
        warehouse,
        online_features=[make_online_store_record("a")],
        model_trees=[(1, 1, [Node(leaf_value=0.0)])],
    )
    with stopped(just_after_publishing=True):
        run_stream(make_request(1, "a"), make_request(1, "a"), make_request(2, "b"))

    query = requests.stream_predictions(
        arriving("prediction_requests"), warehouse, "0 seconds"
    )
    query.processAllAvailable()
    publish_tables(
        warehouse,
        online_features=[make_online_store_record("b")],
        model_trees=[(2, 1, [Node(leaf_value=9.0)])],
    )
    arriving(
        "prediction_requests",
        make_request(2, "b"),
        make_request(3, "b"),
        make_request(4, None),
    )
    query.processAllAvailable()
    query.stop()
    assert_rows(
        warehouse.read(requests.RESPONSES).select(
            "request_id", "status", "model_version"
        ),
        [(1, 200, 1), (2, 404, None), (3, 200, 1), (4, 422, None)],
    )


def test_small_micro_batch_writes_one_file_after_shuffle(spark, warehouse, arriving):
    store_rows = [
        make_online_store_record("a"),
        make_online_store_record(""),
        make_online_store_record("garbled", age="old"),
    ]
    publish_tables(
        warehouse,
        online_features=store_rows,
        model_trees=[(1, 1, [Node(leaf_value=0.0)])],
    )
    statuses = [
        ("a", 200),
        ("garbled", 500),
        ("absent", 404),
        (None, 422),
        ("", 422),
    ] * 8
    rows = [
        make_request(request_id, msno) for request_id, (msno, _) in enumerate(statuses)
    ]
    stream_df = arriving("prediction_requests", *rows, *rows)
    # Disable auto-broadcast so the tiny store is shuffled and partition sizing is exercised.
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        requests.stream_predictions(stream_df, warehouse).awaitTermination()

    responses_df = warehouse.read(requests.RESPONSES)
    assert_rows(
        responses_df.select("request_id", "status"),
        enumerate(code for _, code in statuses),
    )
    assert len(responses_df.inputFiles()) == 1


def test_traffic_counts_distinct_requests_and_subscribers(warehouse, arriving):
    def run_stream(*rows):
        stream_df = arriving("prediction_requests", *rows)
        requests.stream_request_traffic(stream_df, warehouse).awaitTermination()

    publish_tables(
        warehouse,
        online_features=[
            make_online_store_record("a"),
            make_online_store_record("garbled", age="old"),
        ],
    )
    with stopped(just_after_publishing=True):
        run_stream(
            make_request(1, "a"),
            make_request(2, "absent"),
            make_request(3, None, source=None),
        )
    run_stream(
        make_request(1, "a"),
        make_request(4, "a", minute=59),
        make_request(5, "garbled", source="unknown"),
    )
    assert_rows(
        warehouse.read(requests.TRAFFIC),
        [(NOON, "app", 3, 2, 1, 0, 0, 2), (NOON, "unknown", 2, 0, 0, 1, 1, 1)],
    )


def test_most_duplicates_are_dropped_before_stateful_deduplication(warehouse, arriving):
    publish_tables(warehouse, online_features=[make_online_store_record("a")])
    duplicates_df = arriving("prediction_requests", *[make_request(1, "a")] * 25_000)
    query = requests.stream_request_traffic(duplicates_df, warehouse)
    query.awaitTermination()
    assert collect_sorted_rows(warehouse.read(requests.TRAFFIC), "requests") == [(1,)]
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10


def test_deliveries_are_loaded_or_quarantined_exactly_once(warehouse, arriving):
    def run_stream(*rows):
        stream_df = arriving("csv_deliveries", *rows)
        deliveries.stream_deliveries(stream_df, warehouse).awaitTermination()

    valid_delivery = (1, "train_label", NOON, "is_churn,msno\n1,a\n0,NA")
    with stopped(just_after_publishing=True):
        run_stream(valid_delivery, valid_delivery, (2, "other", NOON, ""))
    run_stream(
        valid_delivery,
        (3, *valid_delivery[1:]),
        (4, "train_label", NOON, "msno,is_churn\na,"),
    )
    summary_df = deliveries.summarize_deliveries(warehouse)
    assert_rows(summary_df, [("train_label", 2, 1, 4, 2), ("other", 0, 1, 0, 0)])
    quarantined = collect_sorted_rows(
        warehouse.read("delivery_quarantine"), "delivery_id", "reason"
    )
    assert quarantined == [(2, "unknown_table"), (4, "bad_records")]


def test_streaming_usage_features_match_batch(spark, warehouse, arriving):
    def run_stream(*rows):
        stream_df = arriving("user_logs", *rows)
        features.stream_usage_features(stream_df, warehouse, AS_OF).awaitTermination()

    initial_rows = [
        ("a", 20250101, 1),
        ("a", 20240331, 2),
        ("untouched", 20240330, 3),
        (None, 0, 4),
    ]
    late_rows = [("a", 20240331, 5), ("a", 20240302, 6), ("undated", 0, 7)]
    with stopped():
        run_stream(*initial_rows)
    run_stream(*late_rows)
    expected_df = build_usage_features(
        table(spark, "user_logs", initial_rows + late_rows), AS_OF
    )
    assert_rows(warehouse.read(features.USAGE_TABLE), collect_sorted_rows(expected_df))
    with pytest.raises(InvalidInputError, match="as of 2024-03-31"):
        features.stream_usage_features(arriving("user_logs"), warehouse, NOON.date())


def test_lost_checkpoint_fails_instead_of_skipping_rows(warehouse, arriving):
    with warehouse.release() as release:
        release.note("labels_last_batch", 5)
    with pytest.raises(Exception, match="older than its tables"):
        publish_batches(
            arriving("train_label"), warehouse, "labels", print
        ).awaitTermination()


def test_streaming_billing_features_match_batch(spark, warehouse, arriving):
    def run_stream(*rows):
        stream_df = arriving("billing_transactions", *rows)
        features.stream_billing_features(stream_df, warehouse, AS_OF).awaitTermination()

    initial_rows = [
        ("a", 9, 30, 1.0, 1.0, 1, 20240301, 20240401, 0),
        ("untouched", None),
    ]
    late_rows = [("a", 10, 30, 1.0, 1.0, 0, 20230101, 20230201, 1)] * 2
    with stopped(just_after_publishing=True):
        run_stream(*initial_rows)
    run_stream(*late_rows)
    expected_df = billing_features(
        table(spark, "billing_transactions", initial_rows + late_rows), AS_OF
    )
    assert_rows(
        warehouse.read(features.BILLING_TABLE), collect_sorted_rows(expected_df)
    )


def test_quality_stream_handles_early_feedback_and_corrections(warehouse, arriving):
    def run_stream(prediction_ids, outcomes):
        log_df = arriving(
            "prediction_log", *(make_prediction(n, 0.8) for n in prediction_ids)
        )
        feedback_df = arriving(
            "label_feedback", *((*ids, "a", AS_OF, y) for *ids, y in outcomes)
        )
        predictions.stream_feedback_quality(
            log_df, feedback_df, warehouse
        ).awaitTermination()

    with stopped(just_after_publishing=True):
        run_stream(
            prediction_ids=[1, 2, 4],
            outcomes=[(10, 1, 1), (11, 2, 1), (12, 3, 1), (13, 4, 1)],
        )
    run_stream(
        prediction_ids=[3], outcomes=[(20, 1, 0), (21, 2, -1), (5, 4, 0), (22, None, 1)]
    )
    log_loss = -(math.log(0.2) + 2 * math.log(0.8)) / 3
    assert_rows(
        warehouse.read(predictions.QUALITY_TABLE), [("1", AS_OF, 3, 2, 2, log_loss)]
    )


def test_late_scores_insert_update_or_retract_alerts(warehouse, arriving):
    def run_stream(*rows):
        stream_df = arriving("prediction_log", *rows)
        predictions.stream_risk_alerts(stream_df, warehouse).awaitTermination()

    def read_alerts():
        alerts_df = warehouse.read(predictions.ALERTS_TABLE)
        return dict(
            collect_sorted_rows(alerts_df, "prediction_id", "previous_probability")
        )

    scores = {10: 0.1, 20: 0.8, 30: 0.9, 40: 0.7, 50: 0.75}
    with stopped(just_after_publishing=True):
        run_stream(
            *(make_prediction(n, score, n) for n, score in scores.items()),
            make_prediction(1, 1, 0, "b"),
        )
    assert read_alerts() == {1: None, 20: 0.1, 50: 0.7}

    late_scores = {15: 0.95, 25: 0.2, 45: 0.3, 46: 7.0, 55: 0.9}
    run_stream(*(make_prediction(n, score, n) for n, score in late_scores.items()))
    assert read_alerts() == {1: None, 15: 0.1, 30: 0.2, 50: 0.3}


def test_alerts_are_independent_of_arrival_order(spark, warehouse, tmp_path):
    rng = random.Random(5)
    log_rows = [
        make_prediction(n, rng.random(), n // 5, rng.choice("aaabcdefgh"))
        for n in range(300)
    ]
    reordered = sorted(
        log_rows, key=lambda row: row[0] + rng.choice([0, 0, 0, rng.randrange(120)])
    )
    for batch in (
        reordered[:90],
        reordered[90:180],
        [],
        reordered[180:270],
        reordered[270:],
    ):
        input_dir = write_input_file(tmp_path / "log", "prediction_log", batch)
    stream_df = stream_table(spark, input_dir, "prediction_log", files_per_batch=1)
    predictions.stream_risk_alerts(stream_df, warehouse).awaitTermination()

    expected, previous_scores = {}, {}
    for prediction_id, msno, _, score, *_ in log_rows:
        if score > 0.7 >= previous_scores.get(msno, 0):
            expected[prediction_id] = previous_scores.get(msno)
        previous_scores[msno] = score
    alerts_df = warehouse.read(predictions.ALERTS_TABLE)
    assert (
        dict(collect_sorted_rows(alerts_df, "prediction_id", "previous_probability"))
        == expected
    )

"""Test the online store, prediction serving and logging with synthetic requests and records."""

import json
import math
import uuid
from contextlib import contextmanager
from datetime import date

import pytest

from churnlens.errors import MissingDataError
from churnlens.jobs import logs
from churnlens.jobs.features import ONLINE_STORE, publish_external, publish_online
from churnlens.models.trees import Node, TreeModel
from churnlens.operators import online
from churnlens.operators.online import (
    decode_records,
    prune_store,
    get_subscriber_records,
)
from churnlens.operators.serving import answer_requests, deduplicate_requests
from churnlens.plans.catalog import QUERIES
from churnlens.plans.statements import load_statement
from churnlens.schemas import FEATURE_DEFAULTS
from churnlens.sources.key_value import FileStore, copy_store, push_records
from tests.support import (
    AS_OF,
    write_input_file,
    assert_matches_sql,
    assert_rows,
    executed_plans,
    get_physical_plan,
    publish_tables,
    collect_sorted_rows,
    stopped,
    table,
    utc,
)

NOON = utc(2024, 4, 1, 12)
TREE = [Node("age", threshold=30.0), Node(leaf_value=0.0), Node(leaf_value=-1.0)]
MODEL = TreeModel(version=6, trees={1: TREE})
ONLINE_STORE_ROWS = [
    ("churn:features:young", {"age": "", "snapshot_date": "2024-03-31"}),
    (
        "churn:features:older",
        {"age": "3e1", "snapshot_date": "31.3.2024", "extra": "kept"},
    ),
    ("churn:features:garbled", {"age": "thirty"}),
    ("churn:features:blank", {}),
    ("other:features:elsewhere", {"age": "1"}),
]


def snapshot(spark, *rows):
    defaults = FEATURE_DEFAULTS | {"snapshot_date": AS_OF}
    return spark.createDataFrame([defaults | row for row in rows])


def get_responses(spark, *subscriber_ids):
    bodies = [json.dumps({"msno": msno}) for msno in subscriber_ids]
    requests = [(n, NOON, "app", body) for n, body in enumerate(bodies)]
    requests_df = deduplicate_requests(
        table(spark, "prediction_requests", requests * 2)
    )
    return answer_requests(
        requests_df, table(spark, ONLINE_STORE, ONLINE_STORE_ROWS), MODEL
    )


def make_prediction(prediction_id, score, created_at, msno="a"):
    return prediction_id, msno, AS_OF, score, 0, "1", None, created_at


def make_feedback(feedback_id, prediction_id, outcome=1, msno="a"):
    return feedback_id, prediction_id, msno, AS_OF, outcome, date(2024, 4, 3), NOON


def test_snapshot_encoding_round_trips(spark, data_dir):
    encoded_df = QUERIES["online_features_encode"](spark, data_dir)
    decoded_df = decode_records(get_subscriber_records(encoded_df)).drop("bad_fields")
    assert_matches_sql(decoded_df, load_statement("subscriber_snapshot"), data_dir)


def test_publish_online_upserts_fields_and_preserves_other_data(spark, warehouse):
    publish_tables(warehouse, online_features=ONLINE_STORE_ROWS)
    ages = [("older", 0.1 + 0.2), ("older", 0.3), ("new", 1e-7), (None, 1.0)]
    snapshot_df = snapshot(
        spark, *({"msno": msno, "age": age, "is_churn": 1} for msno, age in ages)
    )
    with stopped():
        publish_online(warehouse, snapshot_df)
    for _ in range(2):
        assert publish_online(warehouse, snapshot_df) == 2
        store = {
            row.store_key: row.field_values
            for row in warehouse.read(ONLINE_STORE).collect()
        }
        updated = store.pop("churn:features:older")
        inserted = store.pop("churn:features:new")
        assert (float(updated["age"]), updated["extra"], len(updated)) == (
            0.1 + 0.2,
            "kept",
            20,
        )
        assert (float(inserted["age"]), inserted["snapshot_date"], len(inserted)) == (
            1e-7,
            "2024-03-31",
            19,
        )
        assert store == {
            key: fields
            for key, fields in ONLINE_STORE_ROWS
            if not key.endswith("older")
        }


def test_publish_online_rejects_empty_snapshot(spark, warehouse):
    with pytest.raises(MissingDataError):
        publish_online(warehouse, snapshot(spark, {"msno": "a"}).limit(0))
    assert not warehouse.has(ONLINE_STORE)


def test_publish_online_writes_no_records_when_all_ids_are_null(spark, warehouse):
    publish_tables(warehouse, online_features=ONLINE_STORE_ROWS)
    null_ids_df = snapshot(spark, {"msno": "a"}, {"msno": None}).filter("msno IS NULL")
    assert publish_online(warehouse, null_ids_df) == 0
    assert warehouse.read(ONLINE_STORE).count() == len(ONLINE_STORE_ROWS)


def test_publish_external_preserves_other_fields_and_is_idempotent(spark, tmp_path):
    store = FileStore(spark, str(tmp_path / "store"))
    copy_store(
        table(spark, ONLINE_STORE, [*ONLINE_STORE_ROWS, ("nulls", {"age": None})]),
        store,
    )
    with pytest.raises(MissingDataError):
        publish_external(store, snapshot(spark, {"msno": "older"}).limit(0))
    for age in (50.0, 41.0, 41.0):
        assert (
            publish_external(store, snapshot(spark, {"msno": "older", "age": age})) == 1
        )
    publish_external(store, snapshot(spark, {"msno": "older"}), prefix="trial:")

    records = dict(store.read().collect())
    updated = records.pop("churn:features:older")
    assert (updated["age"], updated["extra"], updated["snapshot_date"]) == (
        "41.0",
        "kept",
        "2024-03-31",
    )
    assert (len(updated), len(records.pop("trial:older"))) == (20, 19)
    assert records == dict(
        [
            ONLINE_STORE_ROWS[0],
            ONLINE_STORE_ROWS[2],
            ONLINE_STORE_ROWS[4],
            ("nulls", {"age": ""}),
        ]
    )


def test_external_store_returns_latest_value_per_field(spark, tmp_path):
    publications = [
        [
            ("a", {"x": "1", "y": "1", "z": "1"}),
            ("b", {"x": "1"}),
            (None, {"x": "1"}),
            ("c", {}),
        ],
        [("a", {"x": "2"}), ("b", {"x": "2", "y": "2"}), (None, {"y": "2"})] * 2,
        [("a", {"y": "3"}), ("b", {"y": None, "x": ""})],
        [("a", {"w": "4"}), ("b", {}), ("", {"": "4"})],
    ]
    for publication_id, records in enumerate(publications):
        write_input_file(
            tmp_path / f"publication={publication_id}", ONLINE_STORE, records
        )

    stored_rows = FileStore(spark, str(tmp_path)).read().collect()
    assert len(stored_rows) == 4
    assert dict(stored_rows) == {
        "a": {"w": "4", "x": "2", "y": "3", "z": "1"},
        "b": {"x": "", "y": None},
        "": {"": "4"},
        None: {"x": "1", "y": "2"},
    }


def test_external_store_read_sorts_once_without_exploding_fields(spark, tmp_path):
    store = FileStore(spark, str(tmp_path / "store"))
    copy_store(table(spark, ONLINE_STORE, ONLINE_STORE_ROWS), store)
    plan = get_physical_plan(online.flatten_store(store.read()))
    assert "Generate" not in plan and "Aggregate" not in plan
    assert (
        plan.count("Exchange") == plan.count("Sort [") == plan.count("map_concat") == 1
    )


def test_prune_store_pushes_down_keys_only_within_limit(spark, warehouse, monkeypatch):
    publish_tables(warehouse, online_features=ONLINE_STORE_ROWS)
    store_df = warehouse.read(ONLINE_STORE)
    ids_df = table(spark, "train_label", [("young",), ("absent",), (None,)])
    assert "PushedFilters: [In(store_key, [churn:features:" in get_physical_plan(
        prune_store(store_df, ids_df)
    )
    assert collect_sorted_rows(prune_store(store_df, ids_df), "store_key") == [
        ("churn:features:young",)
    ]
    monkeypatch.setattr(online, "PUSHED_KEYS", 1)
    assert prune_store(store_df, ids_df).count() == len(ONLINE_STORE_ROWS)


@pytest.mark.parametrize(
    "ids, kept, shuffles",
    [
        ([None], 0, False),
        (["young", None, "young", ""], 1, False),
        (["young", "older", "garbled"] * 10, len(ONLINE_STORE_ROWS), False),
        (["young"] * 30 + ["older"], 2, True),
        (["young"] * 30 + ["older", "garbled"], len(ONLINE_STORE_ROWS), True),
    ],
)
def test_prune_store_shuffles_only_if_initial_sample_is_inconclusive(
    spark, monkeypatch, ids, kept, shuffles
):
    monkeypatch.setattr(online, "PUSHED_KEYS", 2)
    store_df = table(spark, ONLINE_STORE, ONLINE_STORE_ROWS)
    ids_df = table(spark, "train_label", zip(ids))
    with executed_plans(spark) as plans:
        pruned_df = prune_store(store_df, ids_df)
    assert any("Exchange" in plan for plan in plans) == shuffles
    assert len(pruned_df.collect()) == kept


def test_store_lookup_uses_shuffled_hash_join_without_sort(spark, as_if_large):
    plan = get_physical_plan(get_responses(spark, "young", "older"))
    join_plan = plan[plan.index("ShuffledHashJoin") :]
    assert "Inner, BuildRight" in join_plan.splitlines()[0]
    assert "Sort [msno" not in join_plan


def test_push_records_writes_to_external_store(spark, tmp_path):
    @contextmanager
    def connect():
        yield lambda records: (tmp_path / uuid.uuid4().hex).write_text(
            json.dumps(records)
        )

    assert push_records(table(spark, ONLINE_STORE, ONLINE_STORE_ROWS), connect) == len(
        ONLINE_STORE_ROWS
    )
    batches = [json.loads(path.read_text()) for path in tmp_path.iterdir()]
    assert {key: fields for batch in batches for key, fields in batch.items()} == dict(
        ONLINE_STORE_ROWS
    )


def test_returns_one_response_per_request_and_scores_only_valid_records(spark):
    responses_df = get_responses(
        spark, "young", "older", "garbled", "blank", "elsewhere", "Young", 7
    )
    assert_rows(
        responses_df.select(
            "msno", "status", "churn_probability", "churn_prediction", "model_version"
        ),
        [
            ("young", 200, 0.5, 1, 6),
            ("older", 200, 1 / (1 + math.e), 0, 6),
            ("garbled", 500, None, None, None),
            *(
                (msno, 404, None, None, None)
                for msno in ("blank", "elsewhere", "Young")
            ),
            (None, 422, None, None, None),
        ],
    )


def test_responses_are_logged_exactly_once_across_restarts(spark, warehouse):
    publish_tables(warehouse, prediction_log=[make_prediction(5, 0.1, NOON)])
    with stopped(just_after_publishing=True):
        logs.log_responses(warehouse, get_responses(spark, "young", "garbled"))
    log_df = logs.log_responses(
        warehouse, get_responses(spark, "young", "garbled", "older")
    )
    assert_rows(
        log_df.select("prediction_id", "request_id", "msno", "snapshot_date"),
        [(5, None, "a", AS_OF), (6, 0, "young", AS_OF), (7, 2, "older", NOON.date())],
    )


def test_feedback_is_linked_matched_or_left_unmatched(warehouse):
    earlier_predictions = [
        make_prediction(1, 0.1, utc(2024, 4, 1)),
        make_prediction(2, 0.2, NOON),
    ]
    publish_tables(
        warehouse,
        prediction_log=[
            *earlier_predictions,
            make_prediction(3, 0.3, NOON),
            make_prediction(4, 0.4, utc(2024, 4, 2)),
        ],
        label_feedback=[
            make_feedback(1, 4, msno="b"),
            make_feedback(2, None),
            make_feedback(3, 99, msno="b"),
        ],
    )
    links_df = logs.repair_feedback_links(warehouse)
    assert collect_sorted_rows(
        links_df, "feedback_id", "link_status", "delay_days"
    ) == [
        (1, "linked", 1),
        (2, "matched", 2),
        (3, "unmatched", None),
    ]
    stored_rows = collect_sorted_rows(
        warehouse.read(logs.FEEDBACK), "feedback_id", "prediction_id"
    )
    assert stored_rows == [(1, 4), (2, 3), (3, None)]


def test_purge_preserves_referential_integrity(warehouse):
    publish_tables(
        warehouse,
        prediction_log=[
            make_prediction(1, 0.1, utc(2024, 4, 1, 11, 59)),
            make_prediction(2, 0.2, NOON),
        ],
        label_feedback=[
            make_feedback(1, 1),
            make_feedback(2, 2),
            make_feedback(3, None),
        ],
    )

    def read_prediction_ids():
        tables = (logs.PREDICTIONS, logs.FEEDBACK)
        return [
            [n for (n,) in collect_sorted_rows(warehouse.read(name), "prediction_id")]
            for name in tables
        ]

    with stopped():
        logs.purge_predictions(warehouse, before=NOON)
    assert read_prediction_ids() == [[1, 2], [1, 2, None]]
    for _ in range(2):
        logs.purge_predictions(warehouse, before=NOON)
        assert read_prediction_ids() == [[2], [2, None, None]]


def test_daily_quality_is_logged_once_and_flags_threshold_breaches(warehouse):
    next_day = utc(2024, 4, 2)
    publish_tables(
        warehouse,
        prediction_log=[
            make_prediction(n, 0.5, ts) for n, ts in enumerate([NOON, NOON, next_day])
        ],
        label_feedback=[
            make_feedback(0, 0, outcome=0),
            make_feedback(1, 1),
            make_feedback(2, 2),
        ],
        monitoring_log=[(9, NOON.date(), "log_loss")],
    )
    new_metrics_df = logs.log_daily_quality(
        warehouse, next_day, least_auc=0.75, most_log_loss=0.7
    )
    assert_rows(
        new_metrics_df.select(
            "monitor_id", "metric_name", "metric_value", "drift_detected"
        ),
        [
            (10, "auc", 0.5, True),
            (11, "auc", None, False),
            (12, "log_loss", math.log(2), False),
        ],
    )
    assert logs.log_daily_quality(warehouse, next_day).isEmpty()
    assert warehouse.read(logs.MONITORING).count() == 4


def test_subsequent_purges_rewrite_only_boundary_partition(warehouse):
    timestamps = [utc(2024, 3, day, hour) for day in (1, 2, 3, 4) for hour in (0, 23)]
    predictions = [make_prediction(n, 0.5, ts) for n, ts in enumerate(timestamps)]
    publish_tables(warehouse, prediction_log=predictions, label_feedback=[])
    logs.purge_predictions(warehouse, utc(2024, 3, 2))
    *_, last_partition = previous_partitions = warehouse.entry(logs.PREDICTIONS)[
        "folders"
    ]

    logs.purge_predictions(warehouse, utc(2024, 3, 3, 23))
    unchanged, rewritten = warehouse.entry(logs.PREDICTIONS)["folders"]
    assert (
        unchanged == last_partition
        and rewritten.endswith("day=2024-03-03")
        and rewritten not in previous_partitions
    )
    assert collect_sorted_rows(warehouse.read(logs.PREDICTIONS), "prediction_id") == [
        (5,),
        (6,),
        (7,),
    ]


def test_monitoring_skips_days_with_all_metrics_logged(spark, warehouse):
    predictions = [
        make_prediction(day, 0.5, utc(2024, 3, day, 23 * (day % 2)))
        for day in range(1, 8)
    ]
    publish_tables(warehouse, prediction_log=predictions)
    logged_metrics = [
        (day, metric) for day in (2, 3, 6) for metric in ("auc", "log_loss")
    ] + [(4, "auc")]
    monitoring_df = table(
        spark,
        "monitoring_log",
        [(0, date(2024, 3, day), name) for day, name in logged_metrics],
    )
    unmonitored_df = logs.filter_unmonitored_predictions(
        warehouse.read(logs.PREDICTIONS), monitoring_df
    )
    assert collect_sorted_rows(unmonitored_df, "prediction_id") == [
        (1,),
        (4,),
        (5,),
        (7,),
    ]
    assert "Or(LessThan(created_at" in get_physical_plan(unmonitored_df)

"""Tests for CSV deliveries. All file contents, including the malformed ones, are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from churnlens.errors import InvalidInputError
from churnlens.jobs import deliveries
from churnlens.operators.usage import build_usage_features
from churnlens.schemas import RAW_TABLES
from tests.support import AS_OF, assert_rows, collect_sorted_rows, stopped, table, utc


def make_delivery(delivery_id, target_table, *records, day=1):
    content = "\n".join([",".join(RAW_TABLES[target_table]), *records])
    return delivery_id, target_table, utc(2024, 4, day), content


def make_deliveries_df(spark, *rows):
    return table(spark, "csv_deliveries", rows)


def test_validation_assigns_first_matching_status(spark, warehouse):
    cases = [
        ("Train_Label", "msno,is_churn\na,1", "unknown_table", 1, None),
        ("train_label", "", "bad_header", 0, None),
        ("train_label", "msno\na", "bad_header", 1, None),
        ("train_label", "msno,is_churn,msno\na,1,a", "bad_header", 1, None),
        ("train_label", 'msno,is_churn,"x\na,1', "bad_header", 1, None),
        (
            "train_label",
            'msno,is_churn\na,1,2\n"b,1\nc,x\nd\ne,"NA"\nf,0',
            "bad_records",
            6,
            5,
        ),
        ("train_label", "\N{BOM}msno,is_churn\r\n\r\n", "ok", 0, 0),
        ("train_label", 'x,"is_churn",x,msno\n,"1"\ny, 0 ,z,a', "ok", 2, 0),
    ]
    rows = [
        (n, target_table, utc(2024, 4, 1), text)
        for n, (target_table, text, *_) in enumerate(cases)
    ]
    validation_df = deliveries.validate_deliveries(
        warehouse, make_deliveries_df(spark, *rows)
    )
    assert_rows(
        validation_df.drop("target_table"),
        [(n, *case[2:]) for n, case in enumerate(cases)],
    )
    assert_rows(
        warehouse.read("validation_quarantine").select("content", "reason"),
        [(text, status) for _, text, status, *_ in cases if status != "ok"],
    )


def test_load_deduplicates_by_delivery_id_not_content(spark, warehouse):
    original, redelivery = (
        make_delivery(n, "user_logs", "a,20240401,1.5", "null,2024041") for n in (1, 2)
    )
    invalid = make_delivery(3, "user_logs", "b,20240401,1", "b,20240401,many")
    assert (
        deliveries.load_deliveries(
            warehouse, make_deliveries_df(spark, original, invalid), "user_logs"
        )
        == 2
    )
    assert (
        deliveries.load_deliveries(
            warehouse, make_deliveries_df(spark, original, redelivery), "user_logs"
        )
        == 2
    )
    assert_rows(
        warehouse.read("delivered_user_logs").select("msno", "date", "num_25"),
        [("a", date(2024, 4, 1), 1.5), (None, None, None)] * 2,
    )


def test_bulk_load_maps_columns_by_position(spark, warehouse):
    target_table = "billing_transactions"
    deliveries_df = make_deliveries_df(
        spark,
        (
            1,
            target_table,
            utc(2024, 4, 1),
            '"unread\n"",1,"",0.1234567895,,1,0,2,\n,1,,1,,,,,',
        ),
        make_delivery(2, target_table, "a,1,30,1,1,1,20240401,20240501"),
        make_delivery(3, target_table, "a,NA,30,1,1,1,20240401,20240501,0"),
        make_delivery(4, target_table, 'a",1,30,1,1,1,20240401,20240501,0'),
    )
    loaded_df = deliveries.bulk_load_deliveries(warehouse, deliveries_df, target_table)
    assert_rows(
        loaded_df.select(
            "msno", "payment_plan_days", "plan_list_price", "transaction_date"
        ),
        [("", None, Decimal("0.12345679"), 0), (None, None, Decimal(1), None)],
    )
    reasons = collect_sorted_rows(
        warehouse.read(f"bulk_{target_table}_quarantine"), "delivery_id", "reason"
    )
    assert reasons == [
        (2, "wrong_field_count"),
        (3, "bad_number"),
        (4, "broken_quoting"),
    ]


def test_member_upsert_keeps_latest_received_record_regardless_of_run_order(
    spark, warehouse
):
    members_df = table(
        spark, "members", [("kept", 1, 20), ("kept", 2, 19), ("old", 3), (None, 4)]
    )
    newer = make_delivery(1, "members", "old,5", "old", "new,6", ",7", day=2)
    older = make_delivery(2, "members", "old,8", "new,9", day=1)
    for batch in ([newer], [newer, older], [newer, older]):
        merged_df = deliveries.upsert_members(
            warehouse, members_df, make_deliveries_df(spark, *batch)
        )
        assert_rows(
            merged_df.select("msno", "city", "delivery_id", "action"),
            [
                ("kept", 1, None, "kept"),
                ("old", None, 1, "updated"),
                ("new", 6, 1, "inserted"),
            ],
        )


def test_incremental_usage_refresh_matches_full_recompute(spark, warehouse):
    history = [
        ("a", 20240331, 1),
        ("a", 20240303, 2),
        ("gone", 20240101, 3),
        ("undated", 0, 4),
    ]
    late_rows = [("a", 20240331, 5), ("gone", 20240102, 6)]
    new_rows = [("new", 20240405, 7)]
    first_delivery, second_delivery = (
        make_delivery(n, "user_logs", *(",".join(map(str, row)) for row in rows))
        for n, rows in enumerate([late_rows, new_rows])
    )
    deliveries.initialize_usage_state(
        warehouse, table(spark, "user_logs", history), AS_OF
    )
    deliveries.refresh_usage(
        warehouse, make_deliveries_df(spark, first_delivery), AS_OF
    )
    deliveries_df = make_deliveries_df(spark, first_delivery, second_delivery)
    week_later = date(2024, 4, 7)
    with stopped():
        deliveries.refresh_usage(warehouse, deliveries_df, week_later)

    recomputed_df = build_usage_features(
        table(spark, "user_logs", history + late_rows + new_rows), week_later
    )
    assert_rows(
        deliveries.refresh_usage(warehouse, deliveries_df, week_later),
        collect_sorted_rows(recomputed_df),
    )
    with pytest.raises(InvalidInputError):
        deliveries.refresh_usage(warehouse, deliveries_df, AS_OF)

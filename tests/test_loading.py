"""Tests for loading from CSV files and databases. The malformed files are synthetic."""

import csv
import gzip
import io
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlens.errors import InvalidInputError, MissingDataError
from churnlens.jobs.loading import (
    bulk_load,
    ingest_csv_files,
    bucket_by_subscriber,
    read_raw_tables,
)
from churnlens.operators.quality import summarize_subscriber_history
from churnlens.schemas import RAW_TABLES
from churnlens.session import temporary_settings
from churnlens.sources import layout
from churnlens.sources.csv_files import read_by_name, read_by_position
from churnlens.sources.layout import read_bucketed_table, read_subscriber_rows
from churnlens.sources.manifest import build_manifest
from tests.support import (
    assert_rows,
    executed_plans,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

CSV_CONTENTS = {
    "train_label": "msno,is_churn\na,1\nb,0\n",
    "members": ",".join(RAW_TABLES["members"]) + '\nNA,1,"",,3,20240230\n',
    "billing_transactions": ",".join(RAW_TABLES["billing_transactions"])
    + "\na,41,30,149,0.1,1,20240301,20240331,0\n",
    "user_logs": ",".join(RAW_TABLES["user_logs"])
    + "\na,20240302,1,0,0,0,2,3,4.5\nb,20240302,1,0,0,0,2,3,4.5\na,20240301,1,0,0,0,2,3,4.5\n",
}
ROW_COUNTS = {"train_label": 2, "members": 1, "billing_transactions": 1, "user_logs": 3}


def write_csv_files(folder, contents):
    folder.mkdir(exist_ok=True)
    for name, text in contents.items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8", newline="")
    return {name: str(folder / f"{name}.csv") for name in contents}


def test_read_by_name_accepts_any_column_order_and_preserves_strings(spark, tmp_path):
    text = (
        "\N{BOM}gender,extra,msno,registration_init_time,city,bd,registered_via\r\n"
        '" male ",x,"a,""b""",20240229, 5 ,N/A,7\r\n'
        '"two\nlines",x,None,2024031,1,2\r\n'
    )
    path = write_csv_files(tmp_path, {"members": text})["members"]
    assert_rows(
        read_by_name(spark, path, "members"),
        [
            ('a,"b"', 5, None, " male ", 7, date(2024, 2, 29)),
            (None, 1, 2, "two\nlines", None, None),
        ],
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("msno\na\n", "must name each of these once: is_churn"),
        ("msno,is_churn\na,1.5\n", "Bad number in train_label.is_churn: 1.5"),
        ("msno,is_churn\na,NA\n", "Empty is_churn"),
        ("msno,is_churn\na,1,surplus\n", "Malformed record"),
    ],
)
def test_read_by_name_rejects_malformed_files(spark, tmp_path, text, complaint):
    path = write_csv_files(tmp_path, {"labels": text})["labels"]
    with pytest.raises(Exception, match=complaint):
        read_by_name(spark, path, "train_label").collect()


def test_read_by_position_preserves_quoted_empty_id(spark, tmp_path):
    path = write_csv_files(tmp_path, {"labels": 'any,header\n"",""\n,1\nNA,\n'})[
        "labels"
    ]
    labels_df = read_by_position(spark, path, "train_label", ["msno", "is_churn"])
    assert_rows(labels_df, [("", None), (None, 1), ("NA", None)])


@pytest.mark.parametrize("record", ["a", "a,1,2", "a,NA", 'a"b"c,1', '"a"b,1'])
def test_read_by_position_rejects_malformed_records(spark, tmp_path, record):
    path = write_csv_files(tmp_path, {"labels": f"msno,is_churn\n{record}\n"})["labels"]
    with pytest.raises(Exception, match="Bad number|Malformed record"):
        read_by_position(spark, path, "train_label", ["msno", "is_churn"]).collect()


@pytest.mark.parametrize("open_quotes", [1, 2])
def test_unclosed_quote_fails_both_loaders_and_preserves_existing_tables(
    warehouse, tmp_path, open_quotes
):
    paths = write_csv_files(tmp_path / "files", CSV_CONTENTS)
    ingest_csv_files(warehouse, paths)
    malformed_csv = (
        'b,1,20,male,7,"20200101\n' + "c,1,20,male,7,20200101\n" * 500
    ) * open_quotes
    write_csv_files(
        tmp_path / "files", {"members": CSV_CONTENTS["members"] + malformed_csv}
    )
    with pytest.raises(Exception, match="quote is left open|Malformed record"):
        ingest_csv_files(warehouse, paths)
    with pytest.raises(Exception, match="quote is left open|Malformed record"):
        bulk_load(warehouse, build_manifest(tmp_path / "files"))
    assert warehouse.read("members").count() == 1


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_spanning_splits_are_read_in_parallel(
    spark, tmp_path, line_end
):
    rng = random.Random(1)
    tokens = ["a", '"', ",", "\n", "\r\n", "\n\n", " "]
    special_char_ids = ["x" + "".join(rng.choices(tokens, k=6)) for _ in range(200)]
    ids = [
        *special_char_ids,
        *(f"plain {n}" for n in range(1000)),
        "longer than a split\r\n" * 200,
        "last",
    ]
    rows = [(msno, len(msno) % 2) for msno in ids]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([("msno", "is_churn"), *rows])
    path = write_csv_files(tmp_path, {"labels": buffer.getvalue()})["labels"]
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        for labels_df in (
            read_by_name(spark, path, "train_label"),
            read_by_position(spark, path, "train_label", ["msno", "is_churn"]),
        ):
            assert_rows(labels_df, rows)
            assert labels_df.select(F.spark_partition_id()).distinct().count() > 5


@pytest.mark.parametrize("multiline", [False, True])
def test_part_files_may_differ_in_column_order_and_compression(
    spark, tmp_path, multiline
):
    folder = tmp_path / "some parts"
    part_files = {
        "one": "\N{BOM}msno,is_churn\r\n#a\rz ,1\r\n\r\n",
        "two": "\nis_churn,msno\n0,-",
    }
    write_csv_files(folder, part_files | {"empty": ""})
    (folder / "three.csv.gz").write_bytes(
        gzip.compress(b"extra,is_churn,msno\nx,1,NA\n")
    )
    labels_df = read_by_name(
        spark, str(folder), "train_label", multiline, null_words=["-"]
    )
    assert_rows(labels_df, [("#a\rz ", 1), (None, 0), ("NA", 1)])


def test_manifest_configures_null_handling_per_table(warehouse, tmp_path):
    members_csv = 'header\n"",-,"","",1,2\n"-",1,2,NA,3,4\n'
    write_csv_files(
        tmp_path,
        CSV_CONTENTS
        | {"members": members_csv, "user_logs": "header\na,1,1,1,1,1,1,1,1e30"},
    )
    manifest = build_manifest(tmp_path)
    manifest["table_specs"][1] |= {"force_null": ["msno", "bd"], "null_words": ["-"]}
    bulk_load(warehouse, manifest)
    assert_rows(
        warehouse.read("members"),
        [(None, None, None, "", 1, 2), (None, 1, 2, "NA", 3, 4)],
    )
    assert collect_sorted_rows(warehouse.read("user_logs"), "total_secs") == [(1e30,)]


def test_bucket_count_scales_with_largest_file(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "BUCKET_BYTES", 1000)
    labels_csv = "msno,is_churn\n" + "a,1\n" * 1500
    ingest_csv_files(
        warehouse, write_csv_files(tmp_path, CSV_CONTENTS | {"train_label": labels_csv})
    )
    assert [warehouse.entry(name)["buckets"] for name in RAW_TABLES] == [7] * 4


def test_bucket_count_scales_with_row_count_regardless_of_compression(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "BUCKET_ROWS", 500)
    rows = [(f"subscriber {n % 1000}",) for n in range(5000)]
    path = str(tmp_path / "logs")
    table(spark, "user_logs", rows).write.parquet(path)
    bucket_by_subscriber(warehouse, {"user_logs": spark.read.parquet(path)})
    grouped_by_file = (
        warehouse.read("user_logs")
        .withColumn("file", F.input_file_name())
        .groupBy("file")
    )
    row_counts = [count for _, count in grouped_by_file.count().collect()]
    assert warehouse.entry("user_logs")["buckets"] == 10
    assert sum(row_counts) == len(rows) and max(row_counts) < 750


@pytest.mark.parametrize("hot_rows", [0, 5000])
def test_bucketing_avoids_shuffles_unless_skewed(
    spark, warehouse, as_if_large, hot_rows
):
    table_names = ("billing_transactions", "user_logs")
    rows = [(f"subscriber {n}",) for n in range(1000)] + [("shared",)] * hot_rows
    bucket_by_subscriber(
        warehouse, {name: table(spark, name, rows) for name in table_names}
    )
    summary_df = summarize_subscriber_history(
        *read_raw_tables(warehouse, table_names).values()
    )
    assert ("Exchange" in get_physical_plan(summary_df)) == bool(hot_rows)
    assert (
        summary_df.agg(F.sum("log_rows"), F.sum("transaction_rows")).first()
        == (len(rows),) * 2
    )


def test_ingested_tables_support_bucket_pruning_and_bucketed_joins(
    warehouse, tmp_path, as_if_large
):
    paths = write_csv_files(tmp_path, CSV_CONTENTS)
    for _ in range(2):
        assert ingest_csv_files(warehouse, paths, buckets=4) == ROW_COUNTS

    subscriber_df = read_subscriber_rows(warehouse, "user_logs", "a")
    assert [row.date.day for row in subscriber_df.collect()] == [1, 2]
    logs_df, labels_df = (
        read_bucketed_table(warehouse, name) for name in ("user_logs", "train_label")
    )
    assert subscriber_df.rdd.getNumPartitions() == 1 < logs_df.rdd.getNumPartitions()
    assert "Exchange" not in get_physical_plan(logs_df.join(labels_df, "msno"))


def test_ingest_scans_each_file_once_without_rereading_output(
    spark, warehouse, tmp_path
):
    paths = write_csv_files(tmp_path, CSV_CONTENTS | {"train_label": "msno,is_churn\n"})
    with executed_plans(spark) as plans:
        assert ingest_csv_files(warehouse, paths) == ROW_COUNTS | {"train_label": 0}
    assert sum("Scan csv" in plan for plan in plans) == len(paths)
    assert not any("Scan parquet" in plan for plan in plans)


@pytest.mark.parametrize(
    "ids, buckets",
    [
        ([], 4),
        ([None, None, "", "a", "a"], 1),
        ([None] * 50 + list("abcdefgh"), 4),
        ([None, ""] + [str(n) for n in range(600)] * 2, 24),
    ],
)
def test_write_metrics_match_stored_row_counts(spark, warehouse, ids, buckets):
    labels_df = table(spark, "train_label", zip(ids))
    with warehouse.release() as release:
        assert layout.write_bucketed_table(
            release, "train_label", labels_df, buckets
        ) == len(ids)

    stored_df = warehouse.read("train_label")
    assert_rows(stored_df.select("msno"), zip(ids))
    bucket_sizes = stored_df.groupBy(F.pmod(F.hash("msno"), buckets)).count().collect()
    max_bucket_rows = max((count for _, count in bucket_sizes), default=0)
    assert stored_df.select(layout._count_largest_bucket_rows(buckets)).first() == (
        max_bucket_rows,
    )
    assert warehouse.entry("train_label")["is_even"] == (
        max_bucket_rows * buckets <= 2 * len(ids)
    )


def test_missing_file_fails_entire_ingest(warehouse, tmp_path):
    paths = write_csv_files(tmp_path, CSV_CONTENTS) | {
        "members": str(tmp_path / "absent.csv")
    }
    with pytest.raises(MissingDataError):
        ingest_csv_files(warehouse, paths)
    assert not warehouse.has("train_label")


def test_bulk_load_overwrites_tables_atomically(warehouse, tmp_path):
    write_csv_files(tmp_path, CSV_CONTENTS)
    assert bulk_load(warehouse, build_manifest(tmp_path)) == ROW_COUNTS
    assert collect_sorted_rows(warehouse.read("members")) == [
        ("NA", 1, None, None, 3, 20240230)
    ]
    amounts_paid = collect_sorted_rows(
        warehouse.read("billing_transactions"), "actual_amount_paid"
    )
    assert amounts_paid == [(Decimal("0.1"),)]

    write_csv_files(
        tmp_path, {"train_label": "msno,is_churn\n", "user_logs": "header\ntoo,short\n"}
    )
    with pytest.raises(Exception, match="Malformed record in user_logs: too,short"):
        bulk_load(warehouse, build_manifest(tmp_path))
    assert warehouse.read("train_label").count() == 2

    write_csv_files(tmp_path, {"user_logs": CSV_CONTENTS["user_logs"]})
    assert bulk_load(warehouse, build_manifest(tmp_path)) == ROW_COUNTS | {
        "train_label": 0
    }


def test_invalid_manifests_are_rejected(warehouse):
    specs = build_manifest("anywhere")["table_specs"]
    unknown_column = [{**specs[0], "columns": ["msno", "other"]}, *specs[1:]]
    unlisted_force_null_column = [{**specs[0], "columns": ["msno"]}, *specs[1:]]
    invalid_specs = ([], specs[1:], unknown_column, unlisted_force_null_column)
    for manifest in (
        None,
        {},
        *({"table_specs": table_specs} for table_specs in invalid_specs),
    ):
        with pytest.raises(InvalidInputError):
            bulk_load(warehouse, manifest)

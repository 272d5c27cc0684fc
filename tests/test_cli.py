"""End-to-end CLI tests that follow typical workflows."""

import json

import pytest

from churnlens import cli
from churnlens.schemas import RAW_TABLES
from tests.support import write_input_file, utc
from tests.test_loading import CSV_CONTENTS, ROW_COUNTS, write_csv_files

SMALL_MODEL_ARGS = ("--trees", "2", "--max-depth", "2")


@pytest.fixture
def run(spark, warehouse, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args):
        assert cli.main(["--warehouse", warehouse.root, *map(str, args)]) == 0
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_pipeline_from_csv_files_to_online_features(run, tmp_path):
    paths = write_csv_files(tmp_path / "files", CSV_CONTENTS)
    assert run("bulk-load", tmp_path / "files") == ROW_COUNTS
    assert run("snapshot") == {"rows_written": 2, "snapshot_date": "2024-03-31"}

    options = [f"--{name.replace('_', '-')}={path}" for name, path in paths.items()]
    assert run("ingest", *options) == run("check")["rows"] == ROW_COUNTS
    for row_limit, expected_count in (("1", 1), ("all", 2)):
        logs = run("subscriber", "a", "--rows", row_limit)["user_logs"]
        assert (logs["total"], len(logs["rows"])) == (2, expected_count)
    assert run("snapshot", "--point-in-time")["rows_written"] == 2
    assert (
        run("snapshot", "--reference-date", "2024-03-02")["snapshot_date"]
        == "2024-03-02"
    )
    assert run("backfill", "2024-02-29", "2024-03-01") == {"rows_written": 4}
    assert run("keep-history") == {"inserted": 2}
    assert run("publish-online") == {"rows_written": 2}
    assert run("publish-online", "--store", tmp_path / "kv", "--prefix=x:") == {
        "rows_written": 2
    }


def test_pipeline_from_raw_tables_to_logged_predictions(run, tiny_data_dir, tmp_path):
    assert run("adopt", tiny_data_dir, "--tables", *RAW_TABLES) == {
        "adopted": list(RAW_TABLES)
    }
    pipeline_report = run("run", "--reference-date", "2024-03-31", *SMALL_MODEL_ARGS)
    assert run("versions")["rows"][0]["run_id"] == pipeline_report["run_id"]
    assert run("score") == {"rows_written": pipeline_report["rows_written"]}

    watchlist_entry = run("report")["watchlist"][-1]
    responses = {
        response["msno"]: response
        for response in run("predict", watchlist_entry["msno"], "absent")
    }
    assert responses["absent"]["status"] == 404
    prediction = responses[watchlist_entry["msno"]]
    assert (
        round(prediction["churn_probability"], 4)
        == watchlist_entry["churn_probability"]
    )

    # Synthetic prediction request.
    request = (1, utc(2024, 4, 1), "app", json.dumps({"msno": watchlist_entry["msno"]}))
    run(
        "serve",
        write_input_file(tmp_path / "requests", "prediction_requests", [request]),
    )
    assert run("log-responses") == {"log_rows": 1}


def test_monitoring_retraining_and_log_maintenance_commands(run, tiny_data_dir):
    run("adopt", tiny_data_dir)
    assert run("link-feedback")["linked"] > 0
    assert run("monitor", "--least-auc", "0", "--most-log-loss", "99")["breaches"] == 0
    assert run("retrain", "2024-02-29", *SMALL_MODEL_ARGS)["model_version"] == 7
    assert run("train", "--from-history", *SMALL_MODEL_ARGS)["model_version"] == 8
    assert (
        run("train", "--from-history", "--model", "Try/1", *SMALL_MODEL_ARGS)[
            "model_version"
        ]
        == 1
    )
    assert run("report", "--from-history", "--model", "Try/1")["model_version"] == 1
    assert run("versions", "--rows", "1")["total"] == 5
    assert run("derive-labels", "2023-12-31")["churners"] > 0
    assert run("run-day", tiny_data_dir, "2024-04-02")["rows_written"] > 0
    assert run("purge", "2100-01-01") == {"log_rows": 0}
    unused_folders = run("compact", "monitoring_log")["unused_folders"]
    assert any("monitoring_log" in path for path in unused_folders)


def test_query_stores_all_rows_and_limits_printed_rows(run, warehouse, tiny_data_dir):
    report = run("query", "check_raw_tables", tiny_data_dir, "--rows", "1")
    assert len(report["rows"]) == 1
    assert warehouse.read(report["table"]).count() == report["total"] == 4


def test_missing_table_is_reported_without_traceback(run, warehouse, capsys):
    assert cli.main(["--warehouse", warehouse.root, "score"]) == 1
    assert "No table feature_snapshot" in capsys.readouterr().err

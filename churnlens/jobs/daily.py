"""Daily job between training runs: ingest files, refresh features and score all subscribers."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import timestamp_literal, parse_date_columns
from churnlens.jobs.deliveries import append_deliveries, delivered_table, upsert_members
from churnlens.models.registry import DEFAULT_MODEL, load_published_model
from churnlens.models.scoring import with_scores
from churnlens.operators.snapshot import build_subscriber_features
from churnlens.sources.warehouse import Warehouse

DAILY_SCORES = "daily_scores"


def _read_with_deliveries(warehouse: Warehouse, table: str) -> DataFrame:
    delivered_df = warehouse.read(delivered_table(table)).drop("delivery_id")
    return parse_date_columns(warehouse.read(table)).unionByName(delivered_df)


def run_day(
    warehouse: Warehouse,
    deliveries_df: DataFrame,
    run_date: date,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Load files received by the end of ``run_date`` (UTC) and write its features and scores.

    Scores every subscriber in the members, billing or usage tables, labelled or not. Each file is
    applied once and only this date is overwritten, so the job is safe to rerun after an
    interruption and produces the same rows whether or not earlier dates were run.
    """
    model = load_published_model(warehouse, model_name)
    cutoff = datetime.combine(run_date + timedelta(days=1), time())
    received_df = deliveries_df.filter(F.col("received_at") < timestamp_literal(cutoff))
    members_df = upsert_members(warehouse, warehouse.read("members"), received_df)
    with warehouse.release() as release:
        append_deliveries(release, received_df)

    history_dfs = (
        _read_with_deliveries(warehouse, table)
        for table in ("billing_transactions", "user_logs")
    )
    scored_df = with_scores(
        build_subscriber_features(members_df, *history_dfs, run_date), model
    )
    with warehouse.release() as release:
        return release.replace_dates(
            DAILY_SCORES, scored_df, F.col("snapshot_date"), [run_date]
        )

"""Maintain the prediction log, the label feedback table and the monitoring log."""

from datetime import date, datetime, time, timedelta, timezone
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import timestamp_literal, utc_date
from churnlens.operators.evaluation import compute_daily_metrics
from churnlens.operators.identifiers import assign_surrogate_ids
from churnlens.operators.predictions import (
    clear_dangling_links,
    join_prediction_outcomes,
    link_feedback,
)
from churnlens.operators.serving import STATUS_OK
from churnlens.schemas import TABLES
from churnlens.session import checkpoint_frame
from churnlens.sources.warehouse import Warehouse

PREDICTIONS = "prediction_log"
FEEDBACK = "label_feedback"
MONITORING = "monitoring_log"

# Alert thresholds for daily model quality.
MIN_AUC = 0.75
MAX_LOG_LOSS = 0.45

# The request id is stored so that reruns can skip responses that are already logged.
_LOG_COLUMNS = {**TABLES[PREDICTIONS], "request_id": "bigint"}


def _log_date() -> Column:
    return utc_date(F.col("created_at"))


def log_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Append successful responses that are not yet logged, and return the full log."""
    successful = responses.filter(F.col("status") == STATUS_OK).select(
        "request_id",
        "msno",
        F.coalesce("snapshot_date", utc_date(F.col("requested_at"))).alias(
            "snapshot_date"
        ),
        "churn_probability",
        F.col("churn_prediction").cast("smallint").alias("churn_label"),
        F.col("model_version").cast("string"),
        "request_source",
        F.col("requested_at").alias("created_at"),
    )
    with warehouse.release() as release:
        log = release.read(PREDICTIONS, _LOG_COLUMNS)
        unlogged = checkpoint_frame(successful.join(log, "request_id", "left_anti"))
        new_rows = assign_surrogate_ids(unlogged, log, "prediction_id", ["request_id"])
        release.append_by_date(PREDICTIONS, new_rows.select(*_LOG_COLUMNS), _log_date())
    return warehouse.read(PREDICTIONS)


def repair_feedback_links(warehouse: Warehouse) -> DataFrame:
    """Rewrite the feedback table with resolved links, and return how each link was resolved."""
    with warehouse.release() as release:
        feedback = release.read(FEEDBACK, TABLES[FEEDBACK])
        links = checkpoint_frame(link_feedback(feedback, release.read(PREDICTIONS)))
        release.replace(FEEDBACK, links.select(*feedback.columns))
    return links


def purge_predictions(warehouse: Warehouse, before: datetime) -> None:
    """Delete predictions older than ``before``, and clear dangling feedback links.

    Both tables change in one release, so readers never see a link to a purged prediction. The old
    files then appear in ``Warehouse.unused_folders``. An unpartitioned log is partitioned by day
    on its first purge; once partitioned, only the partition containing the cutoff is rewritten.
    """
    cutoff_date = (before.astimezone(timezone.utc) if before.tzinfo else before).date()
    is_recent = F.col("created_at") >= timestamp_literal(before)
    with warehouse.release() as release:
        log = release.read(PREDICTIONS)
        partition_dates = release.dates(PREDICTIONS)
        if partition_dates is None:
            release.replace_by_date(PREDICTIONS, log.filter(is_recent), _log_date())
        else:
            retained_rows = release.read_dates(PREDICTIONS, {cutoff_date}).filter(
                is_recent
            )
            purged_dates = [day for day in partition_dates if day <= cutoff_date]
            release.replace_dates(PREDICTIONS, retained_rows, _log_date(), purged_dates)
        remaining = release.read(PREDICTIONS)
        release.replace(
            FEEDBACK, clear_dangling_links(release.read(FEEDBACK), remaining)
        )


def _exclude_days_predicate(days: list[date]) -> Column:
    """Build a predicate that excludes ``days``, which must be sorted in ascending order.

    The longest consecutive run is also expressed as a timestamp range for predicate pushdown.
    """
    if not days:
        return F.lit(True)
    runs = groupby(enumerate(days), key=lambda item: item[1].toordinal() - item[0])
    longest_run = max(([day for _, day in run] for _, run in runs), key=len)
    start, stop = (
        datetime.combine(day, time()) for day in (longest_run[0], longest_run[-1])
    )
    created_at = F.col("created_at")
    is_outside = (created_at < timestamp_literal(start)) | (
        created_at >= timestamp_literal(stop + timedelta(days=1))
    )
    return is_outside & ~_log_date().isin(days)


def filter_unmonitored_predictions(
    predictions: DataFrame, monitoring_log: DataFrame
) -> DataFrame:
    """Return predictions from days whose AUC or log loss is missing from the monitoring log."""
    metric = F.col("metric_name")
    has_both_metrics = F.bool_or(metric == "auc") & F.bool_or(metric == "log_loss")
    monitored_days = (
        monitoring_log.groupBy("monitor_date")
        .agg(has_both_metrics.alias("is_done"))
        .filter("is_done")
    )
    return predictions.filter(
        _exclude_days_predicate(sorted(day for day, _ in monitored_days.collect()))
    )


def log_daily_quality(
    warehouse: Warehouse,
    created_at: datetime,
    least_auc: float = MIN_AUC,
    most_log_loss: float = MAX_LOG_LOSS,
) -> DataFrame:
    """Append each day's AUC and log loss unless already logged, and return the new rows."""
    join_keys = ["monitor_date", "metric_name"]
    columns = TABLES[MONITORING]
    with warehouse.release() as release:
        log = release.read(MONITORING, columns)
        predictions = filter_unmonitored_predictions(release.read(PREDICTIONS), log)
        labelled = join_prediction_outcomes(predictions, release.read(FEEDBACK))
        unlogged = compute_daily_metrics(labelled, least_auc, most_log_loss).join(
            log, join_keys, "left_anti"
        )
        new_rows = assign_surrogate_ids(
            unlogged, log, "monitor_id", join_keys
        ).withColumns(
            {
                "notes": F.lit(None).cast("string"),
                "created_at": timestamp_literal(created_at),
            }
        )
        return release.append(MONITORING, new_rows.select(*columns))

"""Publish ranked churn risk scores and the retention report for all subscribers."""

from datetime import datetime

from pyspark.sql import DataFrame

from churnlens.functions.labels import ENGLISH, DisplayLabels
from churnlens.models.registry import DEFAULT_MODEL, model_table_name
from churnlens.operators.reporting import rank_by_risk, retention_report
from churnlens.sources.warehouse import Warehouse

SCORES = "risk_scores"
REPORTS = "retention_reports"


def publish_scores(
    warehouse: Warehouse,
    scored: DataFrame,
    labels: DisplayLabels = ENGLISH,
    name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Overwrite a model's scores, ranked by descending risk, and return them."""
    with warehouse.release() as release:
        return release.replace(
            model_table_name(SCORES, name), rank_by_risk(scored, labels)
        )


def publish_report(
    warehouse: Warehouse,
    scored: DataFrame,
    generated_at: datetime,
    labels: DisplayLabels = ENGLISH,
    name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Append and return a retention report that dashboards can display without rescoring."""
    report = retention_report(scored, generated_at, labels)
    with warehouse.release() as release:
        return release.append(model_table_name(REPORTS, name), report)

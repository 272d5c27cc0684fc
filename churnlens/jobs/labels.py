"""Maintain a table of ground-truth churn labels, independent of any delivered label file."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.membership import GRACE_DAYS
from churnlens.operators.outcomes import derive_churn_labels
from churnlens.sources.warehouse import Warehouse

LABELS = "churn_labels"


def derive_labels(
    warehouse: Warehouse,
    transactions: DataFrame,
    dates: Sequence[date],
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Write and return churn labels, overwriting only the given snapshot dates."""
    labels = derive_churn_labels(transactions, dates, grace_days)
    with warehouse.release() as release:
        return release.replace_dates(LABELS, labels, F.col("snapshot_date"), dates)

"""Derive risk bands, binary predictions and log loss from churn probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RISK_BANDS = ("high", "medium", "low")

# Upper bounds of the low and medium risk bands, and the threshold for predicting churn.
LOW_RISK_LIMIT = 0.40
MEDIUM_RISK_LIMIT = 0.70
DECISION_THRESHOLD = 0.5

# Likelihoods are clipped to this minimum to keep the log loss finite.
LOG_LOSS_EPSILON = 1e-15


def is_probability(value: Column) -> Column:
    """Check whether a logged score is in the range [0, 1]."""
    return value.between(0.0, 1.0)


def probability_from_margin(margin: Column) -> Column:
    """Convert log odds to a probability."""
    return 1.0 / (1.0 + F.exp(-margin))


def risk_band(probability: Column) -> Column:
    """Map a probability to a risk band using inclusive upper bounds; null outside [0, 1]."""
    return F.when(
        is_probability(probability),
        F.when(probability <= LOW_RISK_LIMIT, "low")
        .when(probability <= MEDIUM_RISK_LIMIT, "medium")
        .otherwise("high"),
    )


def is_high_risk(probability: Column) -> Column:
    """Check whether a probability is in the high-risk band."""
    return probability > MEDIUM_RISK_LIMIT


def predicts_churn(probability: Column) -> Column:
    """Check whether a probability meets the decision threshold for churn."""
    return probability >= DECISION_THRESHOLD


def row_log_loss(probability: Column, label: Column) -> Column:
    """Return the log loss of a single prediction against a 0 or 1 label."""
    likelihood = F.when(label == 1, probability).otherwise(1.0 - probability)
    return -F.log(F.greatest(likelihood, F.lit(LOG_LOSS_EPSILON)))

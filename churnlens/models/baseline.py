"""Logistic regression baseline to benchmark the trees and show each feature's effect direction."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from churnlens.errors import MissingDataError
from churnlens.functions.literals import create_literal_df
from churnlens.models.preparation import Scales
from churnlens.operators.snapshot import fill_feature_defaults
from churnlens.schemas import NUMERIC_FEATURES
from churnlens.session import checkpoint_frame

_TERM_COLUMNS = {
    "term": "string",
    "feature_mean": "double",
    "feature_stddev": "double",
    "coefficient": "double",
}


def fit_logistic_baseline(df: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Fit a logistic regression on standardised numeric features, filling missing values with 0.

    Minimises the mean log loss plus ``l2_penalty`` times the sum of squared weights; the intercept
    is not regularised. Returns one row per feature, with its coefficient and the mean and standard
    deviation used for scaling, plus one row for the intercept.
    """
    df = checkpoint_frame(
        fill_feature_defaults(df.select("is_churn", *NUMERIC_FEATURES))
    )
    if df.select("is_churn").distinct().count() < 2:
        raise MissingDataError(
            "A logistic model needs both labels among the training rows."
        )
    scales = Scales.learn(df, NUMERIC_FEATURES)
    # Double the penalty because MLlib's L2 term is half the sum of squared weights.
    estimator = LogisticRegression(
        labelCol="is_churn",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-7,
        maxIter=200,
    )
    model = estimator.fit(
        df.withColumn("features", array_to_vector(scales.standardised()))
    )
    terms = [
        (name, scales.means[name], scales.deviations[name], float(weight))
        for name, weight in zip(NUMERIC_FEATURES, model.coefficients.toArray())
    ]
    terms.append(("intercept", None, None, model.intercept))
    return create_literal_df(df.sparkSession, terms, _TERM_COLUMNS)

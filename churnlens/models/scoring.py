"""Model scoring in Arrow batches, without a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.risk import probability_from_margin, risk_band
from churnlens.models.trees import TreeModel
from churnlens.schemas import FEATURES


def model_input(model: TreeModel) -> Column:
    """Return the 18 features as a struct, with nulls imputed from the model's fill values."""
    return F.struct(
        *(F.coalesce(name, F.lit(model.fills[name])).alias(name) for name in FEATURES)
    )


def margin(model: TreeModel) -> Column:
    """Return the raw margin (log odds of churn), which is the sum of the tree outputs."""
    tables = model.tables

    @F.arrow_udf("double")
    def tree_margin(batch: pa.Array) -> pa.Array:
        chunk_margins = [
            tables.word_values(np.bitwise_and.reduce(leaf_masks)).sum(axis=1)
            for leaf_masks in tables.reachable(batch)
        ]
        return pa.array(np.concatenate(chunk_margins))

    # Spark would inline a deterministic UDF into each filter on its result and score rows twice.
    return tree_margin.asNondeterministic()(model_input(model))


def churn_probability(model: TreeModel) -> Column:
    """Return the predicted churn probability."""
    return probability_from_margin(margin(model))


def with_scores(features_df: DataFrame, model: TreeModel) -> DataFrame:
    """Add the ``churn_probability``, ``risk_band`` and ``model_version`` columns."""
    return features_df.withColumn(
        "churn_probability", churn_probability(model)
    ).withColumns(
        {
            "risk_band": risk_band(F.col("churn_probability")),
            "model_version": F.lit(model.version).cast("bigint"),
        }
    )

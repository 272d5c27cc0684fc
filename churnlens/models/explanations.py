"""Exact Shapley values for model scores, using the feature defaults as the baseline.

A mix of subscriber values and defaults reaches a leaf only if ``a`` specific features come from
the subscriber and ``b`` others come from the defaults. The Shapley values have a closed form: each
of the former gains ``(a-1)! b! / (a+b)!`` of the leaf value, and each of the latter loses
``a! (b-1)! / (a+b)!``. The cost is therefore linear in the number of leaves rather than exponential
in the number of features.
"""

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.literals import collection_literal
from churnlens.models.scoring import model_input
from churnlens.models.trees import TreeModel
from churnlens.schemas import FEATURE_DEFAULTS, FEATURES

# Contributions below this magnitude are floating-point cancellation error and are reported as 0.
CONTRIBUTION_EPSILON = 1e-9


def explain_scores(df: DataFrame, model: TreeModel) -> DataFrame:
    """Return each subscriber's 18 contributions; their sum plus ``base_margin`` is the margin."""
    tables = model.tables
    (default_masks,) = tables.reachable(pa.array([FEATURE_DEFAULTS]))
    base_margin = float(tables.word_values(np.bitwise_and.reduce(default_masks)).sum())
    needs_input = np.unpackbits(
        ~default_masks[:, 0].view(np.uint8), axis=1, bitorder="little"
    ).T
    required_input_counts = needs_input.sum(axis=1)
    nonzero_leaf_mask = np.packbits(tables.leaf_values != 0, bitorder="little").view(
        "<u4"
    )
    sizes = range(len(FEATURES) + 1)
    weights = np.array(
        [[1 / (a * comb(a + b, a)) if a else 0.0 for b in sizes] for a in sizes]
    )

    def compute_contributions(masks: np.ndarray) -> np.ndarray:
        reachable = np.bitwise_and.reduce(masks | default_masks) & nonzero_leaf_mask
        row, leaf = np.nonzero(
            np.unpackbits(reachable.view(np.uint8), axis=1, bitorder="little")
        )
        word_idx = row * reachable.shape[1] + leaf // 32
        bit = (1 << leaf % 32).astype(np.uint32)
        needs_default = np.array([mask.take(word_idx) & bit == 0 for mask in masks])
        a = required_input_counts[leaf]
        b = needs_default.sum(axis=0)
        leaf_values = tables.leaf_values[leaf]
        gains = leaf_values * weights[a, b]
        losses = leaf_values * weights[b, a]
        return np.column_stack(
            [
                np.bincount(
                    row, gains * from_input - losses * from_default, len(reachable)
                )
                for from_input, from_default in zip(needs_input[leaf].T, needs_default)
            ]
        )

    @F.arrow_udf("array<double>")
    def compute_shapley_values(inputs: pa.Array) -> pa.Array:
        flat = np.concatenate(
            [compute_contributions(masks) for masks in tables.reachable(inputs)],
            axis=None,
        )
        return pa.ListArray.from_arrays(
            range(0, len(flat) + 1, len(FEATURES)), flat.astype(float)
        )

    value = F.col("value")
    exploded = F.posexplode(compute_shapley_values(model_input(model))).alias(
        "place", "value"
    )
    return df.select("msno", exploded).select(
        "msno",
        F.get(collection_literal(FEATURES, "array<string>"), F.col("place")).alias(
            "feature"
        ),
        F.when(F.abs(value) < CONTRIBUTION_EPSILON, 0.0)
        .otherwise(value)
        .alias("contribution"),
        F.lit(base_margin).alias("base_margin"),
    )

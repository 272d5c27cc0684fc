"""Exact and approximate quantiles of the numeric features.

Spark's exact ``median`` and ``percentile`` collect all of a column's distinct values in one task,
so the exact quantiles here are computed from cumulative counts instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.json_text import parse_feature_json
from churnlens.operators.ordered import with_running_sums
from churnlens.schemas import NUMERIC_FEATURES

PROFILE_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Approximate percentiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def _rank_distinct_values(df: DataFrame) -> DataFrame:
    """Return the distinct non-null values of each numeric feature with their rank ranges."""
    values = df.unpivot([], list(NUMERIC_FEATURES), "feature", "value")
    counts = values.groupBy("feature", "value").agg(F.count("value").alias("rows"))
    return with_running_sums(
        counts.filter(F.col("rows") > 0), ["feature"], ["value"], ["rows"]
    )


def _contains_rank(rank: Column) -> Column:
    return (F.col("running_rows") - F.col("rows") < rank) & (
        rank <= F.col("running_rows")
    )


def compute_exact_medians(df: DataFrame) -> dict[str, float]:
    """Return each non-empty numeric feature's median; even counts average the middle two values."""
    lower = F.max(
        F.when(_contains_rank(F.expr("(total_rows + 1) div 2")), F.col("value"))
    )
    upper = F.max(
        F.when(_contains_rank(F.expr("total_rows div 2 + 1")), F.col("value"))
    )
    return dict(
        _rank_distinct_values(df)
        .groupBy("feature")
        .agg(lower / 2 + upper / 2)
        .collect()
    )


def compute_exact_cut_points(df: DataFrame, num_bins: int) -> dict[str, list[float]]:
    """Return each numeric feature's distinct cut points for ``num_bins`` equal-frequency bins."""
    ranks = F.array(
        *(
            F.expr(f"({k} * total_rows - 1) div {num_bins} + 1")
            for k in range(1, num_bins)
        )
    )
    cut_points = (
        _rank_distinct_values(df)
        .filter(F.exists(ranks, _contains_rank))
        .select("feature", "value")
        .collect()
    )
    return {
        name: sorted(value for feature, value in cut_points if feature == name)
        for name in NUMERIC_FEATURES
    }


def compute_approx_percentiles(
    history: DataFrame, percentiles: Sequence[int] = PROFILE_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of each numeric feature per snapshot date using mergeable sketches."""
    parsed = parse_feature_json(
        history.select("snapshot_date", "features"), NUMERIC_FEATURES
    )
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    profiles = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("value_count"),
            F.percentile_approx(name, probabilities, _RANK_ACCURACY).alias("values"),
        )
        for name in NUMERIC_FEATURES
    ]
    return (
        parsed.groupBy("snapshot_date")
        .agg(F.array(*profiles).alias("profiles"))
        .select("snapshot_date", F.inline("profiles"))
        .select("*", F.posexplode("values").alias("place", "value"))
        .withColumn("percentile", F.get(F.lit(list(percentiles)), F.col("place")))
        .select("snapshot_date", "feature", "percentile", "value_count", "value")
    )

"""Bounded-size sketches that can be stored per day and merged later."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import utc_date
from churnlens.functions.literals import collection_literal
from churnlens.operators.audience import AUDIENCE_WINDOW_DAYS, select_listen_events
from churnlens.operators.evaluation import compute_roc_auc
from churnlens.operators.stacking import union_frames

# 2 ** 14 HyperLogLog registers: 8 KB a day, for a standard error of 0.8%.
_HLL_PRECISION = 14

# Number of score quantiles stored per outcome. Each distribution then has a rank error of at most
# 1 / 400 plus 1 / 2000, which bounds the AUC error at 0.006.
_SCORE_QUANTILES = 200
_SCORE_RANK_ACCURACY = 2000

# A frequent-items sketch of this size has a count error below 0.03% of all rows, in any row order.
_MAX_TRACKED_ACCOUNTS = 10_000
_MERGE_TASKS = 256
HEAVY_HITTER_SHARE = 0.0015


def _explode_trailing_windows(
    daily: DataFrame, date_col: str, window_days: int
) -> DataFrame:
    """Replicate each daily row into every trailing window covering it; ``age`` is the day offset."""
    exploded = daily.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    return exploded.withColumn(date_col, F.date_add(date_col, F.col("age")))


def build_listener_sketches(logs: DataFrame) -> DataFrame:
    """Return each day's exact row count and a HyperLogLog sketch of its listeners."""
    # Hash the ids because the sketch ignores empty strings, which are valid subscriber ids.
    sketch = F.hll_sketch_agg(F.xxhash64("msno"), _HLL_PRECISION)
    return (
        select_listen_events(logs)
        .groupBy("activity_date")
        .agg(F.count("*").alias("log_rows"), sketch.alias("listeners"))
    )


def summarize_daily_scores(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners over each day's trailing 1, 7 and 30 days from sketches."""
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < window_days, F.col("listeners")))
        ).alias(f"listeners_{window_days}d")
        for window_days in AUDIENCE_WINDOW_DAYS
    ]
    return (
        _explode_trailing_windows(sketches, "activity_date", max(AUDIENCE_WINDOW_DAYS))
        .groupBy("activity_date")
        .agg(F.sum(F.when(age == 0, F.col("log_rows"))).alias("log_rows"), *estimates)
        .filter(F.col("log_rows").isNotNull())
    )


def score_summaries(labeled_predictions: DataFrame) -> DataFrame:
    """Return counts and score quantiles for each outcome, per model version and day.

    Unlike fixed bins, quantiles stay accurate even when a model's scores are tightly clustered.
    """
    midpoints = [(step + 0.5) / _SCORE_QUANTILES for step in range(_SCORE_QUANTILES)]
    probabilities = collection_literal(midpoints, "array<double>")
    agg_exprs = []
    for name, outcome in (("churners", 1), ("stayers", 0)):
        score = F.when(F.col("outcome") == outcome, F.col("churn_probability"))
        quantiles = F.percentile_approx(score, probabilities, _SCORE_RANK_ACCURACY)
        agg_exprs += [F.count(score).alias(name), quantiles.alias(f"scores_of_{name}")]
    prediction_date = utc_date(F.col("created_at")).alias("prediction_date")
    return labeled_predictions.groupBy("model_version", prediction_date).agg(*agg_exprs)


def estimate_trailing_auc(summaries: DataFrame, window_days: int) -> DataFrame:
    """Estimate each model version's ROC AUC over a trailing window from daily summaries."""
    keys = ["model_version", "prediction_date"]
    counts = (
        _explode_trailing_windows(summaries, "prediction_date", window_days)
        .groupBy(*keys)
        .agg(
            F.sum(F.col("churners") + F.col("stayers")).alias("predictions"),
            F.sum("churners").alias("churners"),
            F.min("age").alias("age"),
        )
        .filter(F.col("age") == 0)
        .drop("age")
    )

    # Weight each quantile by its day's count; the common factor cancels out in the AUC.
    weights = [F.sum("churners").alias("churners"), F.sum("stayers").alias("stayers")]
    churners, non_churners = (
        summaries.select(*keys, name, F.explode(f"scores_of_{name}").alias("score"))
        for name in ("churners", "stayers")
    )
    weighted_scores = churners.unionByName(
        non_churners, allowMissingColumns=True
    ).fillna(0)
    daily_weights = weighted_scores.groupBy(*keys, "score").agg(*weights)
    auc_estimates = (
        _explode_trailing_windows(daily_weights, "prediction_date", window_days)
        .repartition(*keys)
        .groupBy(*keys, "score")
        .agg(*weights)
        .withColumn(
            "running_stayers",
            F.sum("stayers").over(Window.partitionBy(*keys).orderBy("score")),
        )
        .groupBy(*keys)
        .agg(compute_roc_auc().alias("auc"))
    )
    return counts.join(auc_estimates, keys)


def _find_table_heavy_hitters(table_name: str, table: DataFrame) -> DataFrame:
    sketch = F.expr(f"approx_top_k_accumulate(msno, {_MAX_TRACKED_ACCOUNTS})")
    combine_sql = f"approx_top_k_combine(sketch, {_MAX_TRACKED_ACCOUNTS})"
    top_k = F.expr(
        f"approx_top_k_estimate({combine_sql}, {int(1.5 / HEAVY_HITTER_SHARE)})"
    )
    return (
        table.filter(F.col("msno").isNotNull())
        .select("msno", (F.spark_partition_id() % _MERGE_TASKS).alias("merger"))
        .groupBy("merger")
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy(F.lit(table_name).alias("table_name"))
        .agg(F.sum("rows").alias("total_rows"), top_k.alias("heaviest"))
        .select(
            "table_name",
            F.inline("heaviest").alias("msno", "estimated_rows"),
            "total_rows",
        )
        .filter(F.col("estimated_rows") >= HEAVY_HITTER_SHARE * F.col("total_rows"))
    )


def find_heavy_hitters(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find the heavy-hitter accounts in each table without shuffling the input rows.

    Accounts with at least 0.2% of the rows are always reported; those below 0.1% never are.
    Partial sketches are merged in two stages so that no single task has to merge them all.
    """
    return union_frames(
        _find_table_heavy_hitters(name, table) for name, table in tables.items()
    )

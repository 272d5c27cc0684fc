"""The ten per-subscriber usage features, over trailing 7-, 14- and 30-day windows.

Listening days are tracked in an integer bitmask instead of a distinct count. Every aggregate is
then a sum, minimum or bitwise OR, computed in one pass with map-side partial aggregation and
fixed-size state per subscriber. The same plan therefore works for both batch and streaming.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import parse_date_columns
from churnlens.functions.numbers import ratio_or_zero, sum_or_zero

USAGE_FEATURES = (
    "listen_days_7d",
    "listen_days_14d",
    "listen_days_30d",
    "num_25_30d",
    "num_50_30d",
    "num_100_30d",
    "total_secs_30d",
    "completion_ratio_30d",
    "engagement_drop_ratio",
    "days_since_last_listen",
)

# Lookback windows in days before the reference date; bounds are inclusive.
LISTEN_DAY_SPANS = (7, 14, 30)
LAST_WEEK = (0, 6)
PREVIOUS_WEEK = (7, 13)
LAST_MONTH = (0, 29)

_TRACK_COUNTS = ("num_25", "num_50", "num_75", "num_985", "num_100")
_REPORTED_MEASURES = ("num_25", "num_50", "num_100", "total_secs")
_MEASURES = (*_REPORTED_MEASURES, "total_tracks")


def clean_usage_logs(logs: DataFrame) -> DataFrame:
    """Drop log rows with a null subscriber id, parse dates and fill null measures with 0."""
    measures = {
        name: F.zeroifnull(F.col(name).cast("double"))
        for name in (*_TRACK_COUNTS, "total_secs")
    }
    measures["total_tracks"] = sum(measures[name] for name in _TRACK_COUNTS)
    parsed = parse_date_columns(logs.filter(F.col("msno").isNotNull()))
    return parsed.select(
        "msno", "date", *(measures[name].alias(name) for name in _MEASURES)
    )


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MEASURES]


def compact_usage(usage: DataFrame, reference_date: date) -> DataFrame:
    """Compact usage rows without changing any feature as of ``reference_date`` or later.

    Each subscriber keeps one row per recent day. Older days, which fall outside every lookback
    window, are aggregated into a single row with the latest of their dates.
    """
    cutoff_date = reference_date - timedelta(days=LAST_MONTH[1])
    recent_day = F.when(F.col("date") >= cutoff_date, F.col("date")).alias("recent_day")
    compacted = usage.groupBy("msno", recent_day).agg(
        F.max("date").alias("date"), *_sum_measures()
    )
    return compacted.drop("recent_day")


def aggregate_usage(
    usage: DataFrame, keys: Sequence[str], reference_date: Column
) -> DataFrame:
    """Aggregate usage by ``keys`` over lookback windows relative to ``reference_date``."""
    days_ago = F.col("days_ago")

    def sum_in_range(measure: str, day_range: tuple[int, int]) -> Column:
        return sum_or_zero(F.when(days_ago.between(*day_range), F.col(measure)))

    day_bit = F.when(days_ago.between(*LAST_MONTH), F.expr("shiftleft(1, days_ago)"))
    return (
        usage.withColumn("days_ago", F.datediff(reference_date, "date"))
        .groupBy(*keys)
        .agg(
            F.coalesce(F.bit_or(day_bit), F.lit(0)).alias("day_bits"),
            *(
                sum_in_range(name, LAST_MONTH).alias(f"{name}_30d")
                for name in _MEASURES
            ),
            sum_in_range("total_secs", LAST_WEEK).alias("total_secs_last_7d"),
            sum_in_range("total_secs", PREVIOUS_WEEK).alias("total_secs_prev_7d"),
            F.min(days_ago).alias("days_since_last_listen"),
        )
    )


def _compute_completion_ratio() -> Column:
    ratio = ratio_or_zero(F.col("num_100_30d"), F.col("total_tracks_30d"))
    return ratio.alias("completion_ratio_30d")


def _compute_engagement_drop() -> Column:
    last_week = F.col("total_secs_last_7d")
    previous_week = F.col("total_secs_prev_7d")
    return ratio_or_zero(previous_week - last_week, previous_week).alias(
        "engagement_drop_ratio"
    )


def features_from_totals() -> list[Column]:
    """Derive the ten usage features from a subscriber's totals."""

    def count_listen_days(window_days: int) -> Column:
        day_count = F.bit_count(F.col("day_bits").bitwiseAND((1 << window_days) - 1))
        return day_count.cast("double").alias(f"listen_days_{window_days}d")

    return [
        *map(count_listen_days, LISTEN_DAY_SPANS),
        *(F.col(f"{name}_30d") for name in _REPORTED_MEASURES),
        _compute_completion_ratio(),
        _compute_engagement_drop(),
        F.col("days_since_last_listen").cast("double"),
    ]


def derive_features_from_rows(usage: DataFrame, reference_date: date) -> DataFrame:
    """Return each subscriber's features from compacted or uncompacted usage rows."""
    totals = aggregate_usage(usage, ["msno"], F.lit(reference_date))
    return totals.select("msno", *features_from_totals())


def build_usage_features(logs: DataFrame, reference_date: date) -> DataFrame:
    """Return usage features per subscriber. Duplicate log rows add to sums but not to day counts.

    ``days_since_last_listen`` uses the full history: it is negative if a log row is future-dated,
    and null if no row has a valid date.
    """
    return derive_features_from_rows(clean_usage_logs(logs), reference_date)


def compute_weekly_usage(logs: DataFrame, reference_date: date) -> DataFrame:
    """Return each subscriber's engagement drop and the two weekly totals it is derived from."""
    totals = aggregate_usage(clean_usage_logs(logs), ["msno"], F.lit(reference_date))
    return totals.select(
        "msno", "total_secs_last_7d", "total_secs_prev_7d", _compute_engagement_drop()
    )


def compute_rolling_usage(logs: DataFrame) -> DataFrame:
    """Return rolling usage features as of each day on which a subscriber listened.

    Rows are pre-aggregated by day, so a window holds at most one row per calendar day.
    """
    valid_logs = clean_usage_logs(logs).filter(F.col("date").isNotNull())
    daily = valid_logs.groupBy("msno", F.unix_date("date").alias("day")).agg(
        *_sum_measures()
    )
    window = Window.partitionBy("msno").orderBy("day")

    def compute_rolling(agg_expr: Column, day_range: tuple[int, int]) -> Column:
        min_days_ago, max_days_ago = day_range
        windowed = agg_expr.over(window.rangeBetween(-max_days_ago, -min_days_ago))
        return F.coalesce(windowed.cast("double"), F.lit(0.0))

    listen_days = {
        f"listen_days_{days}d": compute_rolling(F.count("*"), (0, days - 1))
        for days in LISTEN_DAY_SPANS
    }
    totals = daily.withColumns(
        {
            **listen_days,
            **{
                f"{name}_30d": compute_rolling(F.sum(name), LAST_MONTH)
                for name in _MEASURES
            },
            "total_secs_last_7d": compute_rolling(F.sum("total_secs"), LAST_WEEK),
            "total_secs_prev_7d": compute_rolling(F.sum("total_secs"), PREVIOUS_WEEK),
            "days_since_previous_listen": F.col("day") - F.lag("day").over(window),
        }
    )
    return totals.select(
        "msno",
        F.date_from_unix_date("day").alias("listen_date"),
        *listen_days,
        "total_secs_30d",
        _compute_completion_ratio(),
        _compute_engagement_drop(),
        "days_since_previous_listen",
    )

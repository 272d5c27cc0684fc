"""Exact distinct listener counts, daily and over rolling windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import parse_date_columns

AUDIENCE_WINDOW_DAYS = (1, 7, 30)
INACTIVE_AFTER_DAYS = 30

# Pack 32 days per word, so that a 64-bit bitmap also has room for the 30-day lookback.
_WORD_BITS = 5
_DAYS_PER_WORD = 1 << _WORD_BITS


def select_listen_events(logs: DataFrame) -> DataFrame:
    """Return ``msno`` and ``activity_date`` for log rows where both are non-null."""
    events_df = parse_date_columns(logs.select("msno", "date")).dropna()
    return events_df.withColumnRenamed("date", "activity_date")


def _build_activity_bitmaps(logs: DataFrame) -> DataFrame:
    """Build per-subscriber activity bitmaps: ``days`` holds ``word`` in its upper 32 bits and the
    previous word in its lower 32 bits. An inactive word following an active one also gets a row.
    """
    epoch_day = F.unix_date("activity_date")
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(epoch_day, F.lit(_DAYS_PER_WORD))
    )
    bitmaps_df = (
        select_listen_events(logs)
        .groupBy("msno", F.shiftright(epoch_day, _WORD_BITS).alias("word"))
        .agg(F.bit_or(day_bit).alias("days"))
    )
    bitmap_halves = F.array(
        F.struct("word", F.shiftleft("days", _DAYS_PER_WORD).alias("days")),
        F.struct((F.col("word") + 1).alias("word"), "days"),
    )
    exploded_df = bitmaps_df.select("msno", F.inline(bitmap_halves))
    return exploded_df.groupBy("msno", "word").agg(F.bit_or("days").alias("days"))


def active_listeners(logs: DataFrame) -> DataFrame:
    """Count distinct listeners per day and over rolling 7-day and 30-day windows.

    ``newly_inactive`` counts subscribers whose last listen was exactly 30 days earlier. Activity
    is pre-aggregated into bitmaps before the shuffle, so no distinct count is needed.
    """

    def is_active_between(max_days_ago: int, min_days_ago: int = 0) -> Column:
        mask = ((1 << (max_days_ago - min_days_ago + 1)) - 1) << (
            _DAYS_PER_WORD - max_days_ago
        )
        return F.col("recent").bitwiseAND(mask) != 0

    is_newly_inactive = is_active_between(
        INACTIVE_AFTER_DAYS, INACTIVE_AFTER_DAYS
    ) & ~is_active_between(INACTIVE_AFTER_DAYS - 1)
    activity_date = F.date_from_unix_date(
        F.col("word") * _DAYS_PER_WORD + F.col("offset")
    )
    return (
        _build_activity_bitmaps(logs)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_WORD - 1)))
        )
        .withColumn("recent", F.expr("shiftrightunsigned(days, offset)"))
        .groupBy(activity_date.alias("activity_date"))
        .agg(
            *(
                F.count_if(is_active_between(n - 1)).alias(f"listeners_{n}d")
                for n in AUDIENCE_WINDOW_DAYS
            ),
            F.count_if(is_newly_inactive).alias("newly_inactive"),
        )
        .filter(F.col("listeners_1d") > 0)
    )

"""Continuous membership periods (spells), monthly flows, cohort retention and survival curves."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import month_number, month_start
from churnlens.functions.literals import create_literal_df
from churnlens.functions.numbers import sum_or_zero
from churnlens.operators.billing import get_transactions_as_of, is_cancellation

# A subscriber who renews within this many days of expiry has not churned.
GRACE_DAYS = 30


def membership_spells(transactions: DataFrame, as_of: date) -> DataFrame:
    """Merge each subscriber's paid periods into spells. Cancellations do not shorten a spell.

    Periods are first aggregated by start date, so a window partition has at most one row per day.
    """
    start = F.col("transaction_date")
    expiry = F.col("membership_expire_date")
    daily_periods = (
        get_transactions_as_of(transactions, as_of)
        .filter(~is_cancellation() & (expiry >= start))
        .groupBy("msno", start.alias("start_date"))
        .agg(F.max(expiry).alias("end_date"), F.count("*").alias("period_count"))
    )
    date_window = Window.partitionBy("msno").orderBy("start_date")
    paid_until = F.max("end_date").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_spell = F.datediff("start_date", paid_until) <= GRACE_DAYS
    return (
        daily_periods.withColumn("opens_spell", F.when(continues_spell, 0).otherwise(1))
        .withColumn("spell_no", F.sum("opens_spell").over(date_window).cast("int"))
        .groupBy("msno", "spell_no")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("period_count").alias("period_count"),
        )
        .withColumn("lapsed", F.datediff(F.lit(as_of), "end_date") > GRACE_DAYS)
    )


def _count_spells_where(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("spells")))


def compute_monthly_flow(
    spells: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return monthly counts of active, new, returning and churned spells, and the churn rate."""
    spell_counts = spells.groupBy(
        month_number(F.col("start_date")).alias("started"),
        F.when(F.col("lapsed"), month_number(F.col("end_date"))).alias("ended"),
        (F.col("spell_no") == 1).alias("is_first"),
    ).agg(F.count("*").alias("spells"))
    # A zero-count placeholder row ensures every month appears, even with no billing data.
    placeholder = create_literal_df(spells.sparkSession, [(0,)], {"spells": "bigint"})
    months = F.sequence(
        month_number(F.lit(first_month)), month_number(F.lit(last_month)), F.lit(1)
    )

    month = F.col("month")
    start_month = F.col("started")
    end_month = F.col("ended")
    active_at_month_start = (start_month < month) & (
        end_month.isNull() | (end_month >= month)
    )
    flows = (
        spell_counts.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("month", F.explode(months))
        .groupBy("month")
        .agg(
            _count_spells_where(active_at_month_start).alias("opening"),
            _count_spells_where((start_month == month) & F.col("is_first")).alias(
                "joined"
            ),
            _count_spells_where((start_month == month) & ~F.col("is_first")).alias(
                "returned"
            ),
            _count_spells_where(end_month == month).alias("lost"),
            _count_spells_where(active_at_month_start & (end_month == month)).alias(
                "opening_lost"
            ),
        )
    )
    return flows.select(
        month_start(month).alias("month_start"),
        "opening",
        "joined",
        "returned",
        "lost",
        F.expr("opening + joined + returned - lost").alias("closing"),
        F.try_divide("opening_lost", "opening").alias("churn_rate"),
    )


def compute_cohort_retention(spells: DataFrame, last_month: date) -> DataFrame:
    """Return the share of each monthly cohort with an active membership at each month end.

    A subscriber's spells never overlap, so the active spell count equals the subscriber count.
    """
    start_month = F.col("started")
    month = F.col("month")
    spell_counts = (
        spells.withColumn("started", month_number(F.col("start_date")))
        .withColumn("cohort", F.min(start_month).over(Window.partitionBy("msno")))
        .filter(F.col("cohort") <= month_number(F.lit(last_month)))
        .groupBy(
            "cohort",
            "started",
            month_number(F.date_add("end_date", 1)).alias("first_uncovered"),
            (F.col("spell_no") == 1).alias("is_first"),
        )
        .agg(F.count("*").alias("spells"))
    )
    active_at_month_end = (start_month <= month) & (month < F.col("first_uncovered"))
    return (
        spell_counts.withColumn(
            "month", F.explode(F.sequence("cohort", month_number(F.lit(last_month))))
        )
        .groupBy(
            month_start(F.col("cohort")).alias("cohort_month"),
            (month - F.col("cohort")).alias("months_since"),
        )
        .agg(
            _count_spells_where(F.col("is_first")).alias("cohort_size"),
            _count_spells_where(active_at_month_end).alias("retained"),
        )
        .withColumn("retention", F.col("retained") / F.col("cohort_size"))
    )


def estimate_survival_curve(spells: DataFrame, as_of: date) -> DataFrame:
    """Estimate Kaplan-Meier survival by duration in days, for first and returning memberships.

    Churn is only confirmed after the grace period, so spells that have not lapsed are
    right-censored at the last date whose grace period has elapsed.
    """
    censor_date = F.date_sub(F.lit(as_of), GRACE_DAYS + 1)
    duration_days = F.datediff(F.least("end_date", censor_date), "start_date")
    duration_counts = (
        spells.filter(duration_days >= 0)
        .groupBy(
            (F.col("spell_no") > 1).alias("is_return"), duration_days.alias("days")
        )
        .agg(
            F.count_if("lapsed").alias("lost"),
            F.count_if(~F.col("lapsed")).alias("censored"),
        )
    )
    # Window partitions stay small: one row per distinct duration.
    window = Window.partitionBy("is_return")
    at_risk = F.sum(F.col("lost") + F.col("censored")).over(
        window.orderBy(F.desc("days"))
    )
    survival = F.product(1 - F.col("lost") / F.col("at_risk")).over(
        window.orderBy("days")
    )
    return duration_counts.withColumn("at_risk", at_risk).withColumn(
        "survival", survival
    )

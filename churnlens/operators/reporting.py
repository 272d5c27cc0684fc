"""Retention reporting: risk bands, behavior flags, KPIs, segments and the watchlist.

*Scored* rows have the 18 features, ``snapshot_date``, ``churn_probability``, ``risk_band`` and
``model_version``, as returned by ``models.scoring.with_scores``.
"""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import timestamp_literal
from churnlens.functions.labels import ENGLISH, DisplayLabels, shortened_id
from churnlens.functions.literals import collection_literal
from churnlens.functions.numbers import percent, sum_or_zero
from churnlens.functions.risk import RISK_BANDS, is_high_risk, risk_band
from churnlens.functions.segments import explode_segments
from churnlens.operators.ordered import with_row_numbers
from churnlens.session import checkpoint_frame

WATCHLIST_SIZE = 15
SEGMENT_LIMITS = {"gender": 4, "city": 8, "payment_method": 8}

# A week-over-week decline in listening time of at least this fraction counts as a strong drop.
ENGAGEMENT_DROP_THRESHOLD = 0.5


def _get_risk_sort_order() -> list[Column]:
    return [F.desc("churn_probability"), F.asc("msno")]


def _is_inactive() -> Column:
    return F.col("listen_days_30d") <= 0


def _count_users_where(condition: Column) -> list[Column]:
    user_count = F.count_if(condition)
    return [
        user_count.alias("user_count"),
        percent(user_count, F.count("*")).alias("pct"),
    ]


def _aggregate_to_rows(df: DataFrame, agg_expr: Column) -> DataFrame:
    return df.agg(agg_expr.alias("rows")).select(F.inline("rows"))


def rank_by_risk(scored: DataFrame, labels: DisplayLabels = ENGLISH) -> DataFrame:
    """Rank all subscribers by descending churn probability, breaking ties by id."""
    # A global sort samples its input first, so checkpoint to avoid running the model twice.
    scores = checkpoint_frame(
        scored.select("msno", "churn_probability", "model_version")
    )
    band = risk_band(F.col("churn_probability"))
    return with_row_numbers(scores, _get_risk_sort_order(), "risk_rank").select(
        "msno",
        "risk_rank",
        "churn_probability",
        band.alias("risk_band"),
        labels.band(band).alias("risk_band_label"),
        "model_version",
    )


def _compute_band_shares(labels: DisplayLabels) -> Column:
    def summarize_band(band: str) -> Column:
        return F.struct(
            F.lit(band).alias("risk_band"),
            labels.band(F.lit(band)).alias("risk_band_label"),
            *_count_users_where(F.col("risk_band") == band),
        )

    return F.array(*map(summarize_band, RISK_BANDS))


def risk_overview(scored: DataFrame, labels: DisplayLabels = ENGLISH) -> DataFrame:
    """Count subscribers per risk band, from high to low, including empty bands."""
    return _aggregate_to_rows(scored, _compute_band_shares(labels))


def _compute_flag_shares() -> Column:
    flags = {
        "inactive_30d": _is_inactive(),
        "strong_drop": F.col("engagement_drop_ratio") >= ENGAGEMENT_DROP_THRESHOLD,
        "cancelled_before": F.col("had_cancel") > 0,
    }
    return F.array(
        *(
            F.struct(F.lit(flag).alias("flag"), *_count_users_where(condition))
            for flag, condition in flags.items()
        )
    )


def behavior_flags(subscribers: DataFrame) -> DataFrame:
    """Count subscribers flagged for inactivity, engagement drop or cancellation; flags overlap."""
    return _aggregate_to_rows(subscribers, _compute_flag_shares())


def _build_kpi_aggregates() -> list[Column]:
    user_count, age = F.count("*"), F.col("age")
    auto_renew_count = F.count_if(F.col("latest_is_auto_renew") > 0)
    high_risk_count = F.count_if(is_high_risk(F.col("churn_probability")))
    return [
        F.max("snapshot_date").alias("snapshot_date"),
        user_count.alias("total_users"),
        F.bround(F.avg("churn_probability"), 4).alias("avg_churn_probability"),
        F.coalesce(F.bround(F.avg(F.when(age > 0, age)), 2), F.lit(0.0)).alias(
            "avg_age"
        ),
        auto_renew_count.alias("auto_renew_users"),
        percent(high_risk_count, user_count).alias("high_risk_pct"),
        percent(F.count_if(_is_inactive()), user_count).alias("inactive_pct"),
        percent(auto_renew_count, user_count).alias("auto_renew_pct"),
    ]


def portfolio_kpis(scored: DataFrame) -> DataFrame:
    """Return the KPIs of the subscriber base as a single row."""
    return scored.agg(*_build_kpi_aggregates())


def watchlist(
    scored: DataFrame, size: int = WATCHLIST_SIZE, labels: DisplayLabels = ENGLISH
) -> DataFrame:
    """Return the subscribers most likely to churn. Values are rounded only after ranking."""
    top_at_risk = scored.orderBy(*_get_risk_sort_order()).limit(size)
    rank = F.row_number().over(
        Window.partitionBy("model_version").orderBy(*_get_risk_sort_order())
    )
    return top_at_risk.withColumn("risk_rank", rank.cast("bigint")).select(
        "risk_rank",
        "msno",
        "risk_band",
        labels.band(F.col("risk_band")).alias("risk_band_label"),
        F.bround("churn_probability", 4).alias("churn_probability"),
        labels.category(F.col("city")).alias("city"),
        labels.gender(F.col("gender")).alias("gender"),
        "listen_days_30d",
        F.bround("engagement_drop_ratio", 4).alias("engagement_drop_ratio"),
        "transaction_count",
        F.bround("service_months", 2).alias("service_months"),
        "had_cancel",
    )


def segment_distribution(
    subscribers: DataFrame,
    limits: Mapping[str, int] = SEGMENT_LIMITS,
    labels: DisplayLabels = ENGLISH,
) -> DataFrame:
    """Return the largest segments per dimension; ``pct`` is relative to the returned segments."""
    segment = F.col("segment")
    user_count = F.col("user_count")
    rank = F.col("segment_rank")
    window = Window.partitionBy("dimension")
    limit = F.try_element_at(
        collection_literal(dict(limits), "map<string,int>"), "dimension"
    )
    top_segments = (
        subscribers.select(explode_segments())
        .groupBy("dimension", "segment")
        .agg(F.count("*").alias("user_count"))
        .withColumn(
            "segment_rank",
            F.row_number().over(window.orderBy(user_count.desc(), segment)),
        )
        # Spark can apply a literal rank limit before the shuffle.
        .filter((rank <= max(limits.values())) & (rank <= limit))
    )
    label = F.when(F.col("dimension") == "gender", labels.exact_gender(segment))
    return top_segments.select(
        "dimension",
        "segment_rank",
        "segment",
        label.otherwise(labels.category(segment)).alias("segment_label"),
        "user_count",
        percent(user_count, F.sum(user_count).over(window)).alias("pct"),
    )


def risk_by_segment(scored: DataFrame) -> DataFrame:
    """Return expected churners and the high-risk share for each gender, city and payment method."""
    high_risk_count = F.count_if(is_high_risk(F.col("churn_probability")))
    return (
        scored.select("churn_probability", explode_segments())
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("user_count"),
            F.sum("churn_probability").alias("expected_churners"),
            high_risk_count.alias("high_risk_users"),
            percent(high_risk_count, F.count("*")).alias("high_risk_pct"),
        )
    )


def revenue_at_risk(scored: DataFrame, monthly_values: DataFrame) -> DataFrame:
    """Return monthly revenue and expected revenue loss per risk band."""

    def summarize_revenue(band: str) -> Column:
        in_band = F.col("risk_band") == band
        value = F.when(in_band, F.col("monthly_value"))
        return F.struct(
            F.lit(band).alias("risk_band"),
            F.count_if(in_band).alias("user_count"),
            F.count(value).alias("paying_users"),
            sum_or_zero(value).alias("monthly_revenue"),
            sum_or_zero(value * F.col("churn_probability")).alias("expected_loss"),
        )

    return _aggregate_to_rows(
        scored.join(monthly_values, "msno", "left"),
        F.array(*map(summarize_revenue, RISK_BANDS)),
    )


def expiring_at_risk(
    scored: DataFrame, expiries: DataFrame, as_of: date, days: int
) -> DataFrame:
    """Return medium- and high-risk subscribers expiring within ``days`` days after ``as_of``."""
    days_left = F.datediff("expires_on", F.lit(as_of))
    expiring = expiries.withColumn("days_left", days_left).filter(
        days_left.between(0, days)
    )
    is_auto_renew = (F.col("latest_is_auto_renew") > 0).alias("renews_automatically")
    at_risk = scored.filter(F.col("risk_band") != "low")
    return at_risk.select("msno", "churn_probability", "risk_band", is_auto_renew).join(
        expiring, "msno"
    )


def _nest_section(section: DataFrame) -> Column:
    """Collect a top-k section into an array of structs, sorted by its leading columns."""
    return section.select(
        F.sort_array(F.collect_list(F.struct(*section.columns)))
    ).scalar()


def retention_report(
    scored: DataFrame, generated_at: datetime, labels: DisplayLabels = ENGLISH
) -> DataFrame:
    """Return all report sections as one nested row, scoring the subscribers only once.

    ``summary_cards`` holds the KPIs formatted for display on a dashboard.
    """
    scored = checkpoint_frame(scored)
    totals = scored.agg(
        F.max("model_version").alias("model_version"),
        *_build_kpi_aggregates(),
        _compute_band_shares(labels).alias("risk_overview"),
        _compute_flag_shares().alias("behavior_flags"),
    )
    cards = {
        "total_users": F.format_number("total_users", 0),
        "high_risk_users": F.format_number(F.col("risk_overview")[0]["user_count"], 0),
        "inactive_users": F.format_number(F.col("behavior_flags")[0]["user_count"], 0),
        "avg_churn_probability": F.format_string(
            "%.2f%%", F.col("avg_churn_probability") * 100
        ),
        **{
            name: F.format_string("%s%%", name)
            for name in ("high_risk_pct", "auto_renew_pct", "inactive_pct")
        },
    }
    card_structs = [
        F.struct(F.lit(k).alias("card"), text.alias("text"))
        for k, text in cards.items()
    ]
    top_at_risk = watchlist(scored, labels=labels).withColumn(
        "short_id", shortened_id(F.col("msno"))
    )
    return totals.select(
        timestamp_literal(generated_at).alias("generated_at"),
        "*",
        F.array(*card_structs).alias("summary_cards"),
        _nest_section(segment_distribution(scored, labels=labels)).alias("segments"),
        _nest_section(top_at_risk).alias("watchlist"),
    )

"""Queries that score subscribers with the production model and report on churn risk."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.labels import ENGLISH, DisplayLabels
from churnlens.functions.literals import collection_literal
from churnlens.jobs.daily import run_day
from churnlens.jobs.features import HISTORY
from churnlens.jobs.loading import register_parquet_tables
from churnlens.jobs.scoring import publish_scores
from churnlens.models import registry
from churnlens.models.comparison import compare_versions, evaluate_promotion_candidates
from churnlens.models.explanations import explain_scores
from churnlens.models.registry import TREES, load_production_model
from churnlens.models.scoring import with_scores
from churnlens.operators import reporting
from churnlens.operators.billing import get_current_expiries, compute_monthly_values
from churnlens.operators.history import (
    build_feedback_examples,
    get_latest_examples,
    build_scoring_rows,
)
from churnlens.operators.snapshot import feature_snapshot
from churnlens.operators.stacking import union_frames
from churnlens.plans.defaults import REFERENCE_DATE, REFRESH_DATE, RUN_TIME
from churnlens.schemas import CATEGORICAL_FEATURES
from churnlens.session import checkpoint_frame
from churnlens.sources.tables import read_for_parsing, read_table, read_tables
from churnlens.sources.warehouse import Warehouse


def scoring_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a complete model input row from each subscriber's latest feature snapshot."""
    return build_scoring_rows(read_table(spark, data_dir, HISTORY))


def _score_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_production_model(read_table(spark, data_dir, TREES))
    return with_scores(scoring_frame(spark, data_dir), model)


def batch_score(
    spark: SparkSession, data_dir: str, as_of: date = REFERENCE_DATE
) -> DataFrame:
    """Score every labelled subscriber using features recomputed from the raw tables."""
    model = load_production_model(read_table(spark, data_dir, TREES))
    return with_scores(
        feature_snapshot(read_tables(spark, data_dir), as_of), model
    ).select(
        "msno",
        "is_churn",
        "snapshot_date",
        "churn_probability",
        "risk_band",
        "model_version",
    )


def daily_scoring_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REFRESH_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Ingest a day's delivered files, then write each subscriber's updated features and score."""
    table_names = ("members", "billing_transactions", "user_logs", TREES)
    warehouse = register_parquet_tables(
        warehouse or Warehouse(spark), data_dir, *table_names
    )
    return run_day(
        warehouse, read_for_parsing(spark, data_dir, "csv_deliveries"), run_date
    )


def ranked_risk_scores(
    spark: SparkSession,
    data_dir: str,
    labels: DisplayLabels = ENGLISH,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compute each subscriber's score, risk band and rank, and overwrite the scores table."""
    return publish_scores(
        warehouse or Warehouse(spark), _score_subscribers(spark, data_dir), labels
    )


def risk_overview(
    spark: SparkSession, data_dir: str, labels: DisplayLabels = ENGLISH
) -> DataFrame:
    """Return the subscriber count and share of the total for each risk band."""
    return reporting.risk_overview(_score_subscribers(spark, data_dir), labels)


def behavior_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers flagged for inactivity, a sharp engagement drop or a past cancellation."""
    required_features = ("listen_days_30d", "engagement_drop_ratio", "had_cancel")
    return reporting.behavior_flags(
        build_scoring_rows(read_table(spark, data_dir, HISTORY), required_features)
    )


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for the scored subscriber base."""
    return reporting.portfolio_kpis(_score_subscribers(spark, data_dir))


def watchlist(
    spark: SparkSession,
    data_dir: str,
    size: int = reporting.WATCHLIST_SIZE,
    labels: DisplayLabels = ENGLISH,
) -> DataFrame:
    """List the subscribers most likely to churn, with the attributes a retention team needs."""
    return reporting.watchlist(_score_subscribers(spark, data_dir), size, labels)


def segment_distribution(
    spark: SparkSession, data_dir: str, labels: DisplayLabels = ENGLISH
) -> DataFrame:
    """Return the largest subscriber segments by gender, city and payment method."""
    subscribers = build_scoring_rows(
        read_table(spark, data_dir, HISTORY), CATEGORICAL_FEATURES
    )
    return reporting.segment_distribution(subscribers, labels=labels)


def retention_report(
    spark: SparkSession,
    data_dir: str,
    generated_at: datetime = RUN_TIME,
    labels: DisplayLabels = ENGLISH,
) -> DataFrame:
    """Combine KPIs, risk bands, flags, segments and the watchlist into a single nested row."""
    return reporting.retention_report(
        _score_subscribers(spark, data_dir), generated_at, labels
    )


def risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down expected churn by gender, city and payment method."""
    return reporting.risk_by_segment(_score_subscribers(spark, data_dir))


def expiring_at_risk(
    spark: SparkSession, data_dir: str, as_of: date = REFERENCE_DATE, days: int = 30
) -> DataFrame:
    """List at-risk subscribers whose membership expires within ``days`` days, for outreach."""
    expiries = get_current_expiries(
        read_table(spark, data_dir, "billing_transactions"), as_of
    )
    return reporting.expiring_at_risk(
        _score_subscribers(spark, data_dir), expiries, as_of, days
    )


def revenue_at_risk(
    spark: SparkSession, data_dir: str, as_of: date = REFERENCE_DATE
) -> DataFrame:
    """Estimate monthly revenue at risk per band by weighting scores by subscriber spend."""
    monthly_values = compute_monthly_values(
        read_table(spark, data_dir, "billing_transactions"), as_of
    )
    return reporting.revenue_at_risk(
        _score_subscribers(spark, data_dir), monthly_values
    )


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each earlier version's scores and risk bands with the production model's."""
    return compare_versions(
        scoring_frame(spark, data_dir), read_table(spark, data_dir, TREES)
    )


def model_promotion_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether any version beats production on ranking quality using the same labelled data."""
    feedback = read_table(spark, data_dir, "label_feedback")
    examples = get_latest_examples(
        build_feedback_examples(feedback, read_table(spark, data_dir, HISTORY))
    )
    return evaluate_promotion_candidates(examples, read_table(spark, data_dir, TREES))


def named_model_registry(
    spark: SparkSession,
    data_dir: str,
    trial: str = "trial",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Republish all versions under ``trial``, newest first, then score with both named models."""
    warehouse = register_parquet_tables(warehouse or Warehouse(spark), data_dir, TREES)
    trees = warehouse.read(TREES)
    subscribers = checkpoint_frame(scoring_frame(spark, data_dir))

    def list_versions(model_name: str) -> list[int]:
        versions = registry.list_model_versions(warehouse, model_name).select(
            "model_version"
        )
        return sorted(version for (version,) in versions.collect())

    def score_with_model(model_name: str) -> DataFrame:
        return with_scores(
            subscribers, registry.load_published_model(warehouse, model_name)
        ).select(
            F.lit(model_name).alias("model_name"),
            "msno",
            "model_version",
            collection_literal(list_versions(model_name)[:-1], "array<bigint>").alias(
                "archived_versions"
            ),
            "churn_probability",
        )

    for version in reversed(list_versions(registry.DEFAULT_MODEL)):
        registry.publish_trees(
            warehouse, trees.filter(F.col("model_version") == version), trial
        )
    return union_frames(map(score_with_model, (registry.DEFAULT_MODEL, trial)))


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-feature Shapley values for each high-risk score."""
    model = load_production_model(read_table(spark, data_dir, TREES))
    scored = with_scores(scoring_frame(spark, data_dir), model)
    return explain_scores(scored.filter(F.col("risk_band") == "high"), model)

"""Subscriber profile features: city, age and gender."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.schemas import UNKNOWN

PROFILE_FEATURES = ("city", "age", "gender")

# Reported ages outside this range are placeholders or typos.
VALID_AGE_RANGE = (10, 100)
GENDERS = ("male", "female")


def build_profile_features(members: DataFrame) -> DataFrame:
    """Clean member rows, mapping an invalid age to null and city or gender to ``UNKNOWN``."""
    gender = F.lower("gender")
    reported_age = F.col("bd")
    return members.select(
        "msno",
        F.coalesce(
            F.col("city").try_cast("bigint").cast("string"), F.lit(UNKNOWN)
        ).alias("city"),
        F.when(
            reported_age.between(*VALID_AGE_RANGE), reported_age.cast("double")
        ).alias("age"),
        F.when(gender.isin(*GENDERS), gender).otherwise(UNKNOWN).alias("gender"),
    )

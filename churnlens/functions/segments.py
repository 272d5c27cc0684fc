"""Column expressions for subscriber segmentation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.schemas import SEGMENT_DIMENSIONS, UNKNOWN


def explode_segments() -> Column:
    """Generate one (dimension, segment) row per dimension; null and empty map to ``UNKNOWN``."""
    segment_structs = [
        F.struct(
            F.lit(dimension).alias("dimension"),
            F.when(F.col(feature) != "", F.col(feature))
            .otherwise(UNKNOWN)
            .alias("segment"),
        )
        for dimension, feature in SEGMENT_DIMENSIONS.items()
    ]
    return F.inline(F.array(*segment_structs))

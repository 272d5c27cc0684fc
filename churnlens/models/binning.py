"""Discretise encoded training rows into one bin index per feature, regardless of cardinality."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.models.preparation import Preparation
from churnlens.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

# As in MLlib, numeric features get about 32 equal-frequency bins, with edges from a sample.
_BINS = 32
_EDGE_SAMPLE_ROWS = 10_000


def vector_entries() -> list[Column]:
    """Return the stored entries of the ``features`` vector as arrays of positions and values."""
    vector = F.unwrap_udt("features")
    dense_indices = F.sequence(F.lit(0), F.size(vector["values"]) - 1)
    return [
        F.coalesce(vector["indices"], dense_indices).alias("positions"),
        vector["values"].alias("values"),
    ]


def _nonzero_entries(
    batch: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and values of the nonzero entries (COO format)."""
    positions, values = (
        pa.table(batch)[name].combine_chunks() for name in ("positions", "values")
    )
    row_idx = np.repeat(np.arange(len(batch)), values.value_lengths().to_numpy())
    col_idx = positions.flatten().to_numpy()
    data = values.flatten().to_numpy()
    if not np.isfinite(data).all():
        raise ValueError("Training features must be finite.")
    return row_idx[data != 0], col_idx[data != 0], data[data != 0]


def _sample_for_bin_edges(
    encoded_df: DataFrame, fraction: float, seed: int
) -> DataFrame:
    """Return the sample that MLlib uses to compute bin edges for this seed."""
    if fraction == 1:
        return encoded_df
    spark = encoded_df.sparkSession
    jdf = encoded_df._jdf
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample_rdd = jdf.rdd().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, jdf.schema()), spark
    )


def _compute_bin_edges(nonzero_values: np.ndarray, sample_size: float) -> np.ndarray:
    """Return equal-frequency bin edges, counting implicit zeros up to ``sample_size`` rows."""
    values, counts = np.unique(nonzero_values, return_counts=True)
    if round(sample_size) > len(nonzero_values):
        zero_idx = np.searchsorted(values, 0.0)
        values = np.insert(values, zero_idx, 0.0)
        counts = np.insert(
            counts.astype(float), zero_idx, sample_size - len(nonzero_values)
        )
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= _BINS:
        return midpoints
    edges = []
    target_count = sample_size / _BINS
    cum_counts = np.cumsum(counts)
    for midpoint, cum_count, next_cum_count in zip(
        midpoints, cum_counts, cum_counts[1:]
    ):
        if abs(cum_count - target_count) < abs(next_cum_count - target_count):
            edges.append(midpoint)
            target_count += sample_size / _BINS
    return np.array(edges)


@dataclass(frozen=True)
class Binning:
    """Split candidates: bin edges for numeric features and one-hot indices for categorical ones.

    A numeric bin includes its upper edge, and a categorical bin maps to one vector index. Each
    feature's last bin holds all remaining values.
    """

    edges: Sequence[np.ndarray]
    indicators: Sequence[np.ndarray]

    @classmethod
    def learn(
        cls, encoded_df: DataFrame, row_count: int, preparation: Preparation, seed: int
    ) -> "Binning":
        """Find the split candidates that MLlib would consider for the encoded rows."""
        fraction = min(_EDGE_SAMPLE_ROWS / row_count, 1.0)
        sample = (
            _sample_for_bin_edges(encoded_df, fraction, seed)
            .select(*vector_entries())
            .toArrow()
        )
        _, col_idx, values = _nonzero_entries(sample)
        feature_names = np.array([name for name, _ in preparation.positions()])
        nonzero_counts = np.bincount(col_idx, minlength=len(feature_names))
        has_variance = (nonzero_counts > 0) & (
            nonzero_counts < round(fraction * row_count)
        )
        return cls(
            [
                _compute_bin_edges(values[col_idx == i], fraction * row_count)
                for i in range(len(NUMERIC_FEATURES))
            ],
            [
                np.flatnonzero(has_variance & (feature_names == name))
                for name in CATEGORICAL_FEATURES
            ],
        )

    def sizes(self) -> list[int]:
        """Return the number of bins for each feature."""
        return [len(splits) + 1 for splits in (*self.edges, *self.indicators)]

    def bins(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return bin indices for a batch of ``vector_entries``, with shape (features, rows)."""
        row_idx, col_idx, values = _nonzero_entries(batch)
        bins = np.empty(
            (len(self.sizes()), len(batch)), np.min_scalar_type(max(self.sizes()))
        )
        for feature, edges in enumerate(self.edges):
            feature_mask = col_idx == feature
            bins[feature] = np.searchsorted(edges, 0.0)
            bins[feature, row_idx[feature_mask]] = np.searchsorted(
                edges, values[feature_mask]
            )
        for feature, indicators in enumerate(self.indicators, len(self.edges)):
            feature_mask = np.isin(col_idx, indicators)
            bins[feature] = len(indicators)
            bins[feature, row_idx[feature_mask]] = np.searchsorted(
                indicators, col_idx[feature_mask]
            )
        return bins

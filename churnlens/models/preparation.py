"""Feature preprocessing fitted on training data: imputation, one-hot encoding and scaling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.literals import collection_literal
from churnlens.operators.quantiles import compute_exact_medians
from churnlens.schemas import (
    CATEGORICAL_FEATURES,
    FEATURE_DEFAULTS,
    FEATURES,
    NUMERIC_FEATURES,
)


def _category_counts(df: DataFrame) -> DataFrame:
    unpivoted_df = df.unpivot([], list(CATEGORICAL_FEATURES), "feature", "value")
    counts_df = unpivoted_df.groupBy("feature", "value").agg(
        F.count("value").alias("rows")
    )
    return counts_df.filter(F.col("rows") > 0)


def fit_fill_values(df: DataFrame) -> dict[str, float | str]:
    """Return the median of each numeric feature and the mode of each categorical feature.

    Mode ties resolve to the lowest value. An all-null feature falls back to its default.
    """
    most_frequent = F.min_by("value", F.struct(-F.col("rows"), "value"))
    modes = dict(_category_counts(df).groupBy("feature").agg(most_frequent).collect())
    return {**FEATURE_DEFAULTS, **compute_exact_medians(df), **modes}


def with_fills(df: DataFrame, fill_values: Mapping[str, float | str]) -> DataFrame:
    """Impute missing features and record each row's null count in ``filled_count``."""
    null_count = sum(F.isnull(name).cast("int") for name in FEATURES)
    return df.withColumn("filled_count", null_count).fillna(dict(fill_values))


@dataclass(frozen=True)
class Preparation:
    """Encodes a feature vector: imputed numeric features, then one-hot categorical features."""

    fills: Mapping[str, float | str]
    categories: Mapping[str, Sequence[str]]

    @classmethod
    def learn(cls, df: DataFrame) -> "Preparation":
        """Learn the medians and distinct categories from the training data."""
        category_counts = _category_counts(df).collect()
        categories = {
            name: sorted(
                value for feature, value, _ in category_counts if feature == name
            )
            for name in CATEGORICAL_FEATURES
        }
        return cls({**FEATURE_DEFAULTS, **compute_exact_medians(df)}, categories)

    def positions(self) -> list[tuple[str, str | None]]:
        """Return (feature, category) for each vector index; numeric features have no category."""
        indicators = [
            (name, value)
            for name in CATEGORICAL_FEATURES
            for value in self.categories[name]
        ]
        return [(name, None) for name in NUMERIC_FEATURES] + indicators

    def _filled(self, name: str) -> Column:
        return F.coalesce(name, F.lit(self.fills[name]))

    def _place_in_block(self, name: str) -> Column:
        known_categories = collection_literal(
            list(self.categories[name]), "array<string>"
        )
        return F.array_position(known_categories, self._filled(name)).cast("int")

    def _with_indicators(self, df: DataFrame, name: str) -> DataFrame:
        # Prefix every category because MLlib rejects empty strings as categories.
        prefixed_col = f"_{name}_code"
        index_col = f"_{name}_place"
        prefixed_df = df.withColumn(
            prefixed_col, F.concat(F.lit("="), self._filled(name))
        )
        labels = [f"={value}" for value in self.categories[name]]
        indexed_df = StringIndexerModel.from_labels(
            labels, prefixed_col, index_col, "keep"
        ).transform(prefixed_df)
        return (
            OneHotEncoder(inputCol=index_col, outputCol=f"_{name}")
            .fit(indexed_df)
            .transform(indexed_df)
        )

    def with_sparse_vector(self, df: DataFrame) -> DataFrame:
        """Add the MLlib vector column ``features``, using a hash lookup per categorical feature."""
        categorical_cols = [
            name for name in CATEGORICAL_FEATURES if self.categories[name]
        ]
        imputed_df = df.withColumns(
            {f"_{name}": self._filled(name) for name in NUMERIC_FEATURES}
        )
        encoded_df = reduce(self._with_indicators, categorical_cols, imputed_df)
        input_cols = [f"_{name}" for name in (*NUMERIC_FEATURES, *categorical_cols)]
        assembler = VectorAssembler(
            inputCols=input_cols, outputCol="features", handleInvalid="keep"
        )
        # Clear the column metadata so trees treat one-hot columns as continuous features.
        assembled_df = assembler.transform(encoded_df).withMetadata("features", {})
        return assembled_df.select(*df.columns, "features")

    def vector(self) -> Column:
        """Encode a row as a plain array. Categories unseen in training encode as all zeros."""

        def one_hot_encode(name: str) -> Column:
            size = len(self.categories[name])
            position = self._place_in_block(name)
            zero = F.lit(0.0)
            prefix = F.array_repeat(zero, position - 1)
            suffix = F.array_repeat(zero, size - position)
            return F.when(
                position > 0, F.concat(prefix, F.array(F.lit(1.0)), suffix)
            ).otherwise(suffix)

        numeric_values = F.array(*map(self._filled, NUMERIC_FEATURES))
        return F.concat(numeric_values, *map(one_hot_encode, CATEGORICAL_FEATURES))

    def unseen_count(self) -> Column:
        """Count a row's categorical features whose values were not seen in training."""
        return sum(
            (self._place_in_block(name) == 0).cast("int")
            for name in CATEGORICAL_FEATURES
        )


@dataclass(frozen=True)
class Scales:
    """Per-column means and population standard deviations, used for standardisation."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> "Scales":
        """Compute the statistics in one pass. Constant columns get a stddev of exactly 0."""

        def build_stats_expr(name: str) -> Column:
            stddev = F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(
                0.0
            )
            return F.array(F.avg(name), stddev)

        means, stddevs = zip(*df.agg(*map(build_stats_expr, columns)).first())
        return cls(dict(zip(columns, means)), dict(zip(columns, stddevs)))

    def standardised(self) -> Column:
        """Return a row's standardised values as an array; a constant column becomes 0."""
        return F.array(
            *(
                (F.col(name) - self.means[name]) / stddev if stddev else F.lit(0.0)
                for name, stddev in self.deviations.items()
            )
        )

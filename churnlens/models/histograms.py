"""Histogram-based gradient boosting: tasks sum counts and residuals per bin at each tree level.

MLlib scans every one-hot column of every row at every level, although a row has only one category
per feature. This implementation counts each row once per feature and aggregates only the smaller
child of a split, deriving its sibling by histogram subtraction. The loss, binning, split criterion
and seeded sampling match MLlib.

Residuals are summed as fixed-point integers, so sums do not depend on partitioning. Ties between
splits go to the first candidate, whereas in MLlib they depend on rounding error.
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, count, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.mllib.random import RandomRDDs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.errors import InvalidInputError
from churnlens.models.binning import Binning, vector_entries
from churnlens.models.preparation import Preparation
from churnlens.models.trees import Node, TreeModel
from churnlens.schemas import NUMERIC_FEATURES
from churnlens.session import get_shared_folder

# Arrays with rows on the last axis: bins, signs (1 for churn, otherwise -1), margins, and draws
# (a bitmask of which upcoming trees sample the row).
Block = dict[str, np.ndarray]

# Maps a node position, numbered as in ``TreeModel``, to the feature and bin index of its split.
Splits = Mapping[int, tuple[int, int]]

# A tree's splits and its log-odds contribution at each node position.
FittedTree = tuple[Splits, Mapping[int, float]]

# Residuals are bounded by 4, so sums are exact in a double per block and in a long across blocks.
_FIXED_POINT_UNIT = 2.0**-32
_MAX_ROWS = 2**29 - 1
_ROWS_PER_CHUNK = 10_000
_CHUNKS_PER_BLOCK = 6

_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 1_000_000
_MAX_RESULTS_PER_BATCH = 64
_TREES_PER_CHECKPOINT = 64
_NODES_PER_DRAW = 64


def _row_sampling_masks(settings: "BoostingSettings") -> list[Column]:
    """Return one bitmask column per eight trees, marking which of them sample each row."""
    bits = [
        (F.rand(settings.seed + tree_idx + 1) < settings.row_sampling).cast("int")
        * (1 << tree_idx % 8)
        for tree_idx in range(settings.trees)
    ]
    return [
        sum(bits[n : n + 8]).alias(f"draws_{n}") for n in range(0, settings.trees, 8)
    ]


def _iter_feature_samples(
    sc: SparkContext, vector_size: int, fraction: float, seed: int
) -> Iterator[np.ndarray]:
    """Yield a reservoir sample of feature vector indices for each successive node."""
    sample_size = math.ceil(fraction * vector_size)
    while sample_size == vector_size:
        yield np.arange(vector_size)
    for num_nodes in count(_NODES_PER_DRAW, _NODES_PER_DRAW):
        uniform_rdd = RandomRDDs.uniformRDD(
            sc, num_nodes * (vector_size - sample_size), num_nodes, seed
        ).coalesce(1)
        slots = np.reshape(uniform_rdd.collect(), (num_nodes, -1)) * np.arange(
            sample_size + 1, vector_size + 1
        )
        for node_slots in slots[-_NODES_PER_DRAW:].astype(int):
            reservoir = np.arange(vector_size)
            reservoir[node_slots] = np.arange(sample_size, vector_size)
            yield reservoir[:sample_size]


def _build_binned_blocks(
    encoded_df: DataFrame,
    row_count: int,
    binning: Binning,
    settings: "BoostingSettings",
) -> RDD:
    """Bin the rows and pack them into blocks, repartitioning to fill whole waves of tasks."""

    def serialise_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_CHUNK):
                batch_slice = batch.slice(offset, _ROWS_PER_CHUNK)
                chunk = {
                    "bins": binning.bins(batch_slice),
                    "signs": (2 * batch_slice["is_churn"].to_numpy() - 1).astype(
                        np.int8
                    ),
                    "margins": np.zeros(len(batch_slice)),
                    "draws": np.array(
                        [mask.to_numpy() for mask in batch_slice.columns[3:]], np.uint8
                    ),
                }
                yield pa.record_batch({"piece": [pickle.dumps(chunk)]})

    def merge_chunks(partition: Iterable[tuple[bytes]]) -> Iterator[Block]:
        chunk_iter = (pickle.loads(payload) for (payload,) in partition)
        while chunks := list(islice(chunk_iter, _CHUNKS_PER_BLOCK)):
            yield {
                name: np.concatenate([chunk[name] for chunk in chunks], -1)
                for name in chunks[0]
            }

    num_cores = encoded_df.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(row_count / (num_cores * _MAX_ROWS_PER_TASK))
    num_partitions = min(
        num_waves * num_cores, math.ceil(row_count / _MIN_ROWS_PER_TASK)
    )
    entries_df = encoded_df.select(
        "is_churn", *vector_entries(), *_row_sampling_masks(settings)
    )
    return (
        entries_df.mapInArrow(serialise_chunks, "piece binary")
        .repartition(num_partitions)
        .rdd.mapPartitions(merge_chunks)
    )


def _compute_leaf_masks(
    bins: np.ndarray, row_mask: np.ndarray, splits: Splits
) -> dict[int, np.ndarray]:
    """Map each leaf position to a boolean mask of the selected rows that reach it."""
    leaf_masks = {1: row_mask}
    for position, (feature, bin_idx) in sorted(splits.items()):
        goes_left = (
            bins[feature] <= bin_idx
            if feature < len(NUMERIC_FEATURES)
            else bins[feature] == bin_idx
        )
        leaf_masks[2 * position] = leaf_masks[position] & goes_left
        leaf_masks[2 * position + 1] = (
            leaf_masks.pop(position) ^ leaf_masks[2 * position]
        )
    return leaf_masks


def _compute_histograms(
    blocks: RDD,
    bins_per_feature: Sequence[int],
    tree_idx: int,
    splits: Splits,
    positions: Sequence[int],
) -> np.ndarray:
    """Return the tree's sampled row counts and residual sums, shaped (positions, 2, total bins)."""
    bin_ranges = list(pairwise(accumulate(bins_per_feature, initial=0)))

    def aggregate_partition(partition: Iterable[Block]) -> Iterator[np.ndarray]:
        histograms = np.zeros((len(positions), 2, sum(bins_per_feature)), np.int64)
        for block in partition:
            leaf_masks = _compute_leaf_masks(
                block["bins"], block["draws"][0] & (1 << tree_idx % 8) > 0, splits
            )
            for position, (counts, sums) in zip(positions, histograms):
                row_idx = np.flatnonzero(leaf_masks[position])
                signs = block["signs"].take(row_idx)
                margins = block["margins"].take(row_idx)
                # The first tree fits the labels; later trees fit the negative gradient of the loss.
                residuals = (
                    4 * signs / (1 + np.exp(signs * margins)) if tree_idx else signs
                )
                quantised = np.rint(residuals / _FIXED_POINT_UNIT)
                for bins, (start, end) in zip(block["bins"], bin_ranges):
                    node_bins = bins.take(row_idx).astype(np.intp)
                    counts[start:end] += np.bincount(node_bins, minlength=end - start)
                    sums[start:end] += np.bincount(
                        node_bins, quantised, end - start
                    ).astype(np.int64)
        yield histograms

    partial_histograms = blocks.mapPartitions(aggregate_partition)
    if blocks.getNumPartitions() > _MAX_RESULTS_PER_BATCH:
        return partial_histograms.treeReduce(np.add)
    return partial_histograms.reduce(np.add)


def _update_margins(blocks: RDD, fitted_trees: Sequence[FittedTree]) -> RDD:
    """Add the fitted trees' predictions to each row's margin and drop consumed sampling masks."""

    def update_block(block: Block) -> Block:
        margins = block["margins"].copy()
        for splits, node_values in fitted_trees:
            leaf_masks = _compute_leaf_masks(
                block["bins"], np.ones(len(margins), bool), splits
            )
            # Compute each row's leaf index by counting the leaves that precede its leaf.
            unassigned = np.ones(len(margins), bool)
            leaf_idx = np.zeros(len(margins), np.min_scalar_type(len(leaf_masks)))
            for mask in leaf_masks.values():
                unassigned ^= mask
                leaf_idx += unassigned.view(np.uint8)
            margins += np.take(
                [node_values[position] for position in leaf_masks], leaf_idx
            )
        return block | {
            "margins": margins,
            "draws": block["draws"][len(fitted_trees) // 8 :],
        }

    return blocks.map(update_block)


class _TreeGrower:
    """Grows trees by selecting splits from histograms that concatenate the bins of all features."""

    def __init__(
        self, binning: Binning, preparation: Preparation, settings: "BoostingSettings"
    ) -> None:
        vector_layout = preparation.positions()
        self._settings = settings
        self._sizes = binning.sizes()
        self._width = len(vector_layout)
        self._starts = np.cumsum([0, *self._sizes[:-1]])
        self._nodes, columns = {}, []
        for feature, edges in enumerate(binning.edges):
            for bin_idx, edge in enumerate(edges):
                self._nodes[feature, bin_idx] = Node(
                    vector_layout[feature][0], math.nextafter(edge, math.inf)
                )
                columns.append(feature)
        for feature, indicators in enumerate(binning.indicators, len(binning.edges)):
            for bin_idx, col_idx in enumerate(indicators):
                self._nodes[feature, bin_idx] = Node(
                    vector_layout[col_idx][0], category=vector_layout[col_idx][1]
                )
                columns.append(col_idx)
        self._splits = list(self._nodes)
        self._columns = np.array(columns, int)
        features, bins = np.array(self._splits, int).reshape(-1, 2).T
        # Half-open range of bins that each split sends to the left child.
        self._first = self._starts[features] + np.where(
            features < len(binning.edges), 0, bins
        )
        self._end = self._starts[features] + bins + 1

    def _sides(self, histogram: np.ndarray) -> np.ndarray:
        """Return child statistics per candidate split, shaped (left/right, count/sum, splits)."""
        cumulative = np.pad(histogram.cumsum(axis=1), ((0, 0), (1, 0)))
        left_stats = cumulative[:, self._end] - cumulative[:, self._first]
        return np.array([left_stats, cumulative[:, self._sizes[:1]] - left_stats])

    def _best(
        self, child_stats: np.ndarray, feature_samples: Iterator[np.ndarray]
    ) -> int | None:
        """Return the split index maximising variance reduction among sampled columns, or None."""
        counts = child_stats[:, 0]
        sums = child_stats[:, 1]
        gains = counts.prod(axis=0) * np.subtract(*(sums / np.maximum(counts, 1))) ** 2
        if not gains.any():
            return None
        sampled_cols = next(feature_samples)
        sample_ranks = np.full(self._width, -1)
        sample_ranks[sampled_cols] = np.arange(len(sampled_cols))
        sample_ranks = sample_ranks[self._columns]
        gains[
            (sample_ranks < 0) | (counts.min(axis=0) < self._settings.least_leaf_rows)
        ] = 0
        best_splits = np.flatnonzero(gains == gains.max())
        return (
            int(best_splits[sample_ranks[best_splits].argmin()])
            if gains.any()
            else None
        )

    def grow(self, blocks: RDD, tree_idx: int) -> FittedTree:
        """Grow the tree at zero-based ``tree_idx``, with one pass over the blocks per level."""
        settings, splits = self._settings, {}
        seed = settings.seed + tree_idx
        feature_samples = _iter_feature_samples(
            blocks.context, self._width, settings.column_sampling, seed
        )
        histograms = {
            1: _compute_histograms(blocks, self._sizes, tree_idx, splits, [1])[0]
        }
        node_stats = {1: histograms[1][:, : self._sizes[0]].sum(axis=1)}
        for depth in range(1, settings.max_depth + 1):
            children, smaller_children = [], []
            for position, histogram in histograms.items():
                child_stats = self._sides(histogram)
                if (best_split := self._best(child_stats, feature_samples)) is None:
                    continue
                splits[position], siblings = self._splits[best_split], [
                    2 * position,
                    2 * position + 1,
                ]
                node_stats.update(zip(siblings, child_stats[:, :, best_split]))
                smaller_children.append(
                    siblings[child_stats[:, 0, best_split].argmin()]
                )
                children += (
                    siblings
                    if splits[position][0] < len(NUMERIC_FEATURES)
                    else siblings[::-1]
                )
            if not children or depth == settings.max_depth:
                break
            computed = dict(
                zip(
                    smaller_children,
                    _compute_histograms(
                        blocks, self._sizes, tree_idx, splits, smaller_children
                    ),
                )
            )
            # Match MLlib's node order for column sampling: newest first, high values before low.
            histograms = {
                child: (
                    computed[child]
                    if child in computed
                    else histograms[child // 2] - computed[child ^ 1]
                )
                for child in reversed(children)
            }
        scale = 2 * (settings.learning_rate if tree_idx else 1) * _FIXED_POINT_UNIT
        return splits, {
            pos: float(scale * total / max(n, 1))
            for pos, (n, total) in node_stats.items()
        }

    def nodes(
        self, splits: Splits, node_values: Mapping[int, float]
    ) -> list[Node | None]:
        """Convert a fitted tree to nodes ordered by position, with named features instead of bins."""
        nodes_by_position = {
            position: Node(leaf_value=value) for position, value in node_values.items()
        }
        nodes_by_position |= {
            position: self._nodes[split] for position, split in splits.items()
        }
        return [
            nodes_by_position.get(position)
            for position in range(1, max(nodes_by_position) + 1)
        ]


def fit_histogram_gbt(
    encoded_df: DataFrame,
    preparation: Preparation,
    settings: "BoostingSettings",
    version: int,
) -> TreeModel:
    """Fit gradient-boosted trees on checkpointed ``is_churn`` labels and ``features`` vectors."""
    row_count = encoded_df.count()
    rates = settings.learning_rate, settings.row_sampling, settings.column_sampling
    if not all(0 < rate <= 1 for rate in rates):
        raise InvalidInputError(
            "The learning rate and the sampling shares must lie in (0, 1]."
        )
    if min(settings.trees, settings.least_leaf_rows) < 1 or settings.max_depth < 0:
        raise InvalidInputError(
            "Trees and leaf rows must be positive, and the depth not negative."
        )
    if row_count > _MAX_ROWS:
        raise InvalidInputError(f"Trees can be fitted on at most {_MAX_ROWS:,} rows.")
    get_shared_folder(encoded_df.sparkSession)
    binning = Binning.learn(encoded_df, row_count, preparation, settings.seed)
    grower = _TreeGrower(binning, preparation, settings)
    trees = {}
    blocks = base_blocks = _build_binned_blocks(
        encoded_df, row_count, binning, settings
    )
    pending_trees: list[FittedTree] = []
    try:
        for tree_idx in range(settings.trees):
            blocks = _update_margins(base_blocks, pending_trees).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            if tree_idx and tree_idx % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            fitted_tree = grower.grow(blocks, tree_idx)
            # Replace the base RDD only every eighth tree, keeping lineage short for recomputation.
            if tree_idx % 8 == 0:
                base_blocks, blocks, pending_trees = blocks, base_blocks, []
            blocks.unpersist()
            trees[tree_idx + 1], pending_trees = grower.nodes(*fitted_tree), [
                *pending_trees,
                fitted_tree,
            ]
    finally:
        base_blocks.unpersist()
        blocks.unpersist()
    return TreeModel(version, trees, preparation.fills)

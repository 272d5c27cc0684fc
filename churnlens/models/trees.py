"""A boosted-tree model and its lookup tables for vectorised batch scoring.

Traversing 250 trees node by node is slow in vectorised code. Instead, each range of a feature's
values maps to a bitmask of reachable leaves. A bitwise AND of the masks for a row's features then
leaves one set bit per tree (Lucchese et al., "QuickScorer", SIGIR 2015).
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from churnlens.schemas import (
    CATEGORICAL_FEATURES,
    FEATURE_DEFAULTS,
    FEATURES,
    NUMERIC_FEATURES,
)

# A lookup table has one row per split value and one bit per leaf. Building tables per group of
# trees, each at most 32 MB at depth 6, keeps memory use linear in the model size.
GROUP_TREES = 256

_WORD_BITS = 32

# Rows are processed in chunks small enough for their leaf masks to fit in the CPU cache.
_WORDS_PER_CHUNK = 1 << 17


class Node(NamedTuple):
    """A split node, or a leaf if ``feature`` is None."""

    feature: str | None = None
    threshold: float | None = None
    category: str | None = None
    leaf_value: float | None = None

    @property
    def test_value(self) -> float | str | None:
        """Return the split threshold or category. If None, every row takes the right branch."""
        if self.feature in CATEGORICAL_FEATURES:
            return self.category
        is_valid = self.feature in NUMERIC_FEATURES and not np.isnan(
            self.threshold or 0.0
        )
        return self.threshold if is_valid else None


@dataclass(frozen=True)
class TreeModel:
    """A versioned model, with trees keyed by number and fill values for null features.

    The root is at position 1. From position ``n`` a row goes to ``2n`` if its numeric feature is
    below the threshold or its categorical feature equals the category, else to ``2n + 1``. A
    missing node evaluates to 0. The tree outputs sum to the log odds of churn.
    """

    version: int
    trees: Mapping[int, Sequence[Node | None]]
    fills: Mapping[str, float | str] = field(
        default_factory=lambda: dict(FEATURE_DEFAULTS)
    )

    @cached_property
    def tables(self) -> "LeafTables":
        """Return the scoring lookup tables, built once and reused across batches."""
        return LeafTables(self)


class _TreeGroup:
    """Leaf values and per-feature lookup tables for a group of trees, each word-aligned."""

    def __init__(self, trees: Sequence[Sequence[Node | None]]) -> None:
        leaf_values: list[float] = []
        splits: list[tuple[Node, slice, slice]] = []

        def add_leaves(nodes: Sequence[Node | None], position: int) -> slice:
            node = nodes[position - 1] if position <= len(nodes) else None
            start = len(leaf_values)
            if node is None or node.feature is None:
                leaf_values.append((node and node.leaf_value) or 0.0)
            elif node.test_value is None:
                add_leaves(nodes, 2 * position + 1)
            else:
                child_slices = add_leaves(nodes, 2 * position), add_leaves(
                    nodes, 2 * position + 1
                )
                splits.append((node, *child_slices))
            return slice(start, len(leaf_values))

        self.tree_words = []
        for nodes in trees:
            leaf_slice = add_leaves(nodes, 1)
            leaf_values += [0.0] * (-len(leaf_values) % _WORD_BITS)
            self.tree_words.append((len(leaf_values) - leaf_slice.start) // _WORD_BITS)
        self.leaf_values = np.array(leaf_values)
        self._tables = {
            name: _build_feature_table(name, splits, len(leaf_values))
            for name in FEATURES
        }

    def look_up(self, name: str, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a feature's lookup table and the row index for each value in ``column``."""
        split_values, table = self._tables[name]
        if name in NUMERIC_FEATURES:
            return table, np.searchsorted(split_values, column.to_numpy(), side="right")
        indices = pc.index_in(column, pa.array(split_values, column.type))
        return table, indices.fill_null(len(split_values)).to_numpy()


class LeafTables:
    """Precomputed lookup tables for scoring with a tree model."""

    def __init__(self, model: TreeModel) -> None:
        trees = [model.trees[tree_no] for tree_no in sorted(model.trees)]
        group_starts = range(0, len(trees), GROUP_TREES)
        self._groups = [
            _TreeGroup(trees[start : start + GROUP_TREES]) for start in group_starts
        ]
        self.leaf_values = np.concatenate([group.leaf_values for group in self._groups])
        words_per_tree = np.concatenate([group.tree_words for group in self._groups])
        self.last_word_of_tree = np.cumsum(words_per_tree) - 1
        # Pad with a zero column for words with no set bit, which occur in multi-word trees.
        self._word_values = np.pad(
            self.leaf_values.reshape(-1, _WORD_BITS), ((0, 0), (0, 1))
        )

    def reachable(self, rows: pa.StructArray) -> Iterator[np.ndarray]:
        """Yield reachable-leaf bitmasks in chunks of shape (features, rows, words)."""
        lookups = [
            [group.look_up(name, rows.field(name)) for group in self._groups]
            for name in FEATURES
        ]
        num_words = len(self._word_values)
        chunk_size = max(_WORDS_PER_CHUNK // num_words, 1)
        buffer = np.empty((len(FEATURES), chunk_size, num_words), np.uint32)
        for start in range(0, len(rows), chunk_size):
            chunk = buffer[:, : len(rows) - start]
            for feature_lookups, remaining in zip(lookups, chunk):
                for table, indices in feature_lookups:
                    group_masks, remaining = np.hsplit(remaining, [table.shape[1]])
                    table.take(
                        indices[start : start + chunk_size],
                        axis=0,
                        out=group_masks,
                        mode="clip",
                    )
            yield chunk

    def word_values(self, leaf_masks: np.ndarray) -> np.ndarray:
        """Return the leaf value at each word's lowest set bit, with shape (rows, words)."""
        lowest_bit = np.bitwise_count(~leaf_masks & (leaf_masks - 1))
        word_starts = np.arange(len(self._word_values)) * (_WORD_BITS + 1)
        return self._word_values.take(word_starts + lowest_bit)


def _build_feature_table(
    feature: str, all_splits: list[tuple[Node, slice, slice]], num_leaves: int
) -> tuple[list, np.ndarray]:
    """Return a feature's sorted split values and the reachable-leaf bitmask for each bin."""
    splits = [split for split in all_splits if split[0].feature == feature]
    split_values = sorted({node.test_value for node, _, _ in splits})
    index_by_value = {value: index for index, value in enumerate(split_values)}
    bins = np.arange(len(split_values) + 1)
    reachable = np.ones((len(bins), num_leaves), bool)
    for node, left, right in splits:
        index = index_by_value[node.test_value]
        goes_left = bins <= index if node.feature in NUMERIC_FEATURES else bins == index
        reachable[goes_left, right] = False
        reachable[~goes_left, left] = False
    return split_values, np.packbits(reachable, axis=1, bitorder="little").view("<u4")

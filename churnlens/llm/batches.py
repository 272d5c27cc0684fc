"""Run vectorized functions over whole texts in Python workers, in size-bounded batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import checkpoint_frame, temporary_settings, get_unset_settings

Tool = TypeVar("Tool")

SLICE_BYTES = 4 << 20


class WorkerResource(Generic[Tool]):
    """A resource that each Python worker builds once from broadcast data and reuses across tasks.

    The resource may cache results, but its output must not depend on previous inputs.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Tool], *data: object
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Tool:
        """Return this worker's resource, building it on first use."""
        cache = self._shared.value
        if "tool" not in cache:
            cache["tool"] = self._build(*cache["data"])
        return cache["tool"]


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts in one array, and each text's offset in it."""
    data = b"".join(texts.cast(pa.large_binary()).to_pylist())
    return np.frombuffer(data, np.uint8), lengths_to_offsets(pc.binary_length(texts))


def build_token_id_lists(offsets: ArrayLike, ids: ArrayLike) -> pa.ListArray:
    """Split a flat array of token ids into one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
    )


def slices(sizes: ArrayLike, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices by size. A slice may exceed ``limit`` by less than its last row."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // limit
    boundaries = [
        *np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(),
        len(slice_ids),
    ]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def checkpoint_in_slices(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with a capped Arrow batch size to limit Python worker memory."""
    spark = df.sparkSession
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with temporary_settings(
        spark, get_unset_settings(spark, {config_key: str(SLICE_BYTES)})
    ):
        return checkpoint_frame(df)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply an Arrow UDF that maps an array of non-null texts to one ``return_type`` value each."""

    @F.arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slices(pc.binary_length(texts), slice_bytes):
                yield func(texts[row_slice])

    # Mark as nondeterministic, or Spark inlines the UDF into each filter on its result and
    # processes the texts twice.
    return map_batches.asNondeterministic()(sanitize_text(text))

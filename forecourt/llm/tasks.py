"""Arrow-based helpers for processing text with Python in Spark tasks, using bounded memory."""

from collections.abc import Callable, Hashable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from forecourt.session import ship_library

# Arrow batches are processed in slices of roughly this many text bytes or list elements.
_SLICE_SIZE = 512 * 1024

# A task holds several off-heap copies of each batch, so Spark's 64 MB default is too large.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4MB"


class BoundedCache(dict):
    """A memoization cache that evicts all entries once its size exceeds `capacity`.

    `weigh` estimates an entry's size in bytes from its key.
    """

    def __init__(
        self, compute: Callable[[Any], Any], capacity: int, weigh: Callable[[Any], int]
    ):
        self.compute = compute
        self.capacity = capacity
        self.weigh = weigh
        self.held = 0

    def __missing__(self, key: Hashable) -> Any:
        if self.held > self.capacity:
            self.clear()
            self.held = 0
        self.held += self.weigh(key)
        result = self[key] = self.compute(key)
        return result


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word."""
    codes = np.frombuffer(b" %b " % text, np.uint8)
    is_whitespace = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    boundaries = (is_whitespace[:-1] != is_whitespace[1:]).nonzero()[0]
    return boundaries[::2], boundaries[1::2]


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors, and cap the Arrow batch size unless already configured."""
    ship_library(spark)
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_SIZE))


def _slices(values: pa.Array) -> Iterator[slice]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(end_offsets // _SLICE_SIZE, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    )


def map_slices(
    column: Column, func: Callable[[pa.Array], Any], return_type: str
) -> Column:
    """Apply `func` to slices of a text or list column. It must return one result per value."""
    _prepare_session(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in _slices(batch):
                yield pa.array(func(batch[row_slice]), arrow_type)

    return F.arrow_udf(map_batches, return_type)(column)


def map_values(column: Column, func: Callable[[Any], Any], return_type: str) -> Column:
    """Like `map_slices`, but apply `func` to one value at a time."""
    return map_slices(
        column, lambda values: list(map(func, values.to_pylist())), return_type
    )


def flat_map_rows(
    df: DataFrame, key: str, func: Callable[..., Sequence[np.ndarray]], schema: str
) -> DataFrame:
    """Map each row to zero or more output rows, preserving its `key` column.

    `func` receives the other columns in order, with lists passed as arrays. One of them must be
    `text`. It returns one array per column in `schema`.
    """
    _prepare_session(df.sparkSession)
    output_fields = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in output_fields]
    names = [key, *output_fields.names]

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _slices(batch["text"]):
                inputs = batch[row_slice].drop_columns(key).columns
                results = list(
                    map(func, *(c.to_numpy(zero_copy_only=False) for c in inputs))
                )
                key_indices = np.repeat(
                    np.arange(len(results)), [len(result[0]) for result in results]
                )
                columns = map(pa.array, map(np.concatenate, zip(*results)), arrow_types)
                yield pa.record_batch(
                    [batch[key][row_slice].take(key_indices), *columns], names
                )

    return df.mapInArrow(flat_map_batches, StructType([df.schema[key], *output_fields]))

"""Helpers for running NumPy functions in Spark tasks, on batch slices small enough to fit in the CPU cache."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.llm.arrays import run_offsets
from tallyworks.session import apply_missing_settings

Columns = Mapping[str, np.ndarray | pa.Array | list]

SLICE_BYTES = 1 << 19
BYTES_PER_ROW = 64
# With Spark's default, a batch of long texts can reach 64 MB and is copied several times on its way to Python.
ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def arrow_struct_column(
    func: Callable[..., Columns], schema: str, *input_columns: Column | str
) -> Column:
    """Apply ``func`` to ``input_columns`` as an Arrow UDF, returning a struct column with one value per input row."""
    spark_schema, arrow_schema = _resolve_schemas(schema)

    def compute(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arrays), names=[str(i) for i in range(len(arrays))]
        )
        results = [
            _as_batch(func(*batch_slice.columns), arrow_schema)
            for batch_slice in _split_batch(batch)
        ]
        return pa.concat_arrays([result.to_struct_array() for result in results])

    return arrow_udf(compute, spark_schema)(*input_columns)


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as an iterator of batch slices, and return the rows it yields."""
    spark_schema, arrow_schema = _resolve_schemas(schema)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory()
        for columns in func(
            batch_slice for batch in batches for batch_slice in _split_batch(batch)
        ):
            yield _as_batch(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(transform, spark_schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    spark_schema, arrow_schema = _resolve_schemas(schema)

    def transform(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_as_batch(func(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(transform, spark_schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, for two DataFrames cogrouped by ``keys``. Either side of a group may be empty."""
    spark_schema, arrow_schema = _resolve_schemas(schema)

    def transform(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_as_batch(func(left_group, right_group), arrow_schema)]
        )

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(transform, spark_schema)
    )


def buffer_slices(
    slices: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Buffer slices into lists of about ``target_bytes``, for operations that are inefficient on a single slice.

    The yielded list is cleared when the next one is requested, so a task never holds two buffers in memory.
    """
    buffer, buffered_bytes = [], 0
    for batch_slice in slices:
        buffer.append(batch_slice)
        buffered_bytes += batch_slice.nbytes
        if buffered_bytes >= target_bytes:
            yield buffer
            buffer.clear()
            buffered_bytes = 0
    if buffer:
        yield buffer


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused, so each pool would otherwise retain its peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _resolve_schemas(schema: str) -> tuple[StructType, pa.Schema]:
    apply_missing_settings(SparkSession.active(), ARROW_SETTINGS)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    row_sizes = np.full(len(batch), BYTES_PER_ROW)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    offsets = run_offsets(np.cumsum(row_sizes) // SLICE_BYTES)
    return (batch[start:end] for start, end in zip(offsets, offsets[1:]))


def _as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [_as_array(columns[field.name], field.type) for field in schema], schema=schema
    )


def _as_array(
    values: np.ndarray | pa.Array | pa.ChunkedArray | list, data_type: pa.DataType
) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )

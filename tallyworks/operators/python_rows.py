"""Run Python logic that has no Spark expression equivalent, using size-bounded Arrow batches."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 16 << 20
BATCH_ROWS = 10_000


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def flat_map_rows(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``func`` on each row's ``input_cols`` and emit one row per yielded tuple, replacing those columns.

    Output is streamed, so a single row may expand to far more data than fits in memory.
    """
    passthrough_cols = [name for name in df.columns if name not in input_cols]
    n_passthrough = len(passthrough_cols)
    output_schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *StructType.fromDDL(schema)]
    )

    def flat_map_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            row[:n_passthrough] + output
            for row in rows
            for output in func(*row[n_passthrough:])
        )

    return map_partition_tuples(
        df.select(*passthrough_cols, *input_cols), flat_map_partition, output_schema
    )


def map_partition_tuples(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's rows as tuples and return a DataFrame of the tuples it yields."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: tuples_to_batches(
            func(batches_to_tuples(batches)), arrow_schema
        ),
        spark_schema,
    )


def batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def tuples_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += sum(len(value) for value in row if isinstance(value, bytes | str))
        if n_bytes >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


register_module_by_value(__name__)

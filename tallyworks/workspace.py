"""Materialize intermediate results so that they survive executor loss.

Lineage is truncated by writing Parquet to the shared directory set by ``spark.checkpoint.dir``. A written
table also has accurate size statistics, so Spark broadcasts it if and only if it is small.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources.filesystem import FileSystem

# By default Parquet buffers 100 rows before checking the page size, but a single row here can be megabytes.
PARQUET_OPTIONS = {"parquet.page.size.row.check.min": "1"}

_scratch_cleanup: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyworks-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the shared directory.

    Data written there is deleted when the application exits, or when an enclosing :func:`short_lived_scratch` does.
    """
    scratch_dir = (
        f"{get_shared_folder(spark).rstrip('/')}/tallyworks-{label}-{uuid.uuid4().hex}"
    )
    fs = FileSystem(spark, scratch_dir)
    fs.create_folder(scratch_dir)
    if cleanup := _scratch_cleanup.get():
        cleanup.callback(fs.remove, scratch_dir)
    else:
        fs.remove_at_exit(scratch_dir)
    return f"{scratch_dir}/data"


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so that a streaming job does not accumulate them."""
    with ExitStack() as cleanup:
        cleanup.callback(_scratch_cleanup.reset, _scratch_cleanup.set(cleanup))
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads it."""
    return write_table(rows, new_scratch_path(rows.sparkSession, label))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it. Fails if ``path`` exists."""
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_locally(rows: DataFrame) -> DataFrame:
    """Collect a result known to be small, such as a top 20, to the driver and return it as a local relation."""
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema)


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a local relation from a few rows on the driver. Columns missing from a row are null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

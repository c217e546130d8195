"""Stage dataset tables, unchanged, as input for jobs that consume files or incremental batches."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyworks.sources.csv_files import write_csv
from tallyworks.sources.dataset import read_table
from tallyworks.sources.filesystem import FileSystem
from tallyworks.sources.text_files import write_lines
from tallyworks.workspace import new_scratch_path

N_FILE_BATCHES = 3


def stage_as_text(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write the table's lines as text files to a scratch directory and return its path."""
    path = new_scratch_path(spark, table)
    write_lines(read_table(spark, data_dir, table), path)
    return path


def stage_as_csv(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write the table as CSV files to a scratch directory and return its path."""
    path = new_scratch_path(spark, table)
    write_csv(read_table(spark, data_dir, table), path)
    return path


def split_into_batches(df: DataFrame, batch_key: Column) -> Iterator[DataFrame]:
    """Yield one batch per ``batch_key`` value. Rows are partitioned once, so each batch scans only its own files."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "loads")
    df.withColumn("load", batch_key).write.partitionBy("load").parquet(path)
    for name in sorted(FileSystem(spark, path).names_in(path)):
        if name.startswith("load="):
            yield spark.read.schema(df.schema).parquet(f"{path}/{name}")


def split_into_file_batches(
    spark: SparkSession, data_dir: str, table: str
) -> Iterator[DataFrame]:
    """Split a table of lines into batches by file name hash, keeping each file's lines in the same batch."""
    return split_into_batches(
        read_table(spark, data_dir, table),
        pmod(xxhash64("file_name"), lit(N_FILE_BATCHES)),
    )

"""Plans that round-trip tables through CSV and text files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyworks.operators.column_profile import profile_columns
from tallyworks.operators.labelled_posts import flag_invalid_posts
from tallyworks.operators.word_lists import describe_word_lists
from tallyworks.parallelism import concurrently
from tallyworks.plans.inputs import stage_as_csv
from tallyworks.sources.csv_files import read_csv, read_csv_as_text, write_csv
from tallyworks.sources.dataset import SCHEMAS, read_table
from tallyworks.sources.text_files import read_word_lists, write_word_lists
from tallyworks.workspace import new_scratch_path

CSV_TABLES = ("order_products", "products", "airline_posts")


def load_labelled_posts_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the labelled posts as CSV, read them back and flag rows that are invalid for downstream jobs."""
    path = output or new_scratch_path(spark, "posts-csv")
    write_csv(read_table(spark, data_dir, "airline_posts"), path)
    return flag_invalid_posts(read_csv(spark, path, SCHEMAS["airline_posts"]))


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and count the nulls of each CSV input column, using only the file contents."""

    def profile_table(table: str) -> DataFrame:
        raw_df = read_csv_as_text(spark, stage_as_csv(spark, data_dir, table))
        return profile_columns(raw_df).select(lit(table).alias("table_name"), "*")

    return reduce(DataFrame.union, concurrently(spark, profile_table, CSV_TABLES))


def load_word_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the word lists as text files, read them back and return each list's distinct words with their polarity."""
    path = output or new_scratch_path(spark, "word-lists")
    write_word_lists(read_table(spark, data_dir, "word_lists"), path)
    return describe_word_lists(read_word_lists(spark, path, line_end="\n"))

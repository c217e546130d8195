"""Word count jobs for folders of books."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import words
from tallyworks.sources.filesystem import require_path_absent
from tallyworks.sources.stored_table import (
    DEFAULT_NUM_BUCKETS,
    FileSummaryTable,
    partition_by_hash,
)
from tallyworks.sources.text_files import read_lines, write_ranking
from tallyworks.workspace import materialize_locally


def write_top_words(spark: SparkSession, books_dir: str, output_path: str) -> DataFrame:
    """Write the 20 most frequent long words in a folder of text files as ``word<TAB>count`` lines."""
    require_path_absent(spark, output_path)
    top_words = materialize_locally(
        words.get_most_frequent(
            words.count_words(words.extract_long_words(read_lines(spark, books_dir)))
        )
    )
    write_ranking(top_words, "word", "n", output_path)
    return top_words


class WordCountTable(FileSummaryTable):
    """Cumulative word counts, updated incrementally as whole books are added to a collection."""

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int = DEFAULT_NUM_BUCKETS
    ):
        schema = "word string, n bigint, n_files bigint"
        super().__init__(
            spark,
            path,
            schema,
            words.add_word_totals,
            partition_by_hash("word", n_buckets=n_buckets),
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        return words.aggregate_word_totals(df)

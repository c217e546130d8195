"""Plans for the ``book_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs.words import WordCountTable, write_top_words
from tallyworks.operators import words
from tallyworks.plans.inputs import split_into_file_batches, stage_as_text
from tallyworks.sources.dataset import read_table, stream_table
from tallyworks.sources.text_files import write_ranking
from tallyworks.streaming.words import TopWords
from tallyworks.workspace import new_scratch_path


def top_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the 20 most frequent long words across all books and write them as text."""
    books_path = stage_as_text(spark, data_dir, "book_lines")
    return write_top_words(
        spark, books_path, output or new_scratch_path(spark, "top-words")
    )


def word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every long word with its count and rank, and write the counts as text in rank order."""
    ranked = words.rank_by_frequency(
        words.count_words(
            words.extract_long_words(read_table(spark, data_dir, "book_lines"))
        )
    )
    write_ranking(ranked, "word", "n", output or new_scratch_path(spark, "word-counts"))
    return ranked


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent long words in each book."""
    occurrences = words.extract_long_words(
        read_table(spark, data_dir, "book_lines"), ["file_name"]
    )
    return words.get_most_frequent(
        words.count_words(occurrences, ["file_name"]), ["file_name"]
    )


def file_keywords_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 words in each book by TF-IDF score."""
    return words.get_top_tf_idf_words(read_table(spark, data_dir, "book_lines"))


def word_counts_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all books in batches and return the stored word counts."""
    table = WordCountTable(spark, output or new_scratch_path(spark, "word-totals"))
    for batch_df in split_into_file_batches(spark, data_dir, "book_lines"):
        table.add(batch_df)
    return table.read()


def stream_top_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all book lines and return the published top 20 words."""
    job = TopWords(spark, output or new_scratch_path(spark, "streamed-top-words"))
    return job.catch_up(stream_table(spark, data_dir, "book_lines")).read()


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long words with a relative frequency of at least 0.1%, with approximate counts."""
    return words.find_heavy_hitters(
        words.extract_long_words(read_table(spark, data_dir, "book_lines"))
    )


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size of each book and of the whole corpus."""
    return words.estimate_vocabulary_sizes(read_table(spark, data_dir, "book_lines"))

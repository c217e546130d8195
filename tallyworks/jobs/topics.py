"""Topic modeling job for the best- and worst-rated airlines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, monotonically_increasing_id

from tallyworks.operators import airlines
from tallyworks.operators.clauses import split_into_clauses
from tallyworks.operators.topics import Corpus, TopicModels
from tallyworks.sources.csv_files import read_csv_as_text, write_csv
from tallyworks.workspace import materialize, materialize_locally

POST_COLUMNS = ("airline", "airline_sentiment", "text")


def write_best_and_worst_topics(
    spark: SparkSession, posts_csv: str, output_path: str
) -> DataFrame:
    """Print the best and worst airlines, fit a topic model on each one's posts, and append the top terms as CSV."""
    # The input needs no ID column: IDs are generated on read and materialized, so they are assigned only once.
    posts = read_csv_as_text(spark, posts_csv, POST_COLUMNS).select(*POST_COLUMNS)
    posts = materialize(
        posts.withColumn("label_id", monotonically_increasing_id()), "posts"
    )
    best_and_worst = airlines.find_best_and_worst_airlines(posts)
    print("\n".join(airlines.describe_best_and_worst(best_and_worst)))

    clauses = split_into_clauses(
        airlines.get_best_and_worst_airline_posts(posts, best_and_worst),
        ["side", "label_id"],
    )
    terms = (
        TopicModels.fit(Corpus.of(clauses, "side"))
        .top_terms()
        .join(broadcast(best_and_worst), "side")
    )
    terms = materialize_locally(
        terms.select("side", "topic", "rank", "airline", "mean_score", "term", "weight")
    )
    write_csv(terms.orderBy("side", "topic", "rank"), output_path, append=True)
    return terms

"""Dataset readers. A dataset is a directory with one ``<table>.parquet`` file or directory per table declared here."""

from pyspark.sql import DataFrame, SparkSession

DOWNLOADS_SCHEMA = (
    "download_id bigint, url string, fetched_at timestamp, http_status int, body binary"
)
SCHEMAS = {
    "airline_posts": (
        "label_id bigint, post_id bigint, airline string, airline_sentiment string, text string, "
        "created_at timestamp"
    ),
    "book_lines": "file_name string, line_no bigint, line string",
    "downloads": DOWNLOADS_SCHEMA,
    "flights": (
        "fl_date date, origin_airport_id string, origin_city_name string, dest_airport_id string, "
        "dest_city_name string"
    ),
    "later_downloads": DOWNLOADS_SCHEMA,
    "live_posts": (
        "post_id bigint, user_id bigint, created_at timestamp, received_at timestamp, lang string, "
        "text string"
    ),
    "model_weights": "matrix string, row_no int, col_no int, weight double",
    "order_products": "order_id bigint, product_id bigint, add_to_cart_order int, reordered int",
    "products": "product_id bigint, product_name string, aisle_id bigint, department_id bigint",
    "rating_lines": "file_name string, line_no bigint, line string",
    "word_lists": "list_name string, word string",
    "word_vectors": "word string, vector array<double>",
}

FILES_PER_BATCH = 10_000


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table as a file stream."""
    # Use a glob because the file source only accepts a literal path if it is a directory.
    return stream_folder(spark, f"{data_dir}/{{{table_name}.parquet}}", table_name)


def stream_folder(
    spark: SparkSession,
    path: str,
    table_name: str,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream files from a directory using the schema of ``table_name``. A backlog is split into micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.format(file_format).load(path)

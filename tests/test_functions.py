import random
from datetime import date

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql.functions import col, lit

from tallyworks.functions import dates, formats, sentiment, text
from tests import by_hand
from tests.odd_rows import EDGE_CASE_TEXTS
from tests.support import assert_rows, create_df, utc

ALPHABET = [
    *"aaabbcZÉİKß1_,.!?'#\\-   \t\n\r\v\f",
    "\xa0",
    "\u2028",
    "🙂",
    "𝐛",
    "灯",
    "\u0301",
]

TEXT_FUNCTIONS = {
    text.strip_punctuation: by_hand.without_punctuation,
    text.words_of: lambda value: by_hand.split_without_trailing(value, " "),
    text.whitespace_tokens: lambda value: by_hand.split_without_trailing(
        value.lower(), by_hand.WHITESPACE
    ),
    text.plain_words: by_hand.plain_words,
    text.letter_terms: by_hand.letter_terms,
    text.split_sentences: by_hand.sentences,
    text.split_clauses: lambda value: value.split(","),
    text.alphanumeric_runs: lambda value: "".join(
        c if c.isalnum() else " " for c in value.lower()
    ).split(),
}


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(1)
    random_texts = (
        "".join(rng.choices(ALPHABET, k=rng.randrange(30))) for _ in range(5000)
    )
    return create_df(
        spark,
        "text string",
        [(value,) for value in (*EDGE_CASE_TEXTS, *random_texts, "word " * 100_000)],
    )


@pytest.mark.parametrize("function", TEXT_FUNCTIONS)
def test_text_function_matches_python_reference(texts, function):
    for value, result in texts.select("text", function(col("text"))).collect():
        assert result == (
            None if value is None else TEXT_FUNCTIONS[function](value)
        ), repr(value)


def test_plain_words_matches_split_lowercase_and_filter(texts):
    expected = text.filter_valid_words(text.lowercase_words(text.words_of(col("text"))))
    assert texts.filter(~expected.eqNullSafe(text.plain_words(col("text")))).isEmpty()


def test_whitespace_tokens_match_mllib_tokenizer(texts):
    tokenized = Tokenizer(inputCol="text", outputCol="tokens").transform(texts.dropna())
    for expected, actual in tokenized.select(
        "tokens", text.whitespace_tokens(col("text"))
    ).collect():
        assert actual == expected


def test_label_score_requires_exact_label_match(spark):
    expected = [
        ("negative", 1.0),
        ("neutral", 2.5),
        ("positive", 5.0),
        ("Negative", None),
        ("5", None),
        (None, None),
    ]
    labels = create_df(spark, "label string", [row[:1] for row in expected])
    assert_rows(labels.select("label", sentiment.label_score(col("label"))), expected)


def test_sentiment_class_and_bucket_mappings(spark):
    values = spark.range(-3, 6).select(col("id").cast("int"))
    result = values.select(
        "id",
        sentiment.polarity_to_class(col("id")),
        sentiment.bucket_of_class(col("id")),
    )
    assert_rows(
        result,
        zip(
            range(-3, 6),
            [0, 0, 1, 2, 3, 4, 4, 4, 4],
            [None, None, None, 0, 0, 3, 5, 5, None],
        ),
    )


def test_calendar_buckets_are_utc_in_any_session_time_zone(spark):
    timestamps = create_df(
        spark,
        "at timestamp",
        [(utc(2024, 2, 29, 23, 59, 59, 999_999),), (utc(1969, 12, 31, 23, 30),)],
    )
    day = dates.utc_day(col("at"))
    assert_rows(
        timestamps.select(day, dates.month_label(day), dates.utc_hour(col("at"))),
        [
            (date(2024, 2, 29), "2024-02", utc(2024, 2, 29, 23)),
            (date(1969, 12, 31), "1969-12", utc(1969, 12, 31, 23)),
        ],
    )


def test_formats(spark):
    formatted = spark.range(1).select(
        formats.format_rule(lit(["a", "b, c"]), lit(["d"])),
        formats.format_buckets(lit([5, 0, 3])),
        formats.last_url_segment(lit("http://x.invalid/a/ b.txt ")),
        formats.last_url_segment(lit("bare")),
    )
    assert_rows(formatted, [("[a,b, c]=>[d]", "List(5, 0, 3)", "b.txt", "bare")])

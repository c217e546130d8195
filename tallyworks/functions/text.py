"""Tokenizers that split text into words, terms, clauses and sentences."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    transform,
    when,
)

# Whitespace that delimits words in books and records in rating files.
WHITESPACE_DELIMITERS = " \t\n\r\f"
ASCII_WHITESPACE = WHITESPACE_DELIMITERS + "\v"
# Punctuation that delimits words in prose. Any other symbol remains part of the token.
PUNCTUATION_DELIMITERS = "_|$#<>^=[]*/\\,;.-:()?!\"'"


def extract_tokens(text: Column, separators: str, min_length: int = 1) -> Column:
    """Split ``text`` on any character in ``separators``, keeping tokens of at least ``min_length`` code points."""
    escaped = "".join(f"\\x{{{ord(char):x}}}" for char in separators)
    return _extract_matches(text, f"[^{escaped}]{{{min_length},}}")


def tokenize_prose(text: Column, min_length: int = 1) -> Column:
    """Split prose into lowercase words on whitespace and punctuation delimiters."""
    return extract_tokens(
        lower(text), WHITESPACE_DELIMITERS + PUNCTUATION_DELIMITERS, min_length
    )


def strip_punctuation(text: Column) -> Column:
    """Remove the 32 ASCII punctuation characters, e.g. ``don't`` becomes ``dont``."""
    return regexp_replace(text, r"\p{Punct}+", "")


def words_of(text: Column) -> Column:
    """Split on each space, preserving case and punctuation."""
    return _split_on_separators(text, " ", " ")


def whitespace_tokens(text: Column) -> Column:
    """Lowercase and split on each ASCII whitespace character, matching MLlib's ``Tokenizer``."""
    return _split_on_separators(lower(text), ASCII_WHITESPACE, r"\s")


def lowercase_words(words: Column) -> Column:
    return transform(words, lower)


def is_actual_word(word: Column) -> Column:
    """Return true if the word is non-empty and contains only the letters ``a`` to ``z``."""
    return word.rlike(r"\A[a-z]+\z")


def filter_valid_words(words: Column) -> Column:
    return F.filter(words, is_actual_word)


def plain_words(text: Column) -> Column:
    """Compute ``filter_valid_words(lowercase_words(words_of(text)))`` in a single pass over the text."""
    return _extract_matches(lower(text), "(?<![^ ])[a-z]++(?![^ ])")


def split_clauses(text: Column) -> Column:
    """Split text on commas, keeping empty clauses."""
    return split(text, ",")


def letter_terms(text: Column, min_length: int = 4) -> Column:
    """Extract lowercased alphabetic tokens. Tokens containing a digit or symbol are dropped entirely."""
    return _extract_matches(lower(text), rf"(?<!\S)\p{{L}}{{{min_length},}}+(?!\S)")


def letter_runs(text: Column) -> Column:
    """Extract lowercased letter sequences, e.g. ``Don't`` yields ``don`` and ``t``."""
    return _extract_matches(lower(text), r"\p{L}+")


def alphanumeric_runs(text: Column) -> Column:
    """Extract lowercased alphanumeric sequences, e.g. ``#Flight`` yields ``flight``."""
    return _extract_matches(lower(text), r"[\p{L}\p{Nd}]+")


def split_sentences(text: Column) -> Column:
    """Split text into trimmed, non-empty sentences, keeping any trailing ``.``, ``!`` and ``?``."""
    sentences = _extract_matches(text, "[^.!?]+[.!?]*")
    return array_remove(
        transform(sentences, lambda sentence: btrim(sentence, lit(ASCII_WHITESPACE))),
        "",
    )


def is_non_empty(text: Column) -> Column:
    """Return true if the text is neither null nor empty."""
    return text.isNotNull() & (text != "")


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _split_on_separators(text: Column, separators: str, pattern: str) -> Column:
    """Split on ``pattern``, dropping only trailing empty tokens. Empty text yields a single empty token."""
    trimmed = rtrim(text, lit(separators))
    only_separators = (trimmed == "") & (text != "")
    return when(only_separators, array().cast("array<string>")).otherwise(
        split(trimmed, pattern)
    )

"""Surface-level text statistics used by the quality rules and the quality classifier."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallyworks.llm.arrays import (
    combine_hashes,
    distinct_mask,
    is_run_start,
    segment_ids,
    segment_sums,
)
from tallyworks.llm.batches import Columns, arrow_struct_column
from tallyworks.llm.texts import NOT_SPACE, Texts, Words, byte_classes

REPEAT_WINDOW = 5
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STYLE_COUNTS = (
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
    "n_short_words",
    "n_distinct_words",
)

WORD_CHARACTER = byte_classes(rb"[^\x20\x09-\x0D\x80-\xBF]")
SYMBOL = byte_classes(rb"[#*$%&|<>]")
CAPITAL = byte_classes(rb"[A-Z]")
DIGIT = byte_classes(rb"[0-9]")
PUNCTUATION = byte_classes(rb"[!-/:-@\[-`{-~]")


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null text."""

    def count_words(strings: pa.Array) -> Columns:
        texts = Texts.of(strings)
        in_word = texts.flags(NOT_SPACE)
        return {"n_words": texts.count(in_word & is_run_start(in_word))}

    return arrow_struct_column(count_words, "n_words bigint", text)["n_words"]


def text_statistics(text: Column | str, style: bool = False) -> Column:
    """Return a struct of ``BASE_COUNTS``, plus ``STYLE_COUNTS`` if ``style`` is set. All are 0 for null or blank text.

    Words are delimited by ASCII whitespace, and ``word_chars`` is their total length in code points.
    ``n_symbols`` counts ``#*$%&|<>``. Blank lines are ignored; ``n_dup_lines`` counts lines that duplicate an
    earlier one. ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in the text.
    """

    def compute_statistics(strings: pa.Array) -> Columns:
        texts = Texts.of(strings)
        words = texts.words()
        n_lines, n_distinct_lines = _count_lines(texts, words)
        counts = {
            "n_words": np.diff(words.offsets),
            "word_chars": texts.count(texts.flags(WORD_CHARACTER)),
            "n_symbols": texts.count(texts.flags(SYMBOL)),
            "n_dup_lines": n_lines - n_distinct_lines,
            "n_repeat_words": segment_sums(_in_repeated_window(words), words.offsets),
            "n_lines": n_lines,
        }
        return counts | _style_counts(texts, words) if style else counts

    field_names = BASE_COUNTS + STYLE_COUNTS if style else BASE_COUNTS
    return arrow_struct_column(
        compute_statistics, ", ".join(f"{name} bigint" for name in field_names), text
    )


def _style_counts(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    return {
        "n_capitals": texts.count(texts.flags(CAPITAL)),
        "n_digits": texts.count(texts.flags(DIGIT)),
        "n_punctuation": texts.count(texts.flags(PUNCTUATION)),
        "n_short_words": segment_sums(words.ends - words.starts <= 3, words.offsets),
        "n_distinct_words": _count_distinct(words.hashes, words.offsets),
    }


def _count_lines(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    ends = np.flatnonzero(texts.codes == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_words], ends[has_words]
    offsets = np.searchsorted(starts, texts.offsets)
    return np.diff(offsets), _count_distinct(texts.hash_spans(starts, ends), offsets)


def _count_distinct(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segment_sums(
        distinct_mask(combine_hashes(segment_ids(offsets), hashes)), offsets
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    hashes, is_complete = words.windows(REPEAT_WINDOW)
    starts = np.flatnonzero(is_complete)
    keys = combine_hashes(segment_ids(words.offsets), hashes)[starts]
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(~is_run_start(keys[order]))
    repeated_starts = starts[order[np.concatenate([duplicate_idx - 1, duplicate_idx])]]
    is_covered = np.zeros(len(hashes), bool)
    for step in range(REPEAT_WINDOW):
        is_covered[repeated_starts + step] = True
    return is_covered

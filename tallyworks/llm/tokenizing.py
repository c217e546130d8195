"""Tokenize documents and split their token ids into chunks that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyworks.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)
from tallyworks.llm.batches import Columns, buffer_slices, map_slices
from tallyworks.llm.documents import document_id
from tallyworks.llm.texts import Texts, byte_classes

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
# Bytes of text to buffer. The distinct words in each buffer are tokenized in a single pass.
ENCODE_BUFFER_BYTES = 16 << 20
WORDS_PER_CALL = 500
# Bytes that never start a Unicode whitespace character.
WORD_START = byte_classes(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]")
LETTER = byte_classes(rb"[A-Za-z]")
PUNCTUATION_OR_NEWLINE = byte_classes(rb"[\n!-/:-@]")
END_OF_TEXT = 0xFF

Encoded = tuple[np.ndarray, np.ndarray]


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split the result into chunks of at most ``max_tokens``.

    Returns ``(doc_id, start, length, doc_tokens, ids)``, where ``ids`` holds little-endian uint32 values. Null or
    empty text yields only ``end_id``. ``tokenizer_path`` is a ``tokenizers`` JSON file, read on the driver and
    broadcast to the executors. No other special tokens are added, and long texts are never truncated. Duplicate
    rows are chunked independently, and other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encode = (
        _encode_by_words
        if _splits_before_spaces(json.loads(tokenizer_json))
        else _encode_whole
    )
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Spark allocates one core per task, so a thread pool would only add memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(broadcast_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batches in buffer_slices(slices, ENCODE_BUFFER_BYTES):
            for batch, (ids, offsets) in zip(
                batches, encode(tokenizer, [batch["text"] for batch in batches], end_id)
            ):
                doc_tokens = np.diff(offsets)
                n_chunks = -(-doc_tokens // max_tokens)
                doc_idx = segment_ids(sizes_to_offsets(n_chunks))
                start = max_tokens * concat_ranges(np.zeros_like(n_chunks), n_chunks)
                length = np.minimum(doc_tokens[doc_idx] - start, max_tokens)
                yield {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": to_binary_array(ids, sizes_to_offsets(length)),
                }

    return map_slices(
        docs.select(document_id(), "text"), tokenize_partition, PIECE_SCHEMA
    )


def _splits_before_spaces(config: dict) -> bool:
    """Return whether a space-prefixed word encodes to the same ids in any context, as in byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_plain_bpe = not any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    may_span_whitespace = any(
        token["lstrip"]
        or token["rstrip"]
        or not token["content"].isascii()
        or len(token["content"].split()) != 1
        or token["content"] != token["content"].strip()
        for token in config["added_tokens"]
    )
    preserves_input = config["normalizer"] is None and not pre_tokenizer.get(
        "add_prefix_space"
    )
    return (
        is_byte_level and is_plain_bpe and preserves_input and not may_span_whitespace
    )


def _encode_whole(
    tokenizer: Tokenizer, columns: list[pa.Array], end_id: int
) -> Iterator[Encoded]:
    for strings in columns:
        ids, offsets = _encode_each(tokenizer, strings.fill_null(""))
        yield np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def _encode_by_words(
    tokenizer: Tokenizer, columns: list[pa.Array], end_id: int
) -> Iterator[Encoded]:
    """Produce the same output as :func:`_encode_whole`, tokenizing each distinct word only once."""
    words, text_offsets = zip(*map(_pretokenize, columns))
    dict_encoded = pa.chunked_array(words).dictionary_encode()
    ids, starts, sizes = _encode_words(
        tokenizer, dict_encoded.chunk(0).dictionary, end_id
    )
    for chunk, offsets in zip(dict_encoded.chunks, text_offsets, strict=True):
        word_idx = chunk.indices.to_numpy()
        yield ids[concat_ranges(starts[word_idx], sizes[word_idx])], sizes_to_offsets(
            sizes[word_idx]
        )[offsets]


def _pretokenize(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping each leading space and ending each text with a sentinel byte invalid in UTF-8.

    No token spans a letter and the punctuation after it, so splitting there too gives far fewer distinct words.
    """
    texts = Texts.of(strings)
    codes = texts.codes.copy()
    terminator_idx = texts.offsets[1:] - 1
    is_boundary = np.append(
        (codes[:-1] == ord(" ")) & texts.flags(WORD_START)[1:], [False, False]
    )
    is_boundary[1:-1] |= (
        texts.flags(LETTER)[:-1] & texts.flags(PUNCTUATION_OR_NEWLINE)[1:]
    )
    is_boundary[terminator_idx] = is_boundary[texts.offsets] = True
    codes[terminator_idx] = END_OF_TEXT
    offsets = np.flatnonzero(is_boundary)
    return to_binary_array(codes, offsets), np.searchsorted(offsets, texts.offsets)


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened token ids of ``words``, plus each word's start offset and token count.

    Tokenizer calls are expensive, so space-prefixed words are concatenated into batches. Byte-level BPE tokens have
    one character per byte, so word boundaries can be recovered from token lengths.
    """
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    word_texts = Texts.of(words)
    first_byte = word_texts.codes[word_texts.offsets[:-1]]
    is_prefixed = (first_byte == ord(" ")) & word_texts.flags(WORD_START)[
        word_texts.offsets[:-1] + 1
    ]
    is_unprefixed = ~is_prefixed & (first_byte != END_OF_TEXT)

    prefixed = words.filter(is_prefixed)
    batches = to_list_array(
        prefixed, np.append(np.arange(0, len(prefixed), WORDS_PER_CALL), len(prefixed))
    )
    prefixed_ids, _ = _encode_each(tokenizer, pc.binary_join(batches, b""))
    word_ends = sizes_to_offsets(pc.binary_length(prefixed).to_numpy())
    prefixed_offsets = np.searchsorted(
        sizes_to_offsets(token_lengths[prefixed_ids]), word_ends
    )
    unprefixed_ids, unprefixed_offsets = _encode_each(
        tokenizer, words.filter(is_unprefixed)
    )

    starts = np.zeros(len(words), np.int64)
    sizes = np.ones(len(words), np.int64)
    starts[is_prefixed], sizes[is_prefixed] = 1 + prefixed_offsets[:-1], np.diff(
        prefixed_offsets
    )
    starts[is_unprefixed], sizes[is_unprefixed] = 1 + len(
        prefixed_ids
    ) + unprefixed_offsets[:-1], np.diff(unprefixed_offsets)
    return (
        np.concatenate(
            [np.array([end_id], TOKEN_ID_DTYPE), prefixed_ids, unprefixed_ids]
        ),
        starts,
        sizes,
    )


def _encode_each(tokenizer: Tokenizer, strings: pa.Array) -> Encoded:
    texts = strings.cast(pa.large_string()).to_pylist()
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    id_arrays = [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
    return np.concatenate([np.zeros(0, TOKEN_ID_DTYPE), *id_arrays]), sizes_to_offsets(
        [len(ids) for ids in id_arrays]
    )
